"""Graph algorithms over the catalog as iterative DataFrame jobs.

Each iteration is a join plus an aggregate; iteration results are written with
``DataFrame.checkpoint()`` (to the shared checkpoint folder), which cuts the
lineage so a lost executor never forces a recompute of earlier iterations and
the plan does not grow with the number of iterations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.session import ensure_checkpoint_dir


def lineage_edges(transforms_to: DataFrame, transforms_from: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` edges: each source of a transformation to each of its targets."""
    return (transforms_from.join(transforms_to, "resource_id")
            .select(F.col("transforms_from").alias("src"), F.col("transforms_to").alias("dst"))
            .distinct())


def transitive_closure(edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """``(from_id, to_id, hops)`` for every reachable pair with its shortest hop count.

    Breadth-first by levels: the frontier holds the pairs first reached at the
    current distance; extending it by one edge and removing pairs reached at
    any earlier level yields the next level. Each level is checkpointed once
    and never rewritten, so the work per level is proportional to that level
    and the pairs already reached are only read. A node reaches itself only
    through a cycle. ``max_hops`` bounds the depth for callers that want it; by
    default the expansion runs until no new pair appears.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select("src", "dst").distinct().checkpoint()
    first = e.select(F.col("src").alias("from_id"), F.col("dst").alias("to_id"))
    levels = [(1, first)]
    frontier = first
    hops = 1
    while max_hops is None or hops < max_hops:
        hops += 1
        reached = reduce(lambda a, b: a.unionByName(b), [lv for _, lv in levels])
        step = (frontier.join(e, frontier["to_id"] == e["src"])
                .select("from_id", F.col("dst").alias("to_id")).distinct())
        new = step.join(reached, ["from_id", "to_id"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        levels.append((hops, new))
        frontier = new
    return reduce(lambda a, b: a.unionByName(b),
                  [lv.withColumn("hops", F.lit(h).cast("int")) for h, lv in levels])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node id of each undirected component.

    Min-label propagation with a shortcut step (a node also takes the label of
    its label), which shortens long chains; it stops when no label changes.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    und = (edges.select(F.col("a").alias("x"), F.col("b").alias("y"))
           .unionByName(edges.select(F.col("b").alias("x"), F.col("a").alias("y")))
           .filter(F.col("x") != F.col("y")).distinct().checkpoint())
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:
        pulled = und.join(labels, und["x"] == labels["node"]).select(
            F.col("y").alias("node"), "label")
        best = labels.unionByName(pulled).groupBy("node").agg(F.min("label").alias("label"))
        via = best.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        nxt = (best.join(via, "label", "left")
               .select("node", F.least("label", F.coalesce("label2", "label")).alias("label"))
               .checkpoint())
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old"))
        labels = nxt
        if changed.isEmpty():
            break
    return labels.select("node", F.col("label").alias("component"))
