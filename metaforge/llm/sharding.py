"""Uniform shuffle of documents into shards whose row counts are exact.

Dealing rows out at random gives shards of slightly different sizes. Here the
sizes are fixed first: rows lie in partitions, and a communication matrix says how
many rows each partition sends to each shard. Drawn from the multivariate
hypergeometric distribution, the matrix is distributed like that of a uniformly
random permutation of all rows. Each partition then permutes its rows and cuts
them up as its matrix row says, the pieces are exchanged, and each shard permutes
what it received. Every order of all rows is equally likely, up to the quality of
the hash that stands for the random draw of a row.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm.ranking import with_position

SHARDS = 40
SEED = 20
ROWS_PER_BLOCK = 50_000
MAX_PARTITIONS = 1024


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many good items ``draws`` draws without replacement take.

    Weights are built outwards from the mode by the ratio of neighbouring
    probabilities, so counts of any size work without factorials.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    spread = math.sqrt(draws * (good / total) * (bad / total) * (total - draws) / max(1, total - 1))
    reach = int(12 * spread) + 30
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    above = np.cumprod((good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1)))
    below = np.cumprod(down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1)))
    weights = np.concatenate([below[::-1], [1.0], above])
    chosen = np.searchsorted(np.cumsum(weights), rng.random() * weights.sum(), side="right")
    return mode - len(below) + min(int(chosen), len(weights) - 1)


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; columns differ by one at most in total."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    free = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for rows in partition_rows:
        line, left, room = [], rows, sum(free)
        for shard in range(shards):
            taken = draw_hypergeometric(rng, free[shard], room - free[shard], left)
            line.append(taken)
            left -= taken
            room -= free[shard]
            free[shard] -= taken
        matrix.append(line)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                        seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. The driver sees one row count per
    partition, at most ``MAX_PARTITIONS``. The result depends on the ids and the
    seed alone, so a repeated task gives the same rows. Rows that share an id are
    placed separately; NULL ids are placed like any other id. Columns named
    ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    # Rows travel as one column, so that theirs cannot clash with the working columns.
    docs = docs.drop("shard", "slot").select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    key = F.col("id").cast("string")
    rows = docs.count()
    partitions = min(MAX_PARTITIONS, max(8, math.ceil(rows / ROWS_PER_BLOCK)))
    blocks = max(1, math.ceil(rows / min(partitions, shards) / ROWS_PER_BLOCK))
    in_partition = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(partitions)).cast("int")
    found = {r["_partition"]: r["count"]
             for r in docs.groupBy(in_partition.alias("_partition")).count().collect()}
    matrix = communication_matrix([found.get(p, 0) for p in range(partitions)], shards, seed)
    ends = np.cumsum(matrix, axis=1).tolist()

    def permuted(df: DataFrame, group: str, turn: int, name: str) -> DataFrame:
        draw = F.xxhash64(F.lit(seed + turn), key)
        cut = F.floor((draw / F.lit(2.0 ** 64) + 0.5) * blocks)
        return with_position(df.withColumn("_draw", draw).withColumn("_cut", cut),
                             group, "_cut", [F.col("_draw"), F.col("id")], name
                             ).drop("_draw", "_cut")

    lines = spark.range(1).select(
        F.posexplode(F.from_json(F.lit(json.dumps(ends)), "array<array<bigint>>"))
        .alias("_line", "_ends"))
    local = permuted(docs.withColumn("_partition", in_partition), "_partition", 1, "_rank")
    dealt = (local.join(lines, F.col("_partition") == F.col("_line"))
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))))
             .drop("_partition", "_line", "_ends", "_rank"))
    return permuted(dealt, "shard", 2, "slot").select("row.*", "shard", "slot")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
