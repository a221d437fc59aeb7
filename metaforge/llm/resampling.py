"""Draw documents so that their words are distributed like those of a target set.

Each document gets an importance weight: how much more likely its words are in the target
texts than in the corpus, with both described by counts in hashed buckets. Adding Gumbel
noise to the weights and taking the highest sums draws documents without replacement in
proportion to their weights. The noise depends on the document's id and a seed alone, so
the same documents are drawn again whatever the order or partitioning of the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm.span_checksums import crc32_of_runs
from metaforge.llm.storage import stored
from metaforge.llm.textscan import LOWER, Block, text_batches, windows

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
#: Neighbouring scores that are ranked together.
SCORES_PER_BLOCK = 10

_BETWEEN_WORDS = np.ones(256, bool)
_BETWEEN_WORDS[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def _runs_of_words(block: Block, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC-32 of all runs of 1, 2, ... ``longest`` words, and where each text's runs begin.

    The words of a run are joined by one space, whatever stood between them.
    """
    data = LOWER[block.data]
    block = Block(block.first, data, block.offsets)
    starts, ends, first_word = block.words(_BETWEEN_WORDS)
    if longest > 1:
        size = ends - starts + 1
        behind = np.cumsum(size)
        at = np.arange(size.sum()) + np.repeat(starts - (behind - size), size)
        data = np.append(data, np.uint8(32))[at]
        data[behind - 1] = 32
        starts, ends = behind - size, behind - 1
    for length in range(1, longest + 1):
        first = windows(first_word, length)
        per_text = np.maximum(np.diff(first_word) - length + 1, 0)
        yield (crc32_of_runs(data, starts[first], ends[first + length - 1]),
               np.concatenate([[0], np.cumsum(per_text)]))


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1,
                  buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences of word runs in each bucket, over all rows.

    Each task counts for itself; the driver receives one number per bucket at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for block, _ in text_batches(batches, text_col):
            for sums, _ in _runs_of_words(block, longest):
                total += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = (texts.select(text_col).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in found:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    buckets, in_source, in_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log(
        (t + 1.0) * (in_source + buckets) / ((s + 1.0) * (in_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, text_col: str = "text", longest: int = 1,
                keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all if not given) with ``n_words``, ``n_features``, ``weight``."""
    added = ["n_words", "n_features", "weight"]
    keep = [c for c in keep or docs.columns if c not in added]
    kept = docs.select(*[F.col(f"`{c}`") for c in keep])
    schema = T.StructType([*kept.schema.fields, *[T.StructField(c, T.LongType()) for c in added]])
    buckets = len(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in text_batches(batches, 0):
            total, n_features, n_words = np.zeros((3, block.rows), np.int64)
            for length, (sums, first) in enumerate(_runs_of_words(block, longest), 1):
                upto = np.concatenate([[0], np.cumsum(gains[sums % buckets])])
                total += upto[first[1:]] - upto[first[:-1]]
                n_features += np.diff(first)
                if length == 1:
                    n_words = np.diff(first)
            weight = total // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[1:], *map(pa.array, (n_words, n_features, weight))],
                names=schema.names)

    return docs.select(F.col(text_col), *[F.col(f"`{c}`") for c in keep]).mapInArrow(weigh, schema)


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a hash."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def draw_by_weight(weighed: DataFrame, id_col: str = "doc_id", percent: int = PERCENT,
                   min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score`` and ``rank``: 1 for the highest score, NULL for rows that are not drawn.

    Rows are counted by score first; only those that can be drawn are sorted, in blocks of
    neighbouring scores. The driver sees one count per block. Scores are whole thousandths
    of logarithms, so there are some thousand blocks at most.
    """
    spark = weighed.sparkSession
    rows = stored(weighed.select(
        F.struct(*[F.col(f"`{c}`") for c in weighed.columns if c not in ("score", "rank")]).alias("row"),
        (F.col("weight") + _noise(F.col(id_col), seed)).alias("score"),
        (F.col("n_words") >= min_words).alias("long_enough")), "scores")
    block = F.floor(F.col("score") / SCORES_PER_BLOCK)
    sizes = rows.filter("long_enough").groupBy(block.alias("block")).count().collect()
    draw = sum(r["count"] for r in sizes) * percent // 100
    before, begins = 0, []
    for r in sorted(sizes, key=lambda r: -r["block"]):
        if before < draw:
            begins.append((r["block"], before))
            before += r["count"]
    lowest = begins[-1][0] if begins else None
    near = F.coalesce(F.col("long_enough") & (block >= F.lit(lowest)), F.lit(False))
    inside = Window.partitionBy("block").orderBy(
        F.col("score").desc(), F.col(f"row.{id_col}").asc_nulls_last())
    place = F.col("begin") + F.row_number().over(inside)
    drawn = (rows.filter(near).withColumn("block", block)
             .join(spark.createDataFrame(begins, "block long, begin long"), "block")
             .withColumn("rank", place.cast("long"))
             .withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank"))))
    rest = rows.filter(~near).withColumn("rank", F.lit(None).cast("long"))
    columns = ["row.*", "score", "rank"]
    return drawn.select(*columns).unionByName(rest.select(*columns))


def resample_texts(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", longest: int = 1, buckets: int = BUCKETS,
                   percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
                   keep: list[str] | None = None) -> DataFrame:
    """All rows of ``docs`` with their weight and, for the drawn ones, their ``rank``.

    ``percent`` of the rows with at least ``min_words`` words are drawn, ties going to the
    smaller id. ``target`` has its texts in a column of the same name. Words are runs of
    ASCII letters and digits and of all characters beyond ASCII, with A to Z in lower case;
    features are the runs of 1 to ``longest`` of them.

    A missing or empty text has no features and weight 0. Rows with the same id get the same
    noise and are ranked separately; NULL ids come last among ties. Texts of any length are
    counted whole. Columns named like an added one are replaced, and an empty table stays empty.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets),
                         bucket_counts(target, text_col, longest, buckets))
    keep = [c for c in keep or docs.columns if c not in ("score", "rank")]
    return draw_by_weight(weigh_texts(docs, gains, text_col, longest, keep),
                          id_col, percent, min_words, seed)


def resample_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight and rank of every document for a sample that reads like the benchmark texts."""
    docs, target = (spark.read.parquet(f"{base_dir}/{name}.parquet")
                    for name in ("documents", "benchmark"))
    return resample_texts(docs, target, keep=["doc_id"]).select(
        "doc_id", "n_features", "weight", "score", "rank")
