"""From raw documents to training tokens, in stages that each read what the last one wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm.decontamination import find_benchmark_items
from metaforge.llm.outliers import Quality
from metaforge.llm.repeated_strings import remove_repeated_strings
from metaforge.llm.row_filter import rows_in
from metaforge.llm.shingle_join import link_similar_texts
from metaforge.llm.storage import stored
from metaforge.llm.text_statistics import with_text_statistics
from metaforge.llm.tokens import decode_ids, encode_texts
from metaforge.session import send_small_batches

#: A unique number of each row, by which all stages but the last know it; ``doc_id`` may repeat
#: or be NULL. A column of this name in the documents is replaced.
ROW = "pipeline_row"
#: So many row numbers are small enough for every task.
BROADCAST_ROWS = 1_000_000


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with a number for each row.

    NULL and empty texts do not pass. Texts are read twice, for the estimates and for the
    verdict, so that no copy of them is written and no row is moved.
    """
    send_small_batches(spark)
    columns = [c for c in docs.columns if c != ROW]
    own = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("own")
    texts = docs.select(own, "doc_id", "lang", "source", "text")
    quality = Quality(stored(with_text_statistics(texts.drop("own"), keep_text=False), "text-statistics"))
    return quality.judged(with_text_statistics(texts)).filter("kept").select(
        *[F.col("text") if c == "text" else F.col(f"own.`{c}`") for c in columns],
        F.monotonically_increasing_id().alias(ROW))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates.

    One row stays where that id is repeated; NULL ids come last.
    """
    send_small_batches(spark)
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    groups = link_similar_texts(docs.select(key.alias("key"), "text"), "key")
    return rows_in(docs, groups.filter("key = component_id").select(f"key.{ROW}"), ROW)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings that an earlier text has; a document goes if nothing is left of it."""
    send_small_batches(spark)
    cut = remove_repeated_strings(docs, ROW, whole_characters=True)
    text = F.col("kept").cast("string")
    return (cut.filter("n_removed = 0 or octet_length(kept) > 0")
            .withColumn("text", text).withColumn("n_chars", F.length(text).cast("long"))
            .select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.

    The documents to drop are known before the join. While they are few, each task gets their
    numbers, and no text is moved.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = stored(find_benchmark_items(docs, benchmark, ROW).select(ROW).distinct(), "benchmark-leaks")
    few = leaks.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(leaks) if few else leaks, docs[ROW] == leaks[ROW], "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (32-bit little-endian integers), and their decoding."""
    send_small_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Stored in between, so that no task needs Python workers for both at a time.
    encoded = stored(encode_texts(docs.drop(ROW), path), "token-ids")
    return decode_ids(encoded, path).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
