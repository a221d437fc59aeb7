"""Exact deduplication of growing collections against an index of all texts seen so far.

The index holds one digest per distinct text, in a table that is bucketed and sorted by
digest. New rows are grouped by digest first, then matched with the index by a merge join
that neither moves nor reads texts again: only digests of the new rows are shuffled, and
those without a match are appended. Earlier index rows are never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm.storage import new_location, stored

_ADDED = ["keep_id", "group_size", "kept", "digest"]


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of ASCII white space counts as one space."""
    even = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(even, 256))


class DigestIndex:
    """A catalog table of the digests of all texts that were added to it.

    ``location`` is a folder that the cluster shares. If the catalog does not know ``table``
    but the folder holds an index already, that index is opened; give the number of
    ``buckets`` it was created with. A new index has as many as the session has shuffle
    partitions.
    """

    def __init__(self, spark: SparkSession, table: str, location: str, id_type: str = "bigint",
                 buckets: int | None = None):
        self.spark, self.table = spark, table
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` (digest binary, keep_id {id_type}, batch string)"
                  f" USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS"
                  f" LOCATION '{location}'")

    def read(self) -> DataFrame:
        """``digest``, the id of the row that stays, and the batch that brought it."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def deduplicate(self, docs: DataFrame, batch: str, id_col: str = "doc_id",
                    text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
        """Add a batch to the index and tell which of its rows to keep.

        Returns the columns ``keep`` (all if not given) of every row with ``keep_id``, the id
        of the row that stays for its text, ``group_size``, the number of rows of this batch
        with that text, ``kept`` and ``digest``. Of equal texts in a batch the row with the
        smallest id stays, NULL being greatest and one row of several with the same id; a text
        of an earlier batch is never kept again.

        A missing text counts as empty. Columns named like an added one are replaced. Adding a
        batch again under the same name, after a stop or not, gives the same result and no new
        index rows. Only one batch may be added at a time.
        """
        keep = [c for c in keep or docs.columns if c not in _ADDED]
        key = F.col(f"`{id_col}`")
        rows = stored(docs.select(
            F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
            F.struct(key.isNull().alias("missing"), key.alias("id"),
                     F.monotonically_increasing_id().alias("place")).alias("source"),
            text_digest(F.col(text_col)).alias("digest")), "digests")
        groups = stored(rows.groupBy("digest").agg(
            F.min("source").alias("first"), F.count(F.lit(1)).alias("group_size")), "groups")
        unknown = groups.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        unknown.select("digest", "first.id", F.lit(batch)).write.insertInto(self.table)
        # Read from storage, the groups bring no partitioning of their own: the join below
        # can then split the rows of a text that occurs very often.
        answers = stored(groups.join(self.read().hint("merge"), "digest").select(
            "digest", "keep_id", "group_size",
            F.when(F.col("batch") == batch, F.col("first")).alias("first")), "answers")
        kept = F.coalesce(F.col("source") == F.col("first"), F.lit(False))
        return rows.join(answers, "digest").select(
            "row.*", "keep_id", "group_size", kept.alias("kept"), "digest")


def deduplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, from a new index."""
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", new_location(spark, "digest-index"))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return index.deduplicate(docs, "documents", keep=["doc_id"]).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
