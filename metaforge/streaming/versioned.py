"""A table updated by micro-batches, one immutable version per batch.

Version ``n`` lives in ``<root>/v=<n>`` and is recorded in ``<root>/log``
after it is fully written. A batch computes its version from the newest
version recorded before it, so a batch replayed after a failure rewrites the
same version from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _latest(self, before: int | None = None) -> int | None:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException:
            return None
        if before is not None:
            log = log.filter(F.col("batch_id") < before)
        row = log.agg(F.max("batch_id").alias("m")).collect()[0]
        return row["m"]

    def current(self, before: int | None = None) -> DataFrame:
        """The newest recorded version (before batch ``before``), or an empty table."""
        v = self._latest(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as version ``batch_id`` (replacing a partial earlier attempt), then record it."""
        df.select([f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.root}/v={batch_id}")
        self.spark.createDataFrame([(int(batch_id),)], _LOG_SCHEMA).write.mode("append").parquet(
            f"{self.root}/log")
