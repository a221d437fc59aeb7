"""Table sinks: overwrite a table, write to a new location, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace all rows of the Parquet table at ``path`` (the schema is kept even when empty)."""
    df.write.mode("overwrite").parquet(path)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table as stored."""
    overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
