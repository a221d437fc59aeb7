"""Intermediate results kept in the cluster's shared folder.

A table written there survives lost executors, cuts the lineage and is read by
several later steps without being computed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from metaforge.session import shared_dir


def new_location(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back."""
    location = new_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
