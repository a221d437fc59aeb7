"""Gapless positions in groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, group: str, block: str, order: list[Column],
                  name: str) -> DataFrame:
    """Add ``name``: each row's position from 0 in its group, by block, then ``order``.

    ``block`` cuts every group into consecutive pieces of bounded size. Only the
    pieces are sorted, each in its own task; where a piece begins follows from the
    row counts of the pieces before it. NULL is a group of its own.
    """
    begin = Window.partitionBy("_group").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    begins = (df.groupBy(F.col(group).alias("_group"), F.col(block).alias("_block")).count()
              .select("_group", "_block",
                      F.coalesce(F.sum("count").over(begin), F.lit(0)).alias("_begin")))
    inside = Window.partitionBy(group, block).orderBy(*order)
    return (df.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(begins, F.col(group).eqNullSafe(F.col("_group"))
                  & F.col(block).eqNullSafe(F.col("_block")), "left")
            .withColumn(name, F.col("_begin") + F.col("_inside"))
            .drop("_group", "_block", "_begin", "_inside"))
