"""Find columns that refer to keys of other tables from the values they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def comparable_columns(tables: dict[str, DataFrame]) -> list[tuple[int, str, str, str]]:
    """``(id, table, column, kind)`` of every column of integer or text type."""
    found = [(table, f.name, "integer" if isinstance(f.dataType, _INTEGERS) else "text")
             for table, df in tables.items() for f in df.schema.fields
             if isinstance(f.dataType, (*_INTEGERS, T.StringType))]
    return [(i, *column) for i, column in enumerate(found)]


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``(id, kind, value, rows)``: every distinct value of every comparable column.

    One aggregation for all tables; repeated values are counted in each task before the
    shuffle. Integers of any width have the same text.
    """
    columns, out = comparable_columns(tables), None
    for table, df in tables.items():
        cells = [F.struct(F.lit(i).alias("id"), F.lit(kind).alias("kind"),
                          F.col(f"`{name}`").cast("string").alias("value"))
                 for i, owner, name, kind in columns if owner == table]
        if cells:
            rows = df.select(F.inline(F.array(*cells)))
            out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no table has a column of integer or text type")
    return out.groupBy("id", "kind", "value").agg(F.count(F.lit(1)).alias("rows"))


def key_references(tables: dict[str, DataFrame], values: DataFrame, percent: int = 95) -> DataFrame:
    """Columns at least ``percent`` of whose distinct values occur in another table's key.

    ``values`` holds the stored ``column_values`` of ``tables``. A key is a column without NULLs
    and repeats. Columns meet at their common values: all columns that hold a value are
    gathered there, at most as many as the tables have, and only counts per pair of columns
    leave. ``closest`` marks the smallest key that a column refers to.
    """
    spark = values.sparkSession
    names = spark.createDataFrame(comparable_columns(tables),
                                  "id int, table_name string, column_name string, kind string")
    # One row per column from here on, so the broadcasts are bounded by the tables' width.
    sizes = values.groupBy("id").agg(
        F.count("value").alias("column_values"), F.sum("rows").alias("all_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("filled_rows"))
    columns = names.join(F.broadcast(sizes), "id").drop("kind")
    keys = columns.filter("column_values = all_rows").select(
        F.col("id").alias("key_id"), F.col("table_name").alias("key_table"),
        F.col("column_name").alias("key_column"), F.col("column_values").alias("key_values"))

    is_key = F.broadcast(keys.select(F.col("key_id").alias("id"), F.col("key_id")))
    holders = (values.filter("value is not null").join(is_key, "id", "left")
               .groupBy("kind", "value")
               .agg(F.collect_list(F.struct("id", "rows")).alias("holders"),
                    F.collect_list("key_id").alias("key_ids")))
    matches = (holders.select(F.explode("key_ids").alias("key_id"), "holders")
               .select("key_id", F.inline("holders"))
               .groupBy("id", "key_id")
               .agg(F.count(F.lit(1)).alias("matched"), F.sum("rows").alias("matched_rows")))
    referring = Window.partitionBy("table_name", "column_name")
    return (matches.join(F.broadcast(columns), "id").join(F.broadcast(keys), "key_id")
            .filter(F.col("table_name") != F.col("key_table"))
            .filter(F.col("matched") * 100 >= F.col("column_values") * percent)
            .select("table_name", "column_name", "key_table", "key_column", "column_values",
                    (F.col("column_values") - F.col("matched")).alias("unmatched_values"),
                    (F.col("filled_rows") - F.col("matched_rows")).alias("unmatched_rows"),
                    "key_values",
                    (F.col("key_values") == F.min("key_values").over(referring)).alias("closest")))
