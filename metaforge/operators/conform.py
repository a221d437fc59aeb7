"""Conform exported config records to the config table columns.

A record is a JSON object whose keys may come in any case. Conforming
upper-cases the keys (the last of several keys that upper-case alike wins, in
document order), adds missing required columns as NULL and keeps extra keys as
further columns in ascending name order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.sources.json_records import json_mark, with_marks, without_marks

_ENTRIES = "__entries"


def _entries(record: Column) -> Column:
    # A map parse keeps keys in document order, repeated ones included. A value becomes the
    # text of a string, the JSON text of anything else, and NULL for null.
    mark = json_mark(record)
    return F.transform(
        F.map_entries(F.from_json(with_marks(record, mark), "map<string,string>")),
        lambda e: F.struct(without_marks(e["key"], mark).alias("key"),
                           without_marks(e["value"], mark).alias("value")))


def _last_value(key_upper: str) -> Column:
    hits = F.filter(F.col(_ENTRIES), lambda e: F.upper(e["key"]) == F.lit(key_upper))
    return F.try_element_at(hits, F.lit(-1))["value"]


def extra_keys(records: DataFrame, required: list[str], record: str = "record") -> list[str]:
    """Distinct upper-cased keys beyond ``required``, sorted: the extra output columns.

    The key vocabulary decides the output schema, so it is computed by a
    distributed distinct and only the distinct names reach the driver.
    """
    keys = (records.select(F.explode(F.map_keys(F.from_json(F.col(record), "map<string,string>")))
                           .alias("k"))
            .select(F.upper("k").alias("k")).distinct()
            .filter(~F.col("k").isin(required)))
    return sorted(r["k"] for r in keys.collect())


def conform_records(records: DataFrame, required: list[str], keep: tuple[str, ...] = (),
                    extras: list[str] | None = None, record: str = "record") -> DataFrame:
    """Conform JSON object records (``record`` column) to ``required`` + extra columns.

    ``keep`` columns lead the output; ``extras`` defaults to every extra key
    present in ``records``.
    """
    if extras is None:
        extras = extra_keys(records, required, record)
    e = records.select(*keep, _entries(F.col(record)).alias(_ENTRIES))
    return e.select(*keep, *[_last_value(k).alias(k) for k in list(required) + list(extras)])


def conform_columns(df: DataFrame, required: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform an already tabular frame the same way (idempotent on conformed output)."""
    by_upper: dict[str, str] = {}
    for c in df.columns:
        if c not in keep:
            by_upper[c.upper()] = c  # later columns win, like later keys
    extras = sorted(k for k in by_upper if k not in required)
    cols = [F.col(f"`{by_upper[k]}`").cast("string").alias(k) if k in by_upper
            else F.lit(None).cast("string").alias(k) for k in list(required) + extras]
    return df.select(*keep, *cols)


def export_key_profile(records: DataFrame) -> DataFrame:
    """Per target table and upper-cased key: occurrences, records and raw spellings."""
    objs = records.filter(F.col("is_object"))
    keys = objs.select("target_table", "batch_id", "record_pos",
                       F.explode(F.json_object_keys("record")).alias("key"))
    return (keys.groupBy("target_table", F.upper("key").alias("key_upper"))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("batch_id", "record_pos").alias("records"),
                 F.array_sort(F.collect_set("key")).alias("spellings")))
