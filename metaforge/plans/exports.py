"""Jobs over the JSON exports of load configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.operators.conform import conform_records as _conform
from metaforge.operators.conform import export_key_profile as _profile
from metaforge.schemas import CONFIG_TABLES, HUB_LOAD_COLUMNS
from metaforge.session import ensure_checkpoint_dir, work_location
from metaforge.sources.json_records import (parse_bodies, quarantine_of, quarantined_bodies,
                                            records_of, split_json_records)
from metaforge.sources.sinks import overwrite_table, read_back
from metaforge.sources.tables import Tables


def scan_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every element of every valid JSON-array export body."""
    ex = Tables(spark, base_dir).config_exports
    return split_json_records(ex).select("batch_id", "target_table", "record_pos", "record")


def export_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows set aside: NULL body, invalid JSON or not an array, with the reason."""
    return quarantined_bodies(Tables(spark, base_dir).config_exports)


def exported_records(spark: SparkSession, base_dir: str, target_table: str) -> DataFrame:
    """Object records exported for one config table."""
    ex = Tables(spark, base_dir).config_exports.filter(F.col("target_table") == target_table)
    return split_json_records(ex).filter(F.col("is_object"))


def conform_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported hub load records conformed to the HUB_LOAD columns, extras kept."""
    recs = exported_records(spark, base_dir, "HUB_LOAD")
    return _conform(recs, HUB_LOAD_COLUMNS, keep=("batch_id", "record_pos"))


def export_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys used in exported records: case variants and extra keys per target table."""
    return _profile(split_json_records(Tables(spark, base_dir).config_exports))


LOAD_SUMMARY = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("records", T.LongType()),
    T.StructField("extra_columns", T.ArrayType(T.StringType())),
    T.StructField("bad_bodies", T.LongType()), T.StructField("dropped_elements", T.LongType())])


def load_exports_into(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Conform every export into its config table at ``target/<TABLE>`` (overwrite).

    Bodies are parsed once (checkpointed); bad bodies are written to
    ``target/quarantine``. A table without records is written empty with its
    required columns. Returns one summary row per table.
    """
    ensure_checkpoint_dir(spark)
    parsed = parse_bodies(Tables(spark, base_dir).config_exports).checkpoint()
    overwrite_table(quarantine_of(parsed), f"{target}/quarantine")
    elements = records_of(parsed).checkpoint()
    stats = {r["target_table"]: (r["dropped"], r["bad"]) for r in (
        elements.groupBy("target_table")
        .agg(F.sum(F.when(~F.col("is_object"), 1).otherwise(0)).alias("dropped"),
             F.lit(0).alias("bad"))
        .unionByName(parsed.filter(F.col("quarantine_reason").isNotNull())
                     .groupBy("target_table")
                     .agg(F.lit(0).alias("dropped"), F.count(F.lit(1)).alias("bad")))
        .groupBy("target_table").agg(F.sum("dropped").alias("dropped"),
                                     F.sum("bad").alias("bad"))
        .collect())}
    objects = elements.filter(F.col("is_object"))
    keys = (objects.select("target_table",
                           F.explode(F.map_keys(F.from_json("record", "map<string,string>")))
                           .alias("k"))
            .select("target_table", F.upper("k").alias("k")).distinct().collect())
    rows = []
    for table, required in CONFIG_TABLES.items():
        extras = sorted({r["k"] for r in keys if r["target_table"] == table} - set(required))
        conformed = _conform(objects.filter(F.col("target_table") == table), required,
                             extras=extras)
        path = f"{target}/{table}"
        overwrite_table(conformed, path)
        written = read_back(spark, path).count()
        dropped, bad = stats.get(table, (0, 0))
        rows.append((table, written, extras, int(bad or 0), int(dropped or 0)))
    return spark.createDataFrame(rows, LOAD_SUMMARY)


def load_config_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all exported records into the three config tables; one summary row per table."""
    return load_exports_into(spark, base_dir, work_location(spark, "load_config_exports"))
