"""Check derived load configurations against the warehouse that is to serve them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.functions.columns import never_broadcast
from metaforge.operators.vault import SOURCE_COLUMNS

_LOAD = ["load_table", "STAGE_SCHEMA", "STAGE_TABLE", "load_name"]


def config_problems(hubs: DataFrame, satellites: DataFrame, links: DataFrame, dangling: DataFrame,
                    info_columns: DataFrame) -> DataFrame:
    """All that keeps load configurations from running, one row per load, problem and item.

    ``hubs`` and ``satellites`` carry ``SOURCE_COLUMNS``; column lists are not split, as a name
    may hold a comma. Problems are ``missing_table``, ``missing_column``, ``missing_hub`` (an end
    of a link that no hub load provides) and ``key_type``: the hub is loaded from single columns
    of different types, so equal keys would not meet. Names match exactly.
    """
    def load(name: str, table: DataFrame, load_name: str, *columns) -> DataFrame:
        return table.select(F.lit(name).alias("load_table"), "STAGE_SCHEMA", "STAGE_TABLE",
                            F.col(load_name).alias("load_name"), *columns)

    hub = load("HUB_LOAD", hubs, "HUB_ALIAS", SOURCE_COLUMNS, "HUB_NAME")
    satellite = load("SATELLITE_LOAD", satellites, "SAT_NAME", SOURCE_COLUMNS)
    link = load("LINK_LOAD", links, "LINK_NAME")
    loads = hub.unionByName(satellite, allowMissingColumns=True).unionByName(
        link, allowMissingColumns=True)

    place = [F.col("table_schema").alias("STAGE_SCHEMA"), F.col("table_name").alias("STAGE_TABLE")]
    tables = never_broadcast(info_columns.select(*place).distinct())
    missing_tables = loads.join(tables, ["STAGE_SCHEMA", "STAGE_TABLE"], "left_anti").select(
        *_LOAD, F.lit("missing_table").alias("problem"), F.lit(None).cast("string").alias("item"))

    columns = never_broadcast(info_columns.select(
        *place, F.col("column_name").alias("item"), F.upper("data_type").alias("type")).distinct())
    sources = (loads.join(tables, ["STAGE_SCHEMA", "STAGE_TABLE"], "left_semi")
               .select(*_LOAD, "HUB_NAME", (F.size(SOURCE_COLUMNS) == 1).alias("single"),
                       F.explode(SOURCE_COLUMNS).alias("item"))
               .join(columns.withColumn("found", F.lit(True)),
                     ["STAGE_SCHEMA", "STAGE_TABLE", "item"], "left"))
    missing_columns = sources.filter("found is null").select(
        *_LOAD, F.lit("missing_column").alias("problem"), "item")

    keys = sources.filter("found and single and load_table = 'HUB_LOAD'")
    clashing = keys.groupBy("HUB_NAME").agg(
        F.min("type").alias("least"), F.max("type").alias("most")).filter("least != most")
    key_types = keys.join(clashing, "HUB_NAME", "left_semi").select(
        *_LOAD, F.lit("key_type").alias("problem"), "item")

    missing_hubs = load("LINK_LOAD", dangling, "LINK_NAME", F.lit("missing_hub").alias("problem"),
                        F.col("REFERENCED_HUB_NAME").alias("item"))
    return (missing_tables.unionByName(missing_columns).unionByName(key_types)
            .unionByName(missing_hubs).distinct())
