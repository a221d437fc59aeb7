"""Warehouse metadata: what the publish jobs take from the listings and control tables.

All parents are handled as DataFrames and matched with semi joins, so the
number of Spark jobs does not grow with the number of schemas or tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.functions.columns import trim_ws


def stage_schemas(load_config: DataFrame) -> DataFrame:
    """One row per control-table row (not de-duplicated) with its loading-type description."""
    s = F.col("stage_schema")
    return load_config.select(
        s, s.alias("business_key"), s.alias("label"),
        F.concat(F.lit("Loading type: "), F.col("load_type")).alias("description"))


def stage_tables(info_tables: DataFrame, load_config: DataFrame) -> DataFrame:
    """Tables of the listed stage schemas whose name does not start with 'VW' (case-sensitive)."""
    listed = load_config.select(F.col("stage_schema").alias("table_schema"))
    name = F.col("table_name")
    return (info_tables.filter(~name.startswith("VW"))
            .join(listed, "table_schema", "left_semi")
            .select("table_schema", name, name.alias("business_key"), name.alias("label"),
                    F.lit("Stage table").alias("description")))


def stage_columns(info_columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Columns of the given tables with their position as ``order``."""
    keys = tables.select("table_schema", "table_name")
    c = F.col("column_name")
    return (info_columns.join(keys, ["table_schema", "table_name"], "left_semi")
            .select("table_schema", "table_name", c, c.alias("business_key"), c.alias("label"),
                    F.col("ordinal_position").cast("int").alias("order")))


def rule_schemas(business_rules: DataFrame) -> DataFrame:
    """Distinct schemas of all business rules, whatever their access-layer flag."""
    s = F.col("business_rule_schema")
    return (business_rules.select(s).distinct()
            .select(s, s.alias("business_key"), s.alias("label"),
                    F.lit("Business Rules collection").alias("description")))


def access_layer_rules(business_rules: DataFrame) -> DataFrame:
    """Rules with ``access_layer_load = 1``, repeats kept."""
    n = F.col("business_rule_name")
    return (business_rules.filter(F.col("access_layer_load") == 1)
            .select("business_rule_schema", n, n.alias("business_key"), n.alias("label"),
                    F.lit("Business Rule").alias("description")))


def rule_columns(info_columns: DataFrame, business_rules: DataFrame) -> DataFrame:
    """Columns of the tables named like access-layer rules; a repeated rule adds nothing."""
    rules = access_layer_rules(business_rules).select(
        F.col("business_rule_schema").alias("table_schema"),
        F.col("business_rule_name").alias("table_name"))
    return stage_columns(info_columns, rules)


def view_name_mismatches(info_tables: DataFrame) -> DataFrame:
    """Tables where the name-based 'VW' rule and the declared table type disagree."""
    by_name = F.col("table_name").startswith("VW")
    is_view = F.col("table_type") == "VIEW"
    return (info_tables.filter(by_name != is_view)
            .select("table_schema", "table_name", "table_type",
                    by_name.alias("excluded_by_name")))


def load_config_conflicts(load_config: DataFrame) -> DataFrame:
    """Stage schemas listed more than once, and whether their load types disagree."""
    lt = F.col("load_type")
    norm = F.upper(trim_ws(lt))
    return (load_config.groupBy("stage_schema")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.array_sort(F.collect_set(lt)).alias("load_types"),
                 F.count_distinct(norm).alias("_kinds"),
                 F.count(lt).alias("_filled"))
            .filter(F.col("listings") > 1)
            .select("stage_schema", "listings", "load_types",
                    ((F.col("_kinds") > 1) |
                     ((F.col("_filled") > 0) & (F.col("_filled") < F.col("listings"))))
                    .alias("conflicting")))


def rules_without_tables(business_rules: DataFrame, info_tables: DataFrame,
                         info_columns: DataFrame) -> DataFrame:
    """Access-layer rules whose table has no columns in the listing."""
    keys = ["table_schema", "table_name"]
    rules = (business_rules.filter(F.col("access_layer_load") == 1)
             .select(F.col("business_rule_schema").alias("table_schema"),
                     F.col("business_rule_name").alias("table_name"))
             .distinct())
    missing = rules.join(info_columns.select(*keys), keys, "left_anti")
    listed = info_tables.select(*keys).distinct().withColumn("in_info_tables", F.lit(True))
    return (missing.join(listed, keys, "left")
            .select(F.col("table_schema").alias("business_rule_schema"),
                    F.col("table_name").alias("business_rule_name"),
                    F.coalesce("in_info_tables", F.lit(False)).alias("in_info_tables")))


def schema_inventory(info_columns: DataFrame, load_config: DataFrame) -> DataFrame:
    """Per schema: tables, columns, the widest table (ties: smallest name) and whether it is listed."""
    per_table = info_columns.groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("n"))
    # min over (-width, name) picks the widest table and, among equals, the smallest name.
    widest = F.min(F.struct((-F.col("n")).alias("neg"), F.col("table_name").alias("name")))
    per_schema = per_table.groupBy("table_schema").agg(
        F.count(F.lit(1)).alias("tables"), F.sum("n").alias("columns"), widest.alias("w"))
    listed = (load_config.select(F.col("stage_schema").alias("table_schema")).distinct()
              .withColumn("listed", F.lit(True)))
    return (per_schema.join(listed, "table_schema", "left")
            .select("table_schema", F.col("tables").cast("bigint"),
                    F.col("columns").cast("bigint"),
                    F.col("w.name").alias("widest_table"),
                    (-F.col("w.neg")).cast("bigint").alias("widest_columns"),
                    F.coalesce("listed", F.lit(False)).alias("listed")))


def approx_distinct_columns_per_schema(info_columns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct column names per schema."""
    return info_columns.groupBy("table_schema").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("column_name", rsd).cast("bigint").alias("distinct_columns"))
