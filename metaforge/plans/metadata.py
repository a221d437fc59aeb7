"""Jobs over the warehouse listings and control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaforge.operators import metadata as md
from metaforge.sources.tables import Tables, scan_info_columns as _scan_cols
from metaforge.sources.tables import scan_info_tables as _scan_tables


def scan_info_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse's table listing with a fixed schema."""
    return _scan_tables(Tables(spark, base_dir).info_tables)


def scan_info_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse's column listing with ordinal positions."""
    return _scan_cols(Tables(spark, base_dir).info_columns)


def stage_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage schemas to publish, one per control-table row."""
    return md.stage_schemas(Tables(spark, base_dir).load_config)


def stage_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables of the listed stage schemas, except names starting with VW."""
    t = Tables(spark, base_dir)
    return md.stage_tables(t.info_tables, t.load_config)


def stage_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the stage tables with their position."""
    t = Tables(spark, base_dir)
    return md.stage_columns(t.info_columns, md.stage_tables(t.info_tables, t.load_config))


def rule_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct schemas of all business rules."""
    return md.rule_schemas(Tables(spark, base_dir).business_rules)


def access_layer_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business rules loaded to the access layer."""
    return md.access_layer_rules(Tables(spark, base_dir).business_rules)


def rule_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the tables named like access-layer rules."""
    t = Tables(spark, base_dir)
    return md.rule_columns(t.info_columns, t.business_rules)


def view_name_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables where the name-based view rule and the declared table type disagree."""
    return md.view_name_mismatches(Tables(spark, base_dir).info_tables)


def load_config_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage schemas listed more than once and whether their load types disagree."""
    return md.load_config_conflicts(Tables(spark, base_dir).load_config)


def rules_without_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-layer rules whose table has no columns."""
    t = Tables(spark, base_dir)
    return md.rules_without_tables(t.business_rules, t.info_tables, t.info_columns)


def schema_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each warehouse schema and whether the control table lists it."""
    t = Tables(spark, base_dir)
    return md.schema_inventory(t.info_columns, t.load_config)


def approx_distinct_columns_per_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct column names per schema."""
    return md.approx_distinct_columns_per_schema(Tables(spark, base_dir).info_columns)
