"""Publishing the warehouse's stage tree and the reporting tree into the catalog.

A publish builds the incoming assets of all three levels as DataFrames, merges
them into the catalog by path (never deleting) and writes the merged catalog
to a new location, with one outcome row per incoming asset beside it. The
number of Spark jobs does not depend on the number of schemas, tables or
columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.operators import assets as A
from metaforge.operators import metadata as md
from metaforge.schemas import ASSET_COLUMNS
from metaforge.sources.sinks import overwrite_table, read_back, write_and_read_back
from metaforge.sources.tables import REPORTING, SOURCE_SYSTEMS, Tables, scheme_id
from metaforge.session import work_location


@dataclass
class IncomingAssets:
    """The assets of one publish, and the start of all their paths."""

    root: str
    collections: DataFrame
    classifiers: DataFrame
    attributes: DataFrame

    def all(self) -> DataFrame:
        return A.union_assets(self.collections, self.classifiers, self.attributes)


def _parents(catalog: DataFrame) -> DataFrame:
    """The assets that others can lie below: names in a path are escaped, so its parts are plain."""
    return catalog.filter(~F.col("path").contains("/attributes/"))


def source_system_assets(t: Tables, catalog: DataFrame, tenant: str = A.DEFAULT_TENANT,
                         to_merge: bool = False) -> IncomingAssets:
    """Collections, classifiers and attributes of the stage tree, ids resolved against ``catalog``.

    With ``to_merge`` the ids of attributes are left to the merge with ``catalog``, which joins
    them by path anyway.
    """
    scheme = scheme_id(t.catalog_schemes, SOURCE_SYSTEMS)
    ids = A.existing_ids(_parents(catalog))
    lc = t.load_config
    names = lc.groupBy(F.col("stage_schema").alias("schema")).agg(
        F.max(F.concat(F.lit("Loading type: "), F.col("load_type"))).alias("description"))
    coll = A.collections(names, scheme, ids)
    tables = md.stage_tables(t.info_tables, lc)
    cls = A.classifiers(tables.select(F.col("table_schema").alias("schema"),
                                      F.col("table_name").alias("table"), "description"),
                        coll, scheme, ids)
    cols = md.stage_columns(t.info_columns, tables).select(
        F.col("table_schema").alias("schema"), F.col("table_name").alias("table"),
        F.col("column_name").alias("column"), "order")
    att = A.attributes(cols, cls, scheme, None if to_merge else A.existing_ids(catalog), tenant)
    return IncomingAssets(_root(scheme), coll, cls, att)


def _root(scheme: str | None) -> str:
    return f"schemes/{scheme}/" if scheme else ""


def business_rule_assets(t: Tables, catalog: DataFrame,
                         tenant: str = A.DEFAULT_TENANT) -> IncomingAssets:
    """The reporting tree: rule schemas, access-layer rules and their columns, to be merged."""
    scheme = scheme_id(t.catalog_schemes, REPORTING)
    ids = A.existing_ids(_parents(catalog))
    rules = t.business_rules
    names = md.rule_schemas(rules).select(F.col("business_rule_schema").alias("schema"),
                                          "description")
    coll = A.collections(names, scheme, ids)
    tables = (md.access_layer_rules(rules)
              .select(F.col("business_rule_schema").alias("schema"),
                      F.col("business_rule_name").alias("table"), "description").distinct())
    cls = A.classifiers(tables, coll, scheme, ids)
    cols = md.rule_columns(t.info_columns, rules).select(
        F.col("table_schema").alias("schema"), F.col("table_name").alias("table"),
        F.col("column_name").alias("column"), "order")
    att = A.attributes(cols, cls, scheme, None, tenant)
    return IncomingAssets(_root(scheme), coll, cls, att)


def publish(catalog: DataFrame, incoming: IncomingAssets, out_dir: str) -> DataFrame:
    """Merge ``incoming`` into ``catalog``, write catalog and outcomes below ``out_dir``.

    The catalog goes to ``out_dir/catalog`` (a new location, never the input's), with what
    happened to each asset beside it, and the outcomes to ``out_dir/outcomes``. Rerunning with the same inputs and
    ``out_dir`` overwrites both with the same rows. Returns the catalog as stored.
    """
    merged, outcomes = A.merge_and_report(
        catalog, incoming.all(), lambda rows: write_and_read_back(rows, f"{out_dir}/catalog"), incoming.root)
    overwrite_table(outcomes, f"{out_dir}/outcomes")
    return merged


def outcomes_of(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_back(spark, f"{out_dir}/outcomes")


# Jobs ----------------------------------------------------------------------

def collection_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One Collection per stage schema of the control table."""
    t = Tables(spark, base_dir)
    return source_system_assets(t, t.catalog_assets).collections.select(A.COLLECTION_COLUMNS)


def classifier_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One UmlClass per stage table, carrying its collection's id."""
    t = Tables(spark, base_dir)
    return source_system_assets(t, t.catalog_assets).classifiers.select(A.CLASSIFIER_COLUMNS)


def attribute_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One UmlAttribute per stage column, carrying its classifier's id and position."""
    t = Tables(spark, base_dir)
    return source_system_assets(t, t.catalog_assets).attributes.select(A.ATTRIBUTE_COLUMNS)


def asset_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON document of every published stage asset."""
    t = Tables(spark, base_dir)
    return A.asset_payloads(source_system_assets(t, t.catalog_assets).all())


def upsert_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog after merging freshly published stage columns."""
    t = Tables(spark, base_dir)
    cat = t.catalog_assets
    return A.upsert_assets(cat, source_system_assets(t, cat).attributes).select(ASSET_COLUMNS)


def upsert_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every asset of a source-systems publish."""
    t = Tables(spark, base_dir)
    cat = t.catalog_assets
    return A.upsert_outcomes(cat, source_system_assets(t, cat).all())


def publish_source_systems(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Publish the stage tree of ``base_dir`` into its catalog, writing below ``out_dir``."""
    t = Tables(spark, base_dir)
    cat = t.catalog_assets
    return publish(cat, source_system_assets(t, cat, to_merge=True), out_dir)


def publish_business_rules(spark: SparkSession, base_dir: str, out_dir: str,
                           catalog: DataFrame | None = None) -> DataFrame:
    """Publish the reporting tree into ``catalog`` (default: the folder's catalog)."""
    t = Tables(spark, base_dir)
    cat = t.catalog_assets if catalog is None else catalog
    return publish(cat, business_rule_assets(t, cat), out_dir)


def sync_source_systems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the stage tree; returns the merged catalog as written."""
    return publish_source_systems(spark, base_dir, work_location(spark, "sync_source_systems"))


def sync_business_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the reporting tree; returns the merged catalog as written."""
    return publish_business_rules(spark, base_dir, work_location(spark, "sync_business_rules"))


def republish_source_systems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish twice; the second run's outcomes over the catalog the first one wrote."""
    out = work_location(spark, "republish_source_systems")
    first = publish_source_systems(spark, base_dir, f"{out}/first")
    t = Tables(spark, base_dir)
    return A.upsert_outcomes(first, source_system_assets(t, first, to_merge=True).all())


def orphan_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog assets whose scheme, collection or parent reference points at nothing."""
    t = Tables(spark, base_dir)
    return A.orphan_assets(t.catalog_schemes, t.catalog_assets)


def duplicate_asset_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sibling assets whose labels collide ignoring case and outer blanks."""
    return A.duplicate_asset_labels(Tables(spark, base_dir).catalog_assets)


def stage_catalog_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between warehouse stage columns and the catalog's stage columns."""
    t = Tables(spark, base_dir)
    cat = t.catalog_assets
    scheme = scheme_id(t.catalog_schemes, SOURCE_SYSTEMS)
    published = source_system_assets(t, cat).attributes.select("path", "sort_order")
    held = cat.filter((F.col("asset_type") == "UmlAttribute") &
                      (F.col("model_id") == F.lit(scheme))).select("path", "sort_order")
    return A.stage_catalog_drift(published, held)
