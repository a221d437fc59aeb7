"""Jobs deriving Data Vault load configurations from the catalog graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.operators import graph as G
from metaforge.operators import vault as V
from metaforge.operators.conform import conform_records as _conform
from metaforge.operators.vault_checks import config_problems
from metaforge.plans.exports import exported_records
from metaforge.schemas import CONFIG_TABLES, HUB_LOAD_COLUMNS, all_string_schema
from metaforge.session import ensure_checkpoint_dir, work_location
from metaforge.sources.sinks import overwrite_table, read_back, write_and_read_back
from metaforge.sources.tables import (BUSINESS_MODEL, SOURCE_SYSTEMS, Tables, graph_view_counts,
                                      scan_catalog_graph as _scan_graph, scheme_id)


def derivation(spark: SparkSession, base_dir: str,
               assets: DataFrame | None = None) -> V.VaultDerivation:
    """The vault derivation of a table folder (``assets`` overrides its catalog assets)."""
    g = _scan_graph(spark, base_dir, assets)
    model = scheme_id(Tables(spark, base_dir).catalog_schemes, BUSINESS_MODEL)
    return V.VaultDerivation(g, model)


def resolved_derivation(spark: SparkSession, base_dir: str) -> V.VaultDerivation:
    """The derivation with its lineage computed once, for jobs that use it several times.

    It is written as a table, whose size is known when the joins with it are planned.
    """
    d = derivation(spark, base_dir)
    return d.with_lineage(write_and_read_back(
        d.lineage, work_location(spark, "column_lineage") + "/rows"))


def scan_catalog_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each of the seven catalog graph views."""
    return graph_view_counts(_scan_graph(spark, base_dir))


def column_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lineage target with the stage schema, table and column feeding it."""
    return derivation(spark, base_dir).lineage


def business_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes of the business model's objects with a key flag."""
    return derivation(spark, base_dir).attributes.select(
        "attribute_id", "attribute_label", "object_id", "object_label", "collection_id",
        "is_key")


def model_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """The business model's relationships with their domain and range objects."""
    return derivation(spark, base_dir).relationships


def hub_loads_from_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hub loads of stage tables feeding an object's business key."""
    return derivation(spark, base_dir).hubs_from_keys()


def hub_loads_from_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hub loads for the range objects of relationships."""
    return derivation(spark, base_dir).hubs_from_relationships()


def hub_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """All hub loads as one de-duplicated set."""
    return resolved_derivation(spark, base_dir).hubs()


def satellite_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Satellite loads over the non-key attributes."""
    return derivation(spark, base_dir).satellites()


def link_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link loads per relationship and stage table."""
    return derivation(spark, base_dir).links()


def dangling_link_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link ends that no hub load of the same stage table provides."""
    return resolved_derivation(spark, base_dir).dangling()


def validate_vault_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the warehouse lacks to serve the derived hub, satellite and link loads."""
    d = resolved_derivation(spark, base_dir)
    out = work_location(spark, "validate_vault_config")
    hubs = write_and_read_back(d.hubs(V.SOURCE_COLUMNS), f"{out}/hubs")
    satellites = write_and_read_back(d.satellites(V.SOURCE_COLUMNS), f"{out}/satellites")
    links = write_and_read_back(d.links(), f"{out}/links")
    return config_problems(hubs, satellites, links,
                           V.dangling_link_references(links, hubs),
                           Tables(spark, base_dir).info_columns)


def objects_without_business_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business objects without a key, which get links but no hub load."""
    d = derivation(spark, base_dir)
    return V.objects_without_business_key(d.g, d.model_id, d.relationships)


def unmapped_business_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business attributes that no stage column feeds."""
    d = derivation(spark, base_dir)
    return V.unmapped_business_attributes(d.attributes, d.lineage)


def unmapped_stage_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published stage columns that feed no transformation target."""
    d = derivation(spark, base_dir)
    scheme = scheme_id(Tables(spark, base_dir).catalog_schemes, SOURCE_SYSTEMS)
    return V.unmapped_stage_columns(d.g, scheme)


def lineage_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage column: lineage rows and distinct targets."""
    return V.lineage_fanout(derivation(spark, base_dir).lineage)


def hub_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hub: load rows, stage tables and aliased rows."""
    return V.hub_load_summary(derivation(spark, base_dir).hubs())


def relationship_key_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relationship hub loads whose column list repeats columns."""
    return V.relationship_key_multiplicity(derivation(spark, base_dir).hubs_from_relationships())


def stage_table_vault_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage table: hub, satellite and link load counts."""
    d = resolved_derivation(spark, base_dir)
    return V.stage_table_vault_coverage(d.hubs(), d.satellites(), d.links())


def business_lineage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stage column feeds which business attribute of which object."""
    d = derivation(spark, base_dir)
    return V.business_lineage_report(d.lineage, d.attributes)


def hub_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hub names that several business objects produce."""
    d = derivation(spark, base_dir)
    return V.hub_name_collisions(d.g, d.model_id)


def lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every asset reachable through one or more transformations, with the shortest hop count."""
    t = Tables(spark, base_dir)
    return G.transitive_closure(G.lineage_edges(t.transforms_to, t.transforms_from))


def business_object_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business objects grouped into connected clusters through their relationships."""
    d = derivation(spark, base_dir)
    rels = d.relationships
    objs = V.business_objects(d.g, d.model_id).select(F.col("object_id").alias("node"))
    ends = (rels.select(F.col("range_id").alias("node"))
            .unionByName(rels.filter(F.col("domain_label").isNotNull())
                         .select(F.col("domain_id").alias("node"))))
    nodes = objs.unionByName(ends).distinct()
    edges = rels.filter(F.col("domain_label").isNotNull()).select(
        F.col("domain_id").alias("a"), F.col("range_id").alias("b"))
    comp = G.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("object_id"), F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"))


# Writing the config tables ---------------------------------------------------

def write_vault_config(spark: SparkSession, base_dir: str, target: str,
                       assets: DataFrame | None = None) -> DataFrame:
    """Derive HUB_LOAD, SATELLITE_LOAD and LINK_LOAD and overwrite them at ``target``.

    The lineage and all three configs are checkpointed before the first
    write, so a failure while deriving leaves the tables untouched and a rerun
    overwrites them with the same rows. Returns the three tables read back,
    tagged with ``table_name``.
    """
    ensure_checkpoint_dir(spark)
    plain = derivation(spark, base_dir, assets)
    graph = plain.g.persisted()
    d = V.VaultDerivation(graph, plain.model_id)
    d.with_lineage(d.lineage.checkpoint())
    derived = {"HUB_LOAD": d.hubs(), "SATELLITE_LOAD": d.satellites(),
               "LINK_LOAD": d.links()}
    ready = {name: df.select(CONFIG_TABLES[name]).checkpoint() for name, df in derived.items()}
    graph.unpersist()
    out = None
    for name, df in ready.items():
        path = f"{target}/{name}"
        overwrite_table(df, path)
        back = read_back(spark, path, all_string_schema(CONFIG_TABLES[name]))
        tagged = back.select(F.lit(name).alias("table_name"), *back.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    cols = ["table_name"] + list(dict.fromkeys(
        c for name in CONFIG_TABLES for c in CONFIG_TABLES[name]))
    return out.select(cols)


def sync_vault_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derive and overwrite the three config tables; returns them read back."""
    return write_vault_config(spark, base_dir, work_location(spark, "sync_vault_config"))


def overwrite_config_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """HUB_LOAD first holds the exported records, then the derived hub loads overwrite it."""
    path = work_location(spark, "overwrite_config_table") + "/HUB_LOAD"
    previous = _conform(exported_records(spark, base_dir, "HUB_LOAD"), HUB_LOAD_COLUMNS)
    overwrite_table(previous, path)
    overwrite_table(derivation(spark, base_dir).hubs().select(HUB_LOAD_COLUMNS), path)
    return read_back(spark, path, all_string_schema(HUB_LOAD_COLUMNS))


def vault_config_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hub load tuples only in the fresh derivation ('added') or only in the export ('removed')."""
    exported = _conform(exported_records(spark, base_dir, "HUB_LOAD"), HUB_LOAD_COLUMNS,
                        extras=[])
    return V.vault_config_diff(derivation(spark, base_dir).hubs(), exported)
