"""Data Vault load configurations derived from the business model and its lineage.

Inputs are the catalog graph views. The configurations are plain string tables
(``HUB_LOAD``, ``SATELLITE_LOAD``, ``LINK_LOAD``) for a downstream loader.

Naming rules, with ``U(x)`` the Unicode upper case of ``x``:

* hub ``H_ + U(object)``; aliased ``H_ + U(range) + _ + U(stage_table) + _ + U(stage_column)``
  when one stage table loads the same range hub through several lineage rows
* satellite ``H_ + U(object) + _S_ + U(object)``
* link ``L_ + U(domain) + _ + U(range) + _ + U(name)`` (blanks of the name become '_')

Column lists are joined by ',' in code-point order with duplicates kept; a
range object with k keys repeats each column k times, a pattern the downstream
loader expects and ``relationship_key_multiplicity`` reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaforge.functions.columns import counted_list
from metaforge.schemas import HUB_LOAD_COLUMNS, LINK_LOAD_COLUMNS, SATELLITE_LOAD_COLUMNS
from metaforge.sources.tables import CatalogGraph

VAULT_SCHEMA = "DATA_VAULT"
#: Optional column of hub and satellite loads: the distinct stage columns behind their list.
SOURCE_COLUMNS = "source_columns"


def _null():
    return F.lit(None).cast("string")


def _u(c: str):
    return F.upper(F.col(c))


def column_lineage(g: CatalogGraph) -> DataFrame:
    """``(target_id, stage_schema, stage_table, stage_column)`` for every lineage pair.

    Sources are resolved to their column, table and schema labels first, so the
    many-to-many pairing on ``resource_id`` only multiplies resolved rows.
    Nothing is de-duplicated and schemes are not checked.
    """
    col = g.attribute.select(F.col("id").alias("transforms_from"),
                             F.col("label").alias("stage_column"),
                             F.col("parent_id").alias("_table_id"))
    tbl = g.classifier.select(F.col("id").alias("_table_id"), F.col("label").alias("stage_table"),
                              F.col("in_collection").alias("_schema_id"))
    sch = g.collection.select(F.col("id").alias("_schema_id"),
                              F.col("label").alias("stage_schema"))
    sources = (g.transforms_from.join(col, "transforms_from")
               .join(tbl, "_table_id").join(sch, "_schema_id")
               .select("resource_id", "stage_schema", "stage_table", "stage_column"))
    return (g.transforms_to.join(sources, "resource_id")
            .select(F.col("transforms_to").alias("target_id"),
                    "stage_schema", "stage_table", "stage_column"))


def business_objects(g: CatalogGraph, model_id: str | None) -> DataFrame:
    """``(object_id, object_label, collection_id)``: classifiers under the model's collections."""
    coll = g.collection.filter(F.col("in_scheme") == F.lit(model_id)).select(
        F.col("id").alias("collection_id"))
    return (g.classifier.select(F.col("id").alias("object_id"),
                                F.col("label").alias("object_label"),
                                F.col("in_collection").alias("collection_id"))
            .join(coll, "collection_id")
            .select("object_id", "object_label", "collection_id"))


def business_attributes(g: CatalogGraph, model_id: str | None) -> DataFrame:
    """Attributes of the model's objects with ``is_key`` (a NULL key flag means not a key)."""
    objs = business_objects(g, model_id)
    return (g.attribute.select(F.col("id").alias("attribute_id"),
                               F.col("label").alias("attribute_label"),
                               F.col("parent_id").alias("object_id"), "identifying")
            .join(objs, "object_id")
            .select("attribute_id", "attribute_label", "object_id", "object_label",
                    "collection_id",
                    F.coalesce(F.col("identifying"), F.lit(False)).alias("is_key")))


def model_relationships(g: CatalogGraph, model_id: str | None) -> DataFrame:
    """The model's ``Relationship`` associations with range (required) and domain objects."""
    rel = g.association.filter((F.col("model_id") == F.lit(model_id)) &
                               (F.col("_type") == "Relationship"))
    rng = g.classifier.select(F.col("id").alias("range_id"), F.col("label").alias("range_label"))
    dom = g.classifier.select(F.col("id").alias("domain_id"),
                              F.col("label").alias("domain_label"))
    return (rel.select(F.col("id").alias("association_id"), "name",
                       F.col("has_domain").alias("domain_id"),
                       F.col("has_range").alias("range_id"))
            .join(rng, "range_id")
            .join(dom, "domain_id", "left")
            .select("association_id", "name", "domain_id", "domain_label", "range_id",
                    "range_label"))


def _key_attribute_loads(attrs: DataFrame, lineage: DataFrame, is_key: bool) -> DataFrame:
    """Per stage table and upper-cased object: the feeding stage columns, repeats kept.

    Rows are counted per stage column first, so a stage table that feeds one
    object through very many lineage rows ships one row per distinct column.
    """
    keys = ["stage_schema", "stage_table", "obj"]
    per_column = (attrs.filter(F.col("is_key") == F.lit(is_key))
                  .join(lineage, F.col("attribute_id") == F.col("target_id"))
                  .groupBy("stage_schema", "stage_table",
                           F.upper("object_label").alias("obj"), "stage_column")
                  .agg(F.count(F.lit(1)).alias("_c")))
    return per_column.groupBy(keys).agg(
        counted_list("stage_column", "_c").alias("columns"),
        F.array_sort(F.collect_list("stage_column")).alias(SOURCE_COLUMNS))


def hub_loads_from_keys(attrs: DataFrame, lineage: DataFrame, *extra: str) -> DataFrame:
    """One hub load per stage table and object whose business key the table feeds.

    ``extra`` may name ``SOURCE_COLUMNS``, the array of distinct columns behind the list.
    """
    hub = F.concat(F.lit("H_"), F.col("obj"))
    return _key_attribute_loads(attrs, lineage, True).select(
        F.col("stage_schema").alias("STAGE_SCHEMA"), F.col("stage_table").alias("STAGE_TABLE"),
        F.lit(VAULT_SCHEMA).alias("HUB_SCHEMA"), hub.alias("HUB_NAME"), hub.alias("HUB_ALIAS"),
        _null().alias("H_COLUMN_NAME"), _null().alias("BK_COLUMN_NAME"),
        F.col("columns").alias("BK_SOURCE_COLUMN_LIST"), _null().alias("SLICE_SRC_COLUMN_LIST"),
        *extra)


def hub_loads_from_relationships(g: CatalogGraph, rels: DataFrame, lineage: DataFrame,
                                 *extra: str) -> DataFrame:
    """Hub loads for the range object of each relationship.

    Every key attribute of the range object (any scheme) multiplies the
    relationship's lineage rows. Per (stage schema, stage table, range label)
    the row count decides aliasing and all stage columns, repeats included,
    form the list. The rows are first counted per stage column (combined in
    each task before the shuffle); count and list are then built once per group and
    joined to its columns. ``extra`` may name ``SOURCE_COLUMNS``.
    """
    keys = g.attribute.filter(F.col("identifying") == F.lit(True)).select(
        F.col("parent_id").alias("range_id"))
    part = ["stage_schema", "stage_table", "range_label"]
    per_column = (rels.join(keys, "range_id")
                  .join(lineage, F.col("association_id") == F.col("target_id"))
                  .groupBy(*part, "stage_column").agg(F.count(F.lit(1)).alias("_c")))
    repeated = F.array_repeat(F.col("stage_column"), F.col("_c").cast("int"))
    lists = per_column.groupBy(*part).agg(
        F.sum("_c").alias("_total"),
        F.array_join(F.array_sort(F.flatten(F.collect_list(repeated))), ",").alias("_columns"),
        F.array_sort(F.collect_list("stage_column")).alias(SOURCE_COLUMNS))
    hub = F.concat(F.lit("H_"), _u("range_label"))
    alias = F.when(F.col("_total") > 1,
                   F.concat(hub, F.lit("_"), _u("stage_table"), F.lit("_"), _u("stage_column"))
                   ).otherwise(hub)
    return per_column.join(lists, part).select(
        F.col("stage_schema").alias("STAGE_SCHEMA"), F.col("stage_table").alias("STAGE_TABLE"),
        F.lit(VAULT_SCHEMA).alias("HUB_SCHEMA"), hub.alias("HUB_NAME"), alias.alias("HUB_ALIAS"),
        _null().alias("H_COLUMN_NAME"), _null().alias("BK_COLUMN_NAME"),
        F.col("_columns").alias("BK_SOURCE_COLUMN_LIST"),
        _null().alias("SLICE_SRC_COLUMN_LIST"), *extra).distinct()


def hub_loads(from_keys: DataFrame, from_relationships: DataFrame, *extra: str) -> DataFrame:
    """Set union of both hub load kinds (NULLs compare equal)."""
    return from_keys.select(*HUB_LOAD_COLUMNS, *extra).union(
        from_relationships.select(*HUB_LOAD_COLUMNS, *extra)).distinct()


def satellite_loads(attrs: DataFrame, lineage: DataFrame, *extra: str) -> DataFrame:
    """One satellite load per stage table and object, over its non-key attributes."""
    hub = F.concat(F.lit("H_"), F.col("obj"))
    return _key_attribute_loads(attrs, lineage, False).select(
        F.col("stage_schema").alias("STAGE_SCHEMA"), F.col("stage_table").alias("STAGE_TABLE"),
        F.lit(VAULT_SCHEMA).alias("SAT_SCHEMA"),
        F.concat(hub, F.lit("_S_"), F.col("obj")).alias("SAT_NAME"),
        hub.alias("REFERENCED_OBJECT_NAME"), _null().alias("REFERENCED_HASH_COLUMN"),
        F.col("columns").alias("DELTA_HASH_SRC_COLUMN_LIST"), *extra)


def link_loads(rels: DataFrame, lineage: DataFrame) -> DataFrame:
    """Link loads per relationship and stage table, naming the range and domain hubs.

    The range hub takes the alias form when relationships with different
    names share (stage schema, stage table, range label). The input rows are
    reduced to their distinct (domain, name, stage column) per stage table and
    range before the window compares the largest and smallest name.
    """
    part = ["stage_schema", "stage_table", "range_label"]
    rows = (rels.filter(F.col("domain_label").isNotNull())
            .join(lineage, F.col("association_id") == F.col("target_id"))
            .select(*part, "domain_label", "name", "stage_column").distinct())
    w = Window.partitionBy(*part)
    differ = F.max("name").over(w) != F.min("name").over(w)
    rng, dom = _u("range_label"), _u("domain_label")
    hub1 = F.when(differ,
                  F.concat(F.lit("H_"), rng, F.lit("_"), _u("stage_table"), F.lit("_"),
                           _u("stage_column"))
                  ).otherwise(F.concat(F.lit("H_"), rng))
    return rows.select(
        F.col("stage_schema").alias("STAGE_SCHEMA"), F.col("stage_table").alias("STAGE_TABLE"),
        F.lit(VAULT_SCHEMA).alias("LINK_SCHEMA"),
        F.concat(F.lit("L_"), dom, F.lit("_"), rng, F.lit("_"),
                 F.replace(_u("name"), F.lit(" "), F.lit("_"))).alias("LINK_NAME"),
        F.concat(dom, F.lit("_"), rng, F.lit("_L")).alias("L_COLUMN_NAME"),
        hub1.alias("REFERENCED_HUB_NAME_1"),
        F.concat(F.lit("H_"), dom).alias("REFERENCED_HUB_NAME_2")).distinct()


def dangling_link_references(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Link ends that no hub load of the same stage table provides (exact match on alias)."""
    ends = links.select("STAGE_SCHEMA", "STAGE_TABLE", "LINK_NAME",
                        F.explode(F.array("REFERENCED_HUB_NAME_1", "REFERENCED_HUB_NAME_2"))
                        .alias("REFERENCED_HUB_NAME"))
    provided = hubs.select("STAGE_SCHEMA", "STAGE_TABLE",
                           F.col("HUB_ALIAS").alias("REFERENCED_HUB_NAME")).distinct()
    return (ends.join(provided, ["STAGE_SCHEMA", "STAGE_TABLE", "REFERENCED_HUB_NAME"],
                      "left_anti")
            .select("STAGE_SCHEMA", "STAGE_TABLE", "LINK_NAME", "REFERENCED_HUB_NAME")
            .distinct())


class VaultDerivation:
    """All derived frames of one catalog graph and business model, built once.

    The lineage frame feeds every config, so a caller that writes all three
    tables can persist or checkpoint ``lineage`` to compute it once.
    """

    def __init__(self, g: CatalogGraph, model_id: str | None):
        self.g = g
        self.model_id = model_id
        self.lineage = column_lineage(g)
        self.attributes = business_attributes(g, model_id)
        self.relationships = model_relationships(g, model_id)

    def with_lineage(self, lineage: DataFrame) -> "VaultDerivation":
        self.lineage = lineage
        return self

    def hubs_from_keys(self, *extra: str) -> DataFrame:
        return hub_loads_from_keys(self.attributes, self.lineage, *extra)

    def hubs_from_relationships(self, *extra: str) -> DataFrame:
        return hub_loads_from_relationships(self.g, self.relationships, self.lineage, *extra)

    def hubs(self, *extra: str) -> DataFrame:
        return hub_loads(self.hubs_from_keys(*extra), self.hubs_from_relationships(*extra), *extra)

    def satellites(self, *extra: str) -> DataFrame:
        return satellite_loads(self.attributes, self.lineage, *extra).select(
            *SATELLITE_LOAD_COLUMNS, *extra)

    def links(self) -> DataFrame:
        return link_loads(self.relationships, self.lineage).select(LINK_LOAD_COLUMNS)

    def dangling(self) -> DataFrame:
        return dangling_link_references(self.links(), self.hubs())


def hub_name_collisions(g: CatalogGraph, model_id: str | None) -> DataFrame:
    """Hub names produced by more than one business object of the model.

    Hub names upper-case the object label, so sibling or distant objects whose
    labels differ only in case share one hub and their key columns end up in
    one load configuration. The distinct spellings are listed (bounded by the
    case variants of one name); the objects are counted, not collected.
    """
    objs = business_objects(g, model_id)
    return (objs.groupBy(F.concat(F.lit("H_"), F.upper("object_label")).alias("HUB_NAME"))
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.array_sort(F.collect_set("object_label")).alias("labels"))
            .filter(F.col("objects") > 1))


def business_lineage_report(lineage: DataFrame, attrs: DataFrame) -> DataFrame:
    """Which stage column feeds which business attribute of which object (repeats kept)."""
    return (lineage.join(attrs, F.col("target_id") == F.col("attribute_id"))
            .select("stage_schema", "stage_table", "stage_column", "object_label",
                    "attribute_label", "is_key"))


def objects_without_business_key(g: CatalogGraph, model_id: str | None,
                                 rels: DataFrame) -> DataFrame:
    """Business objects with no key attribute, their attribute count and range uses."""
    objs = business_objects(g, model_id)
    per_obj = (g.attribute.groupBy(F.col("parent_id").alias("object_id"))
               .agg(F.count(F.lit(1)).alias("attributes"),
                    F.max(F.coalesce(F.col("identifying"), F.lit(False))).alias("_has_key")))
    ranges = rels.groupBy(F.col("range_id").alias("object_id")).agg(
        F.count(F.lit(1)).alias("range_of"))
    return (objs.join(per_obj, "object_id", "left").join(ranges, "object_id", "left")
            .filter(~F.coalesce(F.col("_has_key"), F.lit(False)))
            .select("object_id", "object_label",
                    F.coalesce("attributes", F.lit(0)).cast("bigint").alias("attributes"),
                    F.coalesce("range_of", F.lit(0)).cast("bigint").alias("range_of")))


def unmapped_business_attributes(attrs: DataFrame, lineage: DataFrame) -> DataFrame:
    """Business attributes that no resolvable stage column feeds."""
    fed = lineage.select(F.col("target_id").alias("attribute_id")).distinct()
    return (attrs.join(fed, "attribute_id", "left_anti")
            .select("attribute_id", "object_id", "object_label", "attribute_label", "is_key"))


def stage_columns_of_scheme(g: CatalogGraph, scheme: str | None) -> DataFrame:
    """``(attribute_id, stage_schema, stage_table, stage_column)`` of one scheme's columns."""
    sch = g.collection.filter(F.col("in_scheme") == F.lit(scheme)).select(
        F.col("id").alias("_schema_id"), F.col("label").alias("stage_schema"))
    tbl = g.classifier.select(F.col("id").alias("_table_id"), F.col("label").alias("stage_table"),
                              F.col("in_collection").alias("_schema_id"))
    return (g.attribute.select(F.col("id").alias("attribute_id"),
                               F.col("label").alias("stage_column"),
                               F.col("parent_id").alias("_table_id"))
            .join(tbl, "_table_id").join(sch, "_schema_id")
            .select("attribute_id", "stage_schema", "stage_table", "stage_column"))


def unmapped_stage_columns(g: CatalogGraph, source_scheme: str | None) -> DataFrame:
    """Stage columns that feed no transformation with at least one target."""
    with_target = g.transforms_to.select("resource_id").distinct()
    mapped = (g.transforms_from.join(with_target, "resource_id", "left_semi")
              .select(F.col("transforms_from").alias("attribute_id")).distinct())
    return stage_columns_of_scheme(g, source_scheme).join(mapped, "attribute_id", "left_anti")


def lineage_fanout(lineage: DataFrame) -> DataFrame:
    """Per stage column: lineage rows (repeats counted) and distinct targets."""
    return lineage.groupBy("stage_schema", "stage_table", "stage_column").agg(
        F.count(F.lit(1)).alias("lineage_rows"),
        F.count_distinct("target_id").alias("targets"))


def hub_load_summary(hubs: DataFrame) -> DataFrame:
    """Per hub: load rows, distinct stage tables and rows that use an alias."""
    return hubs.groupBy("HUB_NAME").agg(
        F.count(F.lit(1)).alias("load_rows"),
        F.count_distinct("STAGE_SCHEMA", "STAGE_TABLE").alias("stage_tables"),
        F.sum(F.when(~F.col("HUB_ALIAS").eqNullSafe(F.col("HUB_NAME")), 1).otherwise(0))
        .cast("bigint").alias("aliased_rows"))


def relationship_key_multiplicity(rel_hubs: DataFrame) -> DataFrame:
    """Relationship hub loads whose column list repeats entries (several range keys)."""
    keys = ["STAGE_SCHEMA", "STAGE_TABLE", "HUB_NAME", "BK_SOURCE_COLUMN_LIST"]
    parts = F.split(F.col("BK_SOURCE_COLUMN_LIST"), ",")
    return (rel_hubs.select(keys).distinct()
            .select(*keys, F.size(parts).cast("int").alias("entries"),
                    F.size(F.array_distinct(parts)).cast("int").alias("distinct_entries"))
            .filter(F.col("entries") > F.col("distinct_entries")))


def stage_table_vault_coverage(hubs: DataFrame, sats: DataFrame, links: DataFrame) -> DataFrame:
    """Per stage table, the number of hub, satellite and link loads (one shuffle)."""
    def tagged(df: DataFrame, kind: str) -> DataFrame:
        return df.select("STAGE_SCHEMA", "STAGE_TABLE", F.lit(kind).alias("kind"))

    rows = tagged(hubs, "hub").unionByName(tagged(sats, "sat")).unionByName(tagged(links, "link"))

    def n(kind: str):
        return F.sum(F.when(F.col("kind") == kind, 1).otherwise(0)).cast("bigint")

    return rows.groupBy("STAGE_SCHEMA", "STAGE_TABLE").agg(
        n("hub").alias("hub_loads"), n("sat").alias("satellite_loads"),
        n("link").alias("link_loads"))


def vault_config_diff(derived_hubs: DataFrame, exported_hubs: DataFrame) -> DataFrame:
    """Hub load tuples only derived ('added') or only exported ('removed')."""
    keys = ["STAGE_SCHEMA", "STAGE_TABLE", "HUB_ALIAS", "BK_SOURCE_COLUMN_LIST"]
    d = derived_hubs.select(keys).distinct()
    e = exported_hubs.select(keys).distinct()
    return (d.subtract(e).select(F.lit("added").alias("status"), *keys)
            .unionByName(e.subtract(d).select(F.lit("removed").alias("status"), *keys)))
