"""Declared schemas of the input tables and of the config outputs.

Every reader applies these instead of inferring, so a changed file type fails
loudly at the scan rather than shifting semantics downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONTENT_ITEM = _struct(("type", S), ("text", S), ("suggestions", T.ArrayType(S)), ("statement", S))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "info_tables": _struct(("table_schema", S), ("table_name", S), ("table_type", S),
                           ("row_count", L), ("created", TS)),
    "info_columns": _struct(("table_schema", S), ("table_name", S), ("column_name", S),
                            ("ordinal_position", I), ("data_type", S), ("is_nullable", S),
                            ("column_comment", S)),
    "load_config": _struct(("stage_schema", S), ("load_type", S), ("source_system", S)),
    "business_rules": _struct(("business_rule_schema", S), ("business_rule_name", S),
                              ("access_layer_load", I)),
    "catalog_schemes": _struct(("id", S), ("label", S), ("scheme_type", S)),
    "catalog_assets": _struct(("id", S), ("asset_type", S), ("path", S), ("label", S),
                              ("description", S), ("status", S), ("in_scheme", S),
                              ("in_collection", S), ("parent_id", S), ("model_id", S),
                              ("identifying", B), ("sort_order", I), ("public_state", S),
                              ("tenant_id", S), ("updated_at", TS)),
    "catalog_associations": _struct(("id", S), ("model_id", S), ("_type", S), ("name", S),
                                    ("has_domain", S), ("has_range", S)),
    "transforms_to": _struct(("resource_id", S), ("transforms_to", S)),
    "transforms_from": _struct(("resource_id", S), ("transforms_from", S)),
    "published_columns": _struct(("attribute_id", S), ("published_at", TS), ("data_type", S),
                                 ("is_nullable", S)),
    "column_tags": _struct(("attribute_id", S), ("table_schema", S), ("table_name", S),
                           ("column_name", S)),
    "fact_nation_orders": _struct(("order_key", L), ("orderdate", T.DateType()), ("nation", S),
                                  ("revenue", T.DecimalType(18, 2)), ("loaded_at", TS)),
    "chat_messages": _struct(("conv_id", L), ("turn", L), ("role", S), ("request_id", S),
                             ("content", T.ArrayType(CONTENT_ITEM)), ("sent_at", TS)),
    "config_exports": _struct(("batch_id", L), ("target_table", S), ("stage_schema", S),
                              ("exported_at", TS), ("body", S)),
    "orders": _struct(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S),
                      ("o_totalprice", T.DoubleType()), ("o_orderdate", TS),
                      ("o_orderpriority", S)),
    "customer": _struct(("c_custkey", L), ("c_name", S), ("c_nationkey", I),
                        ("c_acctbal", T.DoubleType()), ("c_mktsegment", S)),
    "nation": _struct(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
}

# Catalog asset columns as the merge jobs return them (the stored table adds
# updated_at).
ASSET_COLUMNS = ["id", "asset_type", "path", "label", "description", "status", "in_scheme",
                 "in_collection", "parent_id", "model_id", "identifying", "sort_order",
                 "public_state", "tenant_id"]

# Required columns of the three Data Vault load config tables, in table order.
HUB_LOAD_COLUMNS = ["STAGE_SCHEMA", "STAGE_TABLE", "HUB_SCHEMA", "HUB_NAME", "HUB_ALIAS",
                    "H_COLUMN_NAME", "BK_COLUMN_NAME", "BK_SOURCE_COLUMN_LIST",
                    "SLICE_SRC_COLUMN_LIST"]
SATELLITE_LOAD_COLUMNS = ["STAGE_SCHEMA", "STAGE_TABLE", "SAT_SCHEMA", "SAT_NAME",
                          "REFERENCED_OBJECT_NAME", "REFERENCED_HASH_COLUMN",
                          "DELTA_HASH_SRC_COLUMN_LIST"]
LINK_LOAD_COLUMNS = ["STAGE_SCHEMA", "STAGE_TABLE", "LINK_SCHEMA", "LINK_NAME", "L_COLUMN_NAME",
                     "REFERENCED_HUB_NAME_1", "REFERENCED_HUB_NAME_2"]
CONFIG_TABLES = {"HUB_LOAD": HUB_LOAD_COLUMNS, "SATELLITE_LOAD": SATELLITE_LOAD_COLUMNS,
                 "LINK_LOAD": LINK_LOAD_COLUMNS}


def all_string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, S, True) for c in columns])
