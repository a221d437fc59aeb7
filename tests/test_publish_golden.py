"""Metadata selection and catalog publishing on small hand-built warehouse listings."""

import pytest
from pyspark.sql import functions as F

from metaforge.plans import metadata as M
from metaforge.plans import publish as P
from metaforge.schemas import INPUT_SCHEMAS

LOAD_CONFIG = [("ERP", "FULL", None), ("ERP", "DELTA", None), ("CRM", None, None)]
INFO_TABLES = [("ERP", "ORDERS"), ("ERP", "VW_ORDERS"), ("ERP", "VWAP"), ("ERP", "vw_keep"),
               ("CRM", "CONTACT"), ("BR", "VW_SALES"), ("BR", "DRAFT")]
INFO_COLUMNS = [("ERP", "ORDERS", "O_KEY", 1), ("ERP", "ORDERS", "O_TOTAL", 2),
                ("ERP", "VW_ORDERS", "O_KEY", 1), ("CRM", "CONTACT", "FULL_NAME", 1),
                ("BR", "VW_SALES", "NATION", 1), ("BR", "VW_SALES", "REVENUE", 2),
                ("BR", "DRAFT", "X", 1)]
RULES = [("BR", "VW_SALES", 1), ("BR", "DRAFT", 0), ("BR", "MISSING", 1), ("LAB", "TRIAL", 0)]
SCHEMES = [("bm", "Business Model", "BusinessModel"), ("src", "Source Systems", "SourceSystems"),
           ("rep", "Reporting", "Reporting")]


def write_folder(spark, folder, assets=()):
    def save(name, rows):
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")

    save("load_config", LOAD_CONFIG)
    save("info_tables", [(s, t, "BASE TABLE", None, None) for s, t in INFO_TABLES])
    save("info_columns", [(s, t, c, p, "VARCHAR", "YES", None) for s, t, c, p in INFO_COLUMNS])
    save("business_rules", RULES)
    save("catalog_schemes", SCHEMES)
    save("catalog_assets", list(assets))
    return folder


@pytest.fixture()
def folder(spark, scratch):
    return write_folder(spark, scratch)


def col(df, name):
    return sorted(r[0] for r in df.select(name).collect())


def test_metadata_selection(spark, folder):
    m1 = M.stage_schemas(spark, folder)
    assert m1.count() == 3
    assert m1.filter(F.col("stage_schema") == "CRM").first()["description"] is None
    assert col(M.stage_tables(spark, folder), "table_name") == ["CONTACT", "ORDERS", "vw_keep"]
    assert col(M.stage_columns(spark, folder), "column_name") == ["FULL_NAME", "O_KEY", "O_TOTAL"]
    assert col(M.rule_schemas(spark, folder), "business_rule_schema") == ["BR", "LAB"]
    assert col(M.access_layer_rules(spark, folder), "business_rule_name") == ["MISSING",
                                                                             "VW_SALES"]
    assert col(M.rule_columns(spark, folder), "column_name") == ["NATION", "REVENUE"]


def test_first_publish_into_empty_catalog(spark, folder, scratch):
    cat = P.publish_source_systems(spark, folder, f"{scratch}/out")
    kinds = {r["asset_type"]: r["count"] for r in cat.groupBy("asset_type").count().collect()}
    assert kinds == {"Collection": 2, "UmlClass": 3, "UmlAttribute": 3}
    erp = cat.filter((F.col("asset_type") == "Collection") & (F.col("label") == "ERP")).first()
    assert erp["description"] == "Loading type: FULL"
    assert erp["path"] == "schemes/src/collections/ERP"
    # every parent id resolves to an asset of the level above
    ids = {r["id"]: r["asset_type"] for r in cat.collect()}
    for r in cat.filter(F.col("asset_type") != "Collection").collect():
        assert ids[r["parent_id"]] == ("Collection" if r["asset_type"] == "UmlClass"
                                       else "UmlClass")
    outcomes = P.outcomes_of(spark, f"{scratch}/out")
    assert {r["outcome"] for r in outcomes.collect()} == {"created"}


def test_business_rules_publish(spark, folder, scratch):
    cat = P.publish_business_rules(spark, folder, f"{scratch}/out")
    kinds = {r["asset_type"]: r["count"] for r in cat.groupBy("asset_type").count().collect()}
    assert kinds == {"Collection": 2, "UmlClass": 2, "UmlAttribute": 2}
    assert {r["model_id"] for r in cat.filter(F.col("asset_type") != "Collection").collect()} == \
        {"rep"}


def test_second_publish_changes_nothing(spark, folder, scratch):
    first = P.publish_source_systems(spark, folder, f"{scratch}/one")
    again = write_folder(spark, f"{scratch}/two_in",
                         [tuple(r) + (None,) for r in first.collect()])
    second = P.publish_source_systems(spark, again, f"{scratch}/two")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    outcomes = P.outcomes_of(spark, f"{scratch}/two").collect()
    assert len(outcomes) == 8 and {r["outcome"] for r in outcomes} == {"unchanged"}


def test_curated_description_and_unrelated_asset_survive(spark, folder, scratch):
    first = P.publish_source_systems(spark, folder, f"{scratch}/one").collect()
    curated = []
    for r in first:
        t = list(r) + [None]
        if r["asset_type"] == "UmlAttribute" and r["label"] == "O_KEY":
            t[4] = "Curated: the order number"
        curated.append(tuple(t))
    curated.append(("other-1", "Collection", "schemes/x/collections/KEEP", "KEEP", "mine",
                    "WORKING", "x", None, None, None, None, None, None, None, None))
    again = write_folder(spark, f"{scratch}/two_in", curated)
    second = P.publish_source_systems(spark, again, f"{scratch}/two")
    okey = second.filter(F.col("label") == "O_KEY").first()
    assert okey["description"] == "Curated: the order number"
    assert second.filter(F.col("id") == "other-1").count() == 1
    assert second.count() == 9
