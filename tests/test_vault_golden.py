"""Vault derivation on a small hand-built catalog with hand-derived expected rows.

The graph pins the naming and aliasing rules: a range object with two keys
(Order Line) repeats its columns and is aliased, two roles of one hub
(billed/shipped) share one column list, a range without keys (Channel) gets a
link but no hub load, labels keep their blanks, and assets of another scheme,
associations of another type and unmapped attributes produce nothing.
"""

import pytest
from pyspark.sql import functions as F

from metaforge.operators.vault import VaultDerivation
from metaforge.sources.tables import catalog_graph

SCHEMES = [("bm", "Business Model"), ("src", "Source Systems"), ("old", "Archived")]
COLLECTIONS = [("sales", "Sales", "bm"), ("erp", "ERP", "src"), ("crm", "CRM", "src"),
               ("legacy", "Legacy", "old")]
CLASSIFIERS = [("cust", "Customer", "sales"), ("ord", "Order", "sales"),
               ("line", "Order Line", "sales"), ("chan", "Channel", "sales"),
               ("ghost", "Ghost", "legacy"), ("t_cust", "CUSTOMER", "erp"),
               ("t_ord", "ORDERS", "erp"), ("t_line", "LINEITEM", "erp"),
               ("t_con", "CONTACT", "crm")]
ATTRIBUTES = [
    ("cust_no", "Number", "cust", True), ("cust_name", "Name", "cust", False),
    ("cust_seg", "Segment", "cust", None), ("ord_no", "Number", "ord", True),
    ("ord_total", "Total", "ord", False), ("line_ord", "Order", "line", True),
    ("line_no", "Position", "line", True), ("chan_name", "Name", "chan", False),
    ("ghost_no", "Number", "ghost", True), ("c_key", "C_KEY", "t_cust", None),
    ("c_name", "C_NAME", "t_cust", None), ("c_seg", "C_SEGMENT", "t_cust", None),
    ("o_key", "O_KEY", "t_ord", None), ("o_total", "O_TOTAL", "t_ord", None),
    ("o_bill", "O_BILL_TO", "t_ord", None), ("o_ship", "O_SHIP_TO", "t_ord", None),
    ("o_chan", "O_CHANNEL", "t_ord", None), ("o_top_ord", "O_TOP_ORDER", "t_ord", None),
    ("o_top_line", "O_TOP_LINE", "t_ord", None), ("l_ord", "L_ORDER", "t_line", None),
    ("l_no", "L_NO", "t_line", None), ("full_name", "FULL_NAME", "t_con", None)]
ASSOCIATIONS = [("r_bill", "bm", "Relationship", "billed to", "ord", "cust"),
                ("r_ship", "bm", "Relationship", "shipped to", "ord", "cust"),
                ("r_part", "bm", "Relationship", "part of", "line", "ord"),
                ("r_top", "bm", "Relationship", "top line", "ord", "line"),
                ("r_chan", "bm", "Relationship", "sold via", "ord", "chan"),
                ("r_other", "bm", "Other", "ignored", "cust", "ord")]
TRANSFORMATIONS = [("x1", "c_key", "cust_no,ghost_no,r_other"),
                   ("x2", "c_name,full_name", "cust_name"), ("x3", "c_seg", "cust_seg"),
                   ("x4", "o_key", "ord_no"), ("x5", "o_total", "ord_total"),
                   ("x6", "l_ord", "line_ord,r_part"), ("x7", "l_no", "line_no"),
                   ("x8", "o_bill", "r_bill"), ("x9", "o_ship", "r_ship"),
                   ("x10", "o_top_ord,o_top_line", "r_top"), ("x11", "o_chan", "r_chan")]

HUBS = {
    ("ERP", "CUSTOMER", "H_CUSTOMER", "H_CUSTOMER", "C_KEY"),
    ("ERP", "ORDERS", "H_ORDER", "H_ORDER", "O_KEY"),
    ("ERP", "LINEITEM", "H_ORDER LINE", "H_ORDER LINE", "L_NO,L_ORDER"),
    ("ERP", "LINEITEM", "H_ORDER", "H_ORDER", "L_ORDER"),
    ("ERP", "ORDERS", "H_CUSTOMER", "H_CUSTOMER_ORDERS_O_BILL_TO", "O_BILL_TO,O_SHIP_TO"),
    ("ERP", "ORDERS", "H_CUSTOMER", "H_CUSTOMER_ORDERS_O_SHIP_TO", "O_BILL_TO,O_SHIP_TO"),
    ("ERP", "ORDERS", "H_ORDER LINE", "H_ORDER LINE_ORDERS_O_TOP_LINE",
     "O_TOP_LINE,O_TOP_LINE,O_TOP_ORDER,O_TOP_ORDER"),
    ("ERP", "ORDERS", "H_ORDER LINE", "H_ORDER LINE_ORDERS_O_TOP_ORDER",
     "O_TOP_LINE,O_TOP_LINE,O_TOP_ORDER,O_TOP_ORDER"),
}
SATELLITES = {
    ("ERP", "CUSTOMER", "H_CUSTOMER_S_CUSTOMER", "H_CUSTOMER", "C_NAME,C_SEGMENT"),
    ("CRM", "CONTACT", "H_CUSTOMER_S_CUSTOMER", "H_CUSTOMER", "FULL_NAME"),
    ("ERP", "ORDERS", "H_ORDER_S_ORDER", "H_ORDER", "O_TOTAL"),
}
LINKS = {
    ("ERP", "ORDERS", "L_ORDER_CUSTOMER_BILLED_TO", "ORDER_CUSTOMER_L",
     "H_CUSTOMER_ORDERS_O_BILL_TO", "H_ORDER"),
    ("ERP", "ORDERS", "L_ORDER_CUSTOMER_SHIPPED_TO", "ORDER_CUSTOMER_L",
     "H_CUSTOMER_ORDERS_O_SHIP_TO", "H_ORDER"),
    ("ERP", "LINEITEM", "L_ORDER LINE_ORDER_PART_OF", "ORDER LINE_ORDER_L", "H_ORDER",
     "H_ORDER LINE"),
    ("ERP", "ORDERS", "L_ORDER_ORDER LINE_TOP_LINE", "ORDER_ORDER LINE_L", "H_ORDER LINE",
     "H_ORDER"),
    ("ERP", "ORDERS", "L_ORDER_CHANNEL_SOLD_VIA", "ORDER_CHANNEL_L", "H_CHANNEL", "H_ORDER"),
}
DANGLING = {
    ("ERP", "ORDERS", "L_ORDER_ORDER LINE_TOP_LINE", "H_ORDER LINE"),
    ("ERP", "ORDERS", "L_ORDER_CHANNEL_SOLD_VIA", "H_CHANNEL"),
}


@pytest.fixture(scope="module")
def derived(spark):
    schemes = spark.createDataFrame([(i, lbl, None) for i, lbl in SCHEMES],
                                    "id string, label string, scheme_type string")
    rows = ([(i, "Collection", lbl, s, None, None, None) for i, lbl, s in COLLECTIONS] +
            [(i, "UmlClass", lbl, None, c, None, None) for i, lbl, c in CLASSIFIERS] +
            [(i, "UmlAttribute", lbl, None, None, p, k) for i, lbl, p, k in ATTRIBUTES])
    assets = spark.createDataFrame(rows, "id string, asset_type string, label string, "
                                         "in_scheme string, in_collection string, "
                                         "parent_id string, identifying boolean")
    assoc = spark.createDataFrame(ASSOCIATIONS, "id string, model_id string, _type string, "
                                                "name string, has_domain string, has_range string")
    tf = spark.createDataFrame([(r, s) for r, srcs, _ in TRANSFORMATIONS for s in srcs.split(",")],
                               "resource_id string, transforms_from string")
    tt = spark.createDataFrame([(r, t) for r, _, tgts in TRANSFORMATIONS for t in tgts.split(",")],
                               "resource_id string, transforms_to string")
    return VaultDerivation(catalog_graph(schemes, assets, assoc, tt, tf), "bm")


def rows(df, cols):
    return [tuple(r) for r in df.select(cols).collect()]


def test_hub_loads(derived):
    got = rows(derived.hubs(), ["STAGE_SCHEMA", "STAGE_TABLE", "HUB_NAME", "HUB_ALIAS",
                                "BK_SOURCE_COLUMN_LIST"])
    assert sorted(got) == sorted(HUBS)
    constant = derived.hubs().select("HUB_SCHEMA", "H_COLUMN_NAME", "BK_COLUMN_NAME",
                                     "SLICE_SRC_COLUMN_LIST").distinct().collect()
    assert [tuple(r) for r in constant] == [("DATA_VAULT", None, None, None)]


def test_key_hubs_are_the_first_three(derived):
    got = rows(derived.hubs_from_keys(), ["STAGE_SCHEMA", "STAGE_TABLE", "HUB_NAME", "HUB_ALIAS",
                                          "BK_SOURCE_COLUMN_LIST"])
    assert sorted(got) == sorted([("ERP", "CUSTOMER", "H_CUSTOMER", "H_CUSTOMER", "C_KEY"),
                                  ("ERP", "ORDERS", "H_ORDER", "H_ORDER", "O_KEY"),
                                  ("ERP", "LINEITEM", "H_ORDER LINE", "H_ORDER LINE",
                                   "L_NO,L_ORDER")])


def test_satellite_loads(derived):
    got = rows(derived.satellites(), ["STAGE_SCHEMA", "STAGE_TABLE", "SAT_NAME",
                                      "REFERENCED_OBJECT_NAME", "DELTA_HASH_SRC_COLUMN_LIST"])
    assert sorted(got) == sorted(SATELLITES)
    assert derived.satellites().filter(F.col("REFERENCED_HASH_COLUMN").isNotNull()).count() == 0


def test_link_loads(derived):
    got = rows(derived.links(), ["STAGE_SCHEMA", "STAGE_TABLE", "LINK_NAME", "L_COLUMN_NAME",
                                 "REFERENCED_HUB_NAME_1", "REFERENCED_HUB_NAME_2"])
    assert sorted(got) == sorted(LINKS)


def test_dangling_link_references(derived):
    assert sorted(rows(derived.dangling(), ["STAGE_SCHEMA", "STAGE_TABLE", "LINK_NAME",
                                            "REFERENCED_HUB_NAME"])) == sorted(DANGLING)


def test_other_scheme_type_and_unmapped_give_nothing(derived):
    lineage_targets = {r[0] for r in derived.lineage.select("target_id").collect()}
    assert "ghost_no" in lineage_targets  # lineage itself does not check schemes
    attrs = {r[0] for r in derived.attributes.select("attribute_id").collect()}
    assert "ghost_no" not in attrs
    rels = {r[0] for r in derived.relationships.select("association_id").collect()}
    assert "r_other" not in rels
