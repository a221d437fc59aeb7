"""Problems of load configurations equal a plain check of every load."""

import os
from collections import defaultdict

import pytest

from metaforge.operators.vault import SOURCE_COLUMNS
from metaforge.operators.vault_checks import config_problems
from metaforge.plans import vault
from metaforge.sources.tables import Tables


def expected(hubs, satellites, links, dangling, info_columns):
    types = defaultdict(dict)
    for c in info_columns:
        types[c["table_schema"], c["table_name"]][c["column_name"]] = c["data_type"].upper()
    out, keys = set(), defaultdict(set)
    for name, loads, label in (("HUB_LOAD", hubs, "HUB_ALIAS"), ("SATELLITE_LOAD", satellites, "SAT_NAME"),
                               ("LINK_LOAD", links, "LINK_NAME")):
        for r in loads:
            place = r["STAGE_SCHEMA"], r["STAGE_TABLE"]
            load = (name, *place, r[label])
            if place not in types:
                out.add((*load, "missing_table", None))
                continue
            lists = r.get("BK_SOURCE_COLUMN_LIST", r.get("DELTA_HASH_SRC_COLUMN_LIST"))
            columns = set(lists.split(",")) if lists else set()
            out |= {(*load, "missing_column", c) for c in columns if c not in types[place]}
            if name == "HUB_LOAD" and len(columns) == 1 and columns <= set(types[place]):
                column, = columns
                keys[r["HUB_NAME"]].add((load, column, types[place][column]))
    for group in keys.values():
        if len({kind for *_, kind in group}) > 1:
            out |= {(*load, "key_type", column) for load, column, _ in group}
    return out | {("LINK_LOAD", r["STAGE_SCHEMA"], r["STAGE_TABLE"], r["LINK_NAME"], "missing_hub",
                   r["REFERENCED_HUB_NAME"]) for r in dangling}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_derived_loads(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no folder {folder}")
    parts = [[r.asDict() for r in df.collect()] for df in (
        vault.hub_loads(spark, base), vault.satellite_loads(spark, base), vault.link_loads(spark, base),
        vault.dangling_link_references(spark, base), Tables(spark, base).info_columns)]
    got = [tuple(r) for r in vault.validate_vault_config(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(*parts)


def test_a_comma_in_a_column_name(spark):
    place = "STAGE_SCHEMA string, STAGE_TABLE string, "
    hubs = spark.createDataFrame(
        [("S", "T", "H_A", "H_A", ["a,b"]), ("S", "U", "H_A", "H_A_U", ["k"]), ("S", "V", "H_A", "H_A_V", ["k"])],
        place + f"HUB_NAME string, HUB_ALIAS string, {SOURCE_COLUMNS} array<string>")
    satellites = spark.createDataFrame([], place + f"SAT_NAME string, {SOURCE_COLUMNS} array<string>")
    links = spark.createDataFrame([], place + "LINK_NAME string")
    dangling = spark.createDataFrame([], place + "LINK_NAME string, REFERENCED_HUB_NAME string")
    columns = spark.createDataFrame([("S", "T", "a,b", "text"), ("S", "U", "k", "NUMBER"), ("S", "U", "z", "TEXT")],
                                    "table_schema string, table_name string, column_name string, data_type string")
    got = {tuple(r)[2:] for r in config_problems(hubs, satellites, links, dangling, columns).collect()}
    assert got == {("T", "H_A", "key_type", "a,b"), ("U", "H_A_U", "key_type", "k"),
                   ("V", "H_A_V", "missing_table", None)}
