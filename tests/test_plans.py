"""Plan shape: no Python UDFs, no cartesian products, filters and columns pushed to scans."""

import re

import pytest

from metaforge.plans import analytics, chat, metadata, publish, vault

CORE = [
    (metadata.stage_tables, "stage_tables"), (metadata.stage_columns, "stage_columns"),
    (publish.attribute_assets, "attribute_assets"), (publish.upsert_outcomes, "upsert_outcomes"),
    (vault.hub_loads, "hub_loads"), (vault.link_loads, "link_loads"),
    (vault.dangling_link_references, "dangling_link_references"),
    (analytics.yearly_revenue_per_nation, "yearly_revenue_per_nation"),
    (chat.message_items, "message_items"), (chat.question_frequency, "question_frequency"),
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn,name", CORE, ids=[n for _, n in CORE])
def test_no_python_and_no_cartesian(spark, sf0001, fn, name):
    p = plan(fn(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name} plans {bad}"


def test_stage_table_filter_reaches_the_scan(spark, sf0001):
    p = plan(metadata.stage_tables(spark, sf0001))
    assert "PushedFilters: [IsNotNull(table_name), Not(StringStartsWith(table_name,VW))" in p
    scans = [line for line in p.splitlines() if "info_tables" in line and "ReadSchema" in line]
    assert scans and all("row_count" not in s and "created" not in s for s in scans)


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(analytics.yearly_revenue_per_nation(spark, sf0001))
    scan = [line for line in p.splitlines() if "fact_nation_orders" in line][0]
    assert "loaded_at" not in scan and "order_key" not in scan


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    p = plan(analytics.top_nations_by_revenue(spark, sf0001))
    assert "WindowGroupLimit" in p


def test_a_repeated_publish_looks_up_no_attribute_ids(spark, sf0001):
    lookups = re.findall(r"FileScan parquet \[id#\d+,path#\d+\].*", plan(
        publish.republish_source_systems(spark, sf0001)))
    assert lookups and all("/attributes/" in scan for scan in lookups)


def broadcast_parts(df) -> str:
    """The parts of the plan whose rows are sent whole to every executor."""
    parts, depth = [], None
    for line in plan(df).splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        depth = None if depth is not None and at <= depth else depth
        if depth is None and "BroadcastExchange" in line:
            depth = at
        if depth is not None:
            parts.append(line)
    return "\n".join(parts)


def unwritten(df, path):
    return df


def test_checked_columns_are_never_broadcast(spark, sf0001, monkeypatch):
    monkeypatch.setattr(vault, "write_and_read_back", unwritten)
    sent = broadcast_parts(vault.validate_vault_config(spark, sf0001))
    assert "data_type" not in sent
