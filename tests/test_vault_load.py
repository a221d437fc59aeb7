"""Loading the vault in batches, again, and after a stop."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from metaforge.operators import vault_load
from metaforge.operators.history import changes
from metaforge.plans.vault_load import load_orders_into


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_batches_and_repeats_give_the_same_vault(spark, sf0001, scratch):
    fact = spark.read.parquet(os.path.join(sf0001, "fact_nation_orders.parquet"))
    fact = fact.filter("order_key % 10 = 0 or nation is null")
    whole = _rows(load_orders_into(spark, fact, f"{scratch}/whole"))
    assert _rows(load_orders_into(spark, fact, f"{scratch}/whole")) == whole

    middle = fact.select(F.expr("percentile_approx(unix_micros(loaded_at::timestamp), 0.5)")).first()[0]
    early = F.expr("unix_micros(loaded_at::timestamp)") <= middle
    load_orders_into(spark, fact.filter(early), f"{scratch}/parts")
    shutil.rmtree(f"{scratch}/parts/H_NATION")  # as if the run had stopped before this table
    load_orders_into(spark, fact.filter(early), f"{scratch}/parts")
    assert _rows(load_orders_into(spark, fact.filter(~early), f"{scratch}/parts")) == whole


def test_history_of_an_order(spark, scratch):
    # Loads made up for the test: a tie, a return to older values, and a repeated row.
    rows = [(1, "2024-01-01", 5), (1, "2024-02-01", 7), (1, "2024-02-01", 6), (1, "2024-02-01", None),
            (1, "2024-03-01", 7), (1, "2024-04-01", 5), (1, "2024-04-01", 5), (2, "2024-01-01", None)]
    fact = spark.createDataFrame(rows, "order_key long, loaded_at string, revenue int").select(
        "order_key", F.lit("2023-12-31").cast("date").alias("orderdate"), F.lit("A").alias("nation"),
        F.col("revenue").cast("decimal(18,2)"), F.col("loaded_at").cast("timestamp_ntz"))
    got = load_orders_into(spark, fact, scratch + "/v").filter("table_name = 'H_ORDER_S_ORDER'")
    assert sorted((r["order_key"], str(r["load_date"])[5:7], r["revenue"] and int(r["revenue"]))
                  for r in got.collect()) == [(1, "01", 5), (1, "02", 7), (1, "04", 5), (2, "01", None)]


def test_loads_are_compared_by_their_short_keys(spark, sf0001, scratch, monkeypatch):
    compared = []
    monkeypatch.setattr(vault_load, "changes", lambda rows, by, *rest: compared.append((by, rows.columns))
                        or changes(rows, by, *rest))
    fact = spark.read.parquet(os.path.join(sf0001, "fact_nation_orders.parquet"))
    load_orders_into(spark, fact, f"{scratch}/v")
    assert compared == [(["order_key"], ["order_key", "revenue", "orderdate", "load_date"])]
