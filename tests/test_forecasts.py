"""Forecasts cover the stated months, beat last year's values and never see what they predict."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from metaforge.operators.forecasts import forecast_months, forecast_year
from metaforge.plans.periods import forecast_nation_revenue
from metaforge.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_backtest_beats_last_year(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    monthly = {(r["n"], r["m"]): r["a"] for r in Tables(spark, base).fact_nation_orders.groupBy(
        F.upper(F.trim("nation")).alias("n"), F.trunc("orderdate", "month").alias("m")).agg(
        F.sum("revenue").alias("a")).collect() if r["n"]}
    got = forecast_nation_revenue(spark, base).collect()
    last = max(m for _, m in monthly)
    assert len(got) == 24 * len({n for n, _ in monthly}) and all(r["forecast"] is not None for r in got)
    past = [r for r in got if r["kind"] == "backtest"]
    assert max(r["month"] for r in past) == last and len(past) * 2 == len(got)
    assert all(r["actual"] == (monthly.get((r["nation"], r["month"])) or 0) for r in past)
    assert all(r["actual"] is None and r["month"] > last for r in got if r["kind"] == "forecast")
    year_before = sum(abs((monthly.get((r["nation"], r["month"].replace(year=r["month"].year - 1))) or 0)
                          - r["actual"]) for r in past)
    assert sum(abs(r["forecast"] - float(r["actual"])) for r in past) <= 0.9 * float(year_before)


def test_last_year_changes_no_backtest_forecast(spark, sf001):
    fact = Tables(spark, sf001).fact_nation_orders.filter("nation is not null")
    last = fact.agg(F.max("orderdate")).first()[0]
    recent = F.col("orderdate") > F.lit(last.replace(year=last.year - 1, day=1)) + F.expr("interval 1 month")
    changed = fact.withColumn("revenue", F.when(recent, F.col("revenue") * 7).otherwise(F.col("revenue")))

    def backtest(rows):
        return {(r["nation"], r["month"]): r["forecast"] for r in forecast_months(
            rows, "nation", "orderdate", "revenue").filter("kind = 'backtest'").collect()}

    assert backtest(fact) == backtest(changed)


def test_short_and_empty_histories(spark):
    schema = "who string, day date, amount decimal(18,2)"
    one = spark.createDataFrame([("a", dt.date(2024, 2, 29), None), ("b", dt.date(2024, 1, 5), Decimal(12))], schema)
    got = forecast_months(one, "who", "day", "amount").collect()
    assert len(got) == 48 and all(r["forecast"] is not None for r in got)
    assert {r["forecast"] for r in got if r["kind"] == "backtest"} == {0.0}
    january = [r["forecast"] for r in got if r["who"] == "b" and r["month"] == dt.date(2025, 1, 1)]
    assert january == [12.0]
    assert forecast_months(one.limit(0), "who", "day", "amount").collect() == []


def test_a_steady_season_is_repeated():
    season = np.arange(12.0)
    assert np.allclose(forecast_year(np.tile(season, 4)), season)
    assert np.allclose(forecast_year(np.array([])), 0)
