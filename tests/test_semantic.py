"""Semantic model requests, fact analytics and the approximate aggregates."""

import datetime as dt
import decimal
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metaforge.operators import semantic as S
from metaforge.operators.chat import chart_series
from metaforge.plans import analytics as A
from metaforge.plans import metadata as M
from metaforge.schemas import INPUT_SCHEMAS


def test_yearly_revenue_example(spark):
    D = decimal.Decimal
    fact = spark.createDataFrame(
        [(1, dt.date(2023, 12, 31), "X", D("10.00"), None),
         (2, dt.date(2024, 1, 1), "X", D("1.25"), None),
         (3, dt.date(2024, 6, 30), "X", D("2.50"), None),
         (4, dt.date(2024, 1, 1), "Y", None, None)], INPUT_SCHEMAS["fact_nation_orders"])
    got = [tuple(r) for r in S.yearly_revenue_per_nation(fact).collect()]
    assert got == [(2023, "X", D("10.00")), (2024, "X", D("3.75")), (2024, "Y", None)]


def test_year_grain_request_equals_verified_query(spark, sf001):
    v = A.view(spark, sf001)
    by_year = S.semantic_aggregate(v, ["revenue"], by=["nation"], time_dimension="orderdate",
                                   grain="year")
    verified = A.yearly_revenue_per_nation(spark, sf001)
    assert sorted(map(tuple, by_year.collect()), key=repr) == \
        sorted(map(tuple, verified.select("year", "nation", "revenue").collect()), key=repr)


def test_synonyms_resolve_and_unknown_terms_fail(spark, sf001):
    v = A.view(spark, sf001)
    syn = S.semantic_synonyms(v, [" Sales ", "INCOME"])
    assert syn.columns == ["year", "nation", "sales", "income"]
    assert syn.filter(~F.col("sales").eqNullSafe(F.col("income"))).count() == 0
    with pytest.raises(KeyError):
        S.semantic_synonyms(v, ["profit"])


def test_daily_fact_total_equals_yearly_total(spark, sf001):
    daily = A.daily_nation_revenue(spark, sf001)
    total = daily.agg(F.sum("revenue")).first()[0]
    yearly = S.yearly_revenue_per_nation(daily).agg(F.sum("revenue")).first()[0]
    assert total == yearly and total is not None


def test_chart_series_needs_a_numeric_column(spark):
    df = spark.createDataFrame([(2020, "A")], "year int, nation string")
    with pytest.raises(ValueError):
        chart_series(df)
    two = spark.createDataFrame([(2020, "A", 1.5, None)], "year int, nation string, s double, "
                                                          "t decimal(10,2)")
    assert sorted(map(tuple, chart_series(two).collect()), key=repr) == \
        sorted([("2020", "s", 1.5), ("2020", "t", None)], key=repr)


def test_quantiles_within_rank_error(spark, sf001):
    none = "<no nation>"
    got = {r["nation"] if r["nation"] is not None else none: r
           for r in A.approx_revenue_quantiles(spark, sf001).collect()}
    pdf = pd.read_parquet(os.path.join(sf001, "fact_nation_orders.parquet"))
    pdf = pdf[pdf.revenue.notna()]
    groups = pdf.groupby(pdf.nation.fillna(none))
    assert len(got) == groups.ngroups
    for key, g in groups:
        vals = np.sort(g.revenue.astype(float).to_numpy())
        n = len(vals)
        r = got[key]
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            below = np.sum(vals < v)
            at_or_below = np.sum(vals <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_distinct_estimate_within_error(spark, sf001):
    got = {r["table_schema"]: r for r in M.approx_distinct_columns_per_schema(spark, sf001)
           .collect()}
    pdf = pd.read_parquet(os.path.join(sf001, "info_columns.parquet"))
    for schema, g in pdf.groupby("table_schema"):
        exact = g.column_name.nunique()
        assert got[schema]["rows"] == len(g)
        assert abs(got[schema]["distinct_columns"] - exact) <= max(0.05 * exact, 2)


def test_dedupe_is_idempotent_and_unique(spark, sf001):
    once = A.dedupe_fact_loads(spark, sf001)
    assert once.count() == once.select("order_key").distinct().count()
    twice = S.dedupe_fact_loads(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_profile_samples_are_smallest_values(spark, sf001):
    prof = {r["dimension"]: r for r in A.profile_dimensions(spark, sf001).collect()}
    pdf = pd.read_parquet(os.path.join(sf001, "fact_nation_orders.parquet"))
    nations = sorted(pdf.nation.dropna().unique())
    assert list(prof["nation"]["sample_values"]) == nations[:4]
    assert prof["nation"]["distinct_values"] == len(nations)
    dates = sorted({d.isoformat() for d in pdf.orderdate.dropna()})
    assert list(prof["orderdate"]["sample_values"]) == dates[:4]
