"""Periods answered from daily summaries, within their stated errors."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from metaforge.plans.periods import revenue_of_periods, store_daily_summaries


def test_periods_from_summaries_in_batches(spark, sf001, scratch):
    fact = spark.read.parquet(os.path.join(sf001, "fact_nation_orders.parquet"))
    groups = defaultdict(list)
    for r in fact.select("orderdate", "nation", "order_key", "revenue").collect():
        day = r["orderdate"]
        for grain, month in (("month", day.month), ("quarter", (day.month - 1) // 3 * 3 + 1), ("year", 1)):
            groups[grain, day.replace(month=month, day=1), r["nation"]].append((r["order_key"], r["revenue"]))
    late = F.year("loaded_at") > F.year("orderdate")
    store_daily_summaries(fact.filter(~late), scratch + "/s", "1")
    store_daily_summaries(fact.filter(late), scratch + "/s", "2")
    store_daily_summaries(fact.filter(late), scratch + "/s", "2")  # again, as after a stop
    got = revenue_of_periods(spark, scratch + "/s").collect()
    assert {(r["grain"], r["period_start"], r["nation"]) for r in got} == set(groups)
    for r in got:
        rows = groups[r["grain"], r["period_start"], r["nation"]]
        values = sorted(v for _, v in rows if v is not None)
        assert r["revenue"] == (sum(values) if values else None)
        orders = len({k for k, _ in rows})
        assert abs(r["orders"] - orders) <= max(2, 0.05 * orders)
        if not values:
            assert r["median_revenue"] is None
            continue
        below = sum(float(v) < r["median_revenue"] for v in values)
        upto = sum(float(v) <= r["median_revenue"] for v in values)
        assert upto > below <= 0.52 * len(values) and upto >= 0.48 * len(values)
