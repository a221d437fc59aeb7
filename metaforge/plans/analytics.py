"""Jobs over the access-layer fact and its semantic model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.operators import semantic as S
from metaforge.session import work_location
from metaforge.sources.sinks import write_and_read_back
from metaforge.sources.tables import Tables


def fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).fact_nation_orders


def view(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.semantic_view(fact(spark, base_dir))


def daily_nation_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the base fact (revenue per order day and nation) and write it as a table."""
    t = Tables(spark, base_dir)
    daily = S.daily_nation_revenue(t.orders, t.customer, t.nation)
    return write_and_read_back(daily, work_location(spark, "daily_nation_revenue") + "/fact")


def yearly_revenue_per_nation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's verified query: revenue by calendar year and nation, sorted."""
    return S.yearly_revenue_per_nation(fact(spark, base_dir))


def semantic_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact projected through the semantic model."""
    return view(spark, base_dir)


def semantic_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by month and nation for order dates in 2022-2024."""
    v = view(spark, base_dir)
    where = F.col("orderdate").between(F.lit(dt.date(2022, 1, 1)), F.lit(dt.date(2024, 12, 31)))
    return S.semantic_aggregate(v, ["revenue"], by=["nation"], time_dimension="orderdate",
                                grain="month", where=where)


def semantic_synonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue named by its synonyms 'Sales' and 'income', by year and nation."""
    return S.semantic_synonyms(view(spark, base_dir), ["Sales", "income"])


def profile_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniqueness and first distinct values of each dimension of the model."""
    return S.profile_dimensions(view(spark, base_dir))


def top_nations_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nations with the highest revenue in each year."""
    return S.top_nations_by_revenue(S.yearly_revenue(fact(spark, base_dir)))


def revenue_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue growth of each nation against its previous year."""
    return S.revenue_year_over_year(S.yearly_revenue(fact(spark, base_dir)))


def revenue_share_per_nation_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each nation's share of its year's revenue."""
    return S.revenue_share_per_nation_year(S.yearly_revenue(fact(spark, base_dir)))


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by year and nation with year subtotals and a grand total."""
    return S.revenue_rollup(fact(spark, base_dir))


def approx_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of revenue per nation."""
    return S.approx_revenue_quantiles(fact(spark, base_dir))


def dedupe_fact_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the latest load of each order; written to a new table and read back."""
    best = S.dedupe_fact_loads(fact(spark, base_dir))
    return write_and_read_back(best, work_location(spark, "dedupe_fact_loads") + "/fact")
