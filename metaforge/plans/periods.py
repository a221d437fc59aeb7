"""Revenue of calendar periods: from daily summaries, restated, forecast, and beside other facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.functions.columns import trim_ws
from metaforge.operators import restatements as R
from metaforge.operators import summaries as S
from metaforge.operators.forecasts import forecast_months
from metaforge.session import work_location
from metaforge.sources.sinks import overwrite_table
from metaforge.sources.tables import Tables


def store_daily_summaries(fact: DataFrame, target: str, batch: str) -> None:
    """Summarise the rows of a batch per day and nation below ``target``.

    Batches are combined when they are read: a new day, or late rows of an old one, need only
    their own rows. Storing a batch again replaces it.
    """
    overwrite_table(S.summarize(fact, ["orderdate", "nation"], "order_key", "revenue"),
                    f"{target}/batch={batch}")


def revenue_of_periods(spark: SparkSession, target: str) -> DataFrame:
    """Revenue, distinct orders and median order revenue of each month, quarter and year."""
    periods = S.by_period(spark.read.parquet(target), "orderdate", ["nation"])
    return periods.select("grain", "period_start", "nation", F.col("total").cast("decimal(28,2)").alias("revenue"),
                          S.distinct_keys().alias("orders"), S.quantile(0.5).alias("median_revenue"))


def summarize_revenue_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries of all days, stored and then combined to months, quarters and years."""
    target = work_location(spark, "revenue_summaries")
    store_daily_summaries(Tables(spark, base_dir).fact_nation_orders, target, "first")
    return revenue_of_periods(spark, target)


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each month's reported revenue has changed since through late and corrected loads."""
    return R.revenue_restatements(Tables(spark, base_dir).fact_nation_orders)


def forecast_nation_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each nation's monthly revenue for the coming year, and a backtest over the last one."""
    fact = Tables(spark, base_dir).fact_nation_orders
    named = fact.select(F.upper(trim_ws("nation")).alias("nation"), "orderdate", "revenue").filter(
        "nation != ''")
    return forecast_months(named, "nation", "orderdate", "revenue")


def _amount(value: str) -> Column:
    """An exact amount with two decimals; NULL for what is no number."""
    number = F.col(value).cast("double")
    finite = ~F.isnan(number) & (F.abs(number) < float("inf"))
    return F.when(finite, F.round(F.col(value).try_cast("decimal(38,10)"), 2)).try_cast("decimal(18,2)")


def drill_across_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order revenue and item quantity by region and year, each summed over its own table.

    Items are summed per order before they meet the orders' regions, so no order is counted
    once per item. Items without order, and orders without region, form groups of their own.
    """
    orders, items, customers, nations, regions = (
        spark.read.parquet(f"{base_dir}/{name}.parquet")
        for name in ("orders", "lineitem", "customer", "nation", "region"))
    places = (customers.join(nations, customers["c_nationkey"] == nations["n_nationkey"], "left")
              .join(regions, F.col("n_regionkey") == regions["r_regionkey"], "left")
              .select(F.col("c_custkey").alias("o_custkey"), F.col("r_name").alias("region")))
    placed = orders.join(places, "o_custkey", "left").select(
        "o_orderkey", "region", F.year("o_orderdate").alias("year"), _amount("o_totalprice").alias("amount"))
    per_order = items.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("items"), F.sum(_amount("l_quantity")).alias("quantity"))
    revenue = placed.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    quantity = (per_order.join(placed, per_order["l_orderkey"] == placed["o_orderkey"], "left")
                .groupBy("region", "year").agg(F.sum("items").alias("items"), F.sum("quantity").alias("quantity")))
    return (revenue.unionByName(quantity, allowMissingColumns=True).groupBy("region", "year").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("quantity").cast("decimal(28,2)").alias("quantity")))
