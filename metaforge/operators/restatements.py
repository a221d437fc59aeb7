"""What was reported when a month closed, next to what is known of it now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.operators.history import as_of_join


def _month(day: str) -> Column:
    return F.date_trunc("month", day).cast("date")


def revenue_restatements(fact: DataFrame) -> DataFrame:
    """Revenue per month and nation as reported at the month's close, and as it is now.

    A month closes when the next one begins. Loads that come later, new or corrected, change
    ``current_revenue`` only. An order counts for the month and nation of its latest load by
    then; of loads at the same time, the one with the greatest revenue, nation and date.
    ``late_orders`` are orders of the month that were not known at its close.
    """
    loads = (fact.groupBy("order_key", "loaded_at")
             .agg(F.max(F.struct("revenue", "nation", "orderdate")).alias("state")))
    current = loads.groupBy("order_key").agg(F.max_by("state", "loaded_at").alias("now"))
    # Only the months that some load of an order names can hold it.
    months = (fact.filter("orderdate is not null").select("order_key", _month("orderdate").alias("month"))
              .distinct().withColumn("closed_at", F.add_months("month", 1).cast(fact.schema["loaded_at"].dataType)))
    states = (as_of_join(months, loads, ["order_key"], "closed_at", "loaded_at", strictly_before=True)
              .join(current, "order_key"))

    def of_month(state: str) -> Column:
        return _month(f"{state}.orderdate") == F.col("month")

    reported = states.filter(of_month("state")).select(
        "month", "state.nation", F.col("state.revenue").alias("reported"))
    present = states.filter(of_month("now")).select(
        "month", "now.nation", F.col("now.revenue").alias("current"),
        F.when(F.col("state").isNull(), 1).otherwise(0).alias("late"))
    return (reported.unionByName(present, allowMissingColumns=True).groupBy("month", "nation")
            .agg(F.sum("reported").cast("decimal(28,2)").alias("reported_revenue"),
                 F.sum("current").cast("decimal(28,2)").alias("current_revenue"),
                 F.coalesce(F.sum("late"), F.lit(0)).alias("late_orders")))
