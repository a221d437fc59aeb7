"""Small daily summaries of a fact that answer any longer period without reading it again.

A summary keeps a sum, a sketch of distinct keys and a sketch of the values' distribution.
All three can be combined: the summary of a month is that of its days. Sketches are bounded
in size, whatever the number of rows behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two to this power is the number of registers for distinct keys: errors stay near 1 %.
DISTINCT_BITS = 14
#: Size of the sketch of values: the rank of a quantile is off by less than 1 %.
QUANTILE_SIZE = 800
GRAINS = ("month", "quarter", "year")


def summarize(fact: DataFrame, by: list[str], key: str, value: str) -> DataFrame:
    """One summary for each combination of ``by``; NULL is a value of its own there."""
    return fact.groupBy(*by).agg(
        F.sum(value).alias("total"), F.count(value).alias("n_values"),
        F.hll_sketch_agg(key, F.lit(DISTINCT_BITS)).alias("keys"),
        F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(QUANTILE_SIZE)).alias("values"))


def combine(summaries: DataFrame, by: list[Column | str]) -> DataFrame:
    """Summaries of larger groups from those of smaller ones."""
    return summaries.groupBy(*by).agg(
        F.sum("total").alias("total"), F.sum("n_values").alias("n_values"),
        F.hll_union_agg("keys").alias("keys"), F.kll_merge_agg_double("values").alias("values"))


def distinct_keys() -> Column:
    """Estimated number of distinct keys behind a summary."""
    return F.hll_sketch_estimate("keys")


def quantile(share: float) -> Column:
    """A value with about ``share`` of all values below it; NULL without values."""
    return F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(share)))


def by_period(summaries: DataFrame, day: str, by: list[str],
              grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Summaries of each calendar period (``grain``, ``period_start``) and combination of ``by``."""
    periods = F.explode(F.array(*[F.struct(
        F.lit(grain).alias("grain"), F.date_trunc(grain, day).cast("date").alias("period_start"))
        for grain in grains])).alias("period")
    return combine(summaries.select("*", periods).select("*", "period.*"), ["grain", "period_start", *by])
