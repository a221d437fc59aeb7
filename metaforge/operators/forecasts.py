"""Forecast monthly amounts of many series for a year ahead, with a backtest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR = 12


def _last_year(history: np.ndarray) -> np.ndarray:
    return history[-YEAR:]


def _level(history: np.ndarray) -> np.ndarray:
    return np.full(YEAR, history[-3 * YEAR:].mean())


def _typical_month(history: np.ndarray) -> np.ndarray:
    return np.full(YEAR, np.median(history[-3 * YEAR:]))


def _season(history: np.ndarray) -> np.ndarray:
    """The mean of each calendar month over up to five years."""
    years = min(5, len(history) // YEAR)
    return history[-years * YEAR:].reshape(years, YEAR).mean(axis=0)


def _season_and_level(history: np.ndarray) -> np.ndarray:
    return (_season(history) + _level(history)) / 2


METHODS = (_last_year, _season_and_level, _season, _level, _typical_month)


def forecast_year(history: np.ndarray) -> np.ndarray:
    """The 12 months after ``history``, by the method that did best on its own last years.

    Each method forecasts up to three past years, each from the months before it; the one
    with the least absolute error is used. With less than two years of history, last year
    repeats; months before the history count as 0.
    """
    history = np.concatenate([np.zeros(max(0, YEAR - len(history))), history])
    ends = [len(history) - YEAR * back for back in (1, 2, 3) if len(history) >= YEAR * (back + 1)]
    errors = [sum(np.abs(method(history[:end]) - history[end:end + YEAR]).sum() for end in ends)
              for method in METHODS]
    return METHODS[int(np.argmin(errors))](history)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _forecasts(series: pd.Series) -> pd.Series:
    return series.map(forecast_year)


def forecast_months(rows: DataFrame, by: str, at: str, amount: str) -> DataFrame:
    """``(kind, by, month, forecast, actual)`` for each value of the column ``by``.

    Kind ``backtest`` covers the last 12 months with rows, forecast from the months before
    them only; ``forecast`` covers the 12 months that follow. Months without amounts count
    as 0. Rows are summed per month before a series is put together, so a series is as long
    as the calendar, however many rows it has.
    """
    month = F.trunc(at, "month")
    monthly = rows.groupBy(by, month.alias("month")).agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    first, last = (F.lit(day).cast("date") for day in rows.agg(
        F.trunc(F.min(at), "month"), F.trunc(F.max(at), "month")).first())
    numbered = monthly.withColumn("number", F.months_between("month", first).cast("int"))
    length = (F.months_between(last, first) + 1).cast("int")
    series = (numbered.groupBy(by)
              .agg(F.map_from_entries(F.collect_list(F.struct("number", "amount"))).alias("known"))
              .withColumn("amounts", F.transform(
                  F.sequence(F.least(F.lit(0), length - YEAR), length - 1),
                  lambda i: F.coalesce(F.col("known")[i], F.lit(0).cast("decimal(28,2)")))))
    values = F.col("amounts").cast("array<double>")
    before = F.slice(values, F.lit(1), F.size(values) - YEAR)
    recent = F.slice("amounts", -YEAR, YEAR)

    def months(kind: str, forecast: Column, actual: Column, first: int) -> DataFrame:
        return (series.select(by, actual.alias("_actual"), forecast.alias("_forecast"))
                .select(by, "_actual", F.posexplode("_forecast").alias("_i", "forecast"))
                .select(F.lit(kind).alias("kind"), by,
                        F.add_months(last, F.col("_i") + first).alias("month"), "forecast",
                        F.get("_actual", F.col("_i")).alias("actual")))

    nothing = F.array().cast("array<decimal(28,2)>")
    return months("backtest", _forecasts(before), recent, 1 - YEAR).unionByName(
        months("forecast", _forecasts(values), nothing, 1))
