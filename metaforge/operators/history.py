"""Values that change over time: which one held at a moment, and for how long.

Rows of one key are compared in order of time. A key may hold a large part of all rows, so
its timeline is cut into buckets of calendar time that separate tasks work on; each bucket
starts with the last value of the buckets before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, history: DataFrame, by: list[str], at: str, since: str,
               strictly_before: bool = False, bucket: str = "month") -> DataFrame:
    """Each row of ``events`` with the history row of its key that was the latest at its time.

    ``by`` names the key columns of both frames, ``at`` the time of an event and ``since`` the
    time from which a history row holds. A history row of the event's own time counts unless
    ``strictly_before`` is set. The other columns of ``history`` are added; they are NULL for
    events before the key's first history row, and for events without key or time. History
    rows must be unique by key and time. ``bucket`` is a unit of ``date_trunc``: small enough
    that one key's rows of that long fit one task.
    """
    values = [c for c in history.columns if c not in (*by, since)]
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(by)]
    names = [f"_key{i}" for i in range(len(by))]
    event = F.struct(*[F.col(f"`{c}`") for c in events.columns]).alias("_event")
    e = events.select(*keys, F.date_trunc(bucket, at).alias("_bucket"), F.col(at).alias("_at"), event)
    h = history.dropna(subset=[*by, since]).select(
        *keys, F.date_trunc(bucket, since).alias("_bucket"), F.col(since).alias("_at"),
        F.struct(*values).alias("_value"))

    ends = h.groupBy(*names, "_bucket").agg(F.max_by("_value", "_at").alias("_value"))
    asked = e.select(*names, "_bucket").distinct()
    earlier = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    openings = (asked.unionByName(ends, allowMissingColumns=True)
                .groupBy(*names, "_bucket").agg(F.first("_value", ignorenulls=True).alias("_value"))
                .withColumn("_value", F.last("_value", ignorenulls=True).over(earlier))
                .filter("_value is not null"))
    # An opening has no time and so comes first in its bucket.
    order = F.when(F.col("_event").isNull(), 1).otherwise(0 if strictly_before else 2)
    upto = (Window.partitionBy(*names, "_bucket").orderBy(F.col("_at").asc_nulls_first(), order)
            .rowsBetween(Window.unboundedPreceding, 0))
    rows = e.unionByName(h, allowMissingColumns=True).unionByName(openings, allowMissingColumns=True)
    return (rows.withColumn("_value", F.last("_value", ignorenulls=True).over(upto))
            .filter("_event is not null")
            .select("_event.*", *[F.col(f"_value.`{c}`").alias(c) for c in values]))


def changes(rows: DataFrame, by: list[str], at: str, values: list[str],
            bucket: str = "month") -> DataFrame:
    """The first row of each key and every row that differs from the one before it.

    NULLs are equal to each other. Rows must be unique by key and time.
    """
    before = F.struct(*[F.col(f"`{c}`") for c in values]).alias("_before")
    joined = as_of_join(rows, rows.select(*by, F.col(at).alias("_since"), before), by, at, "_since",
                        strictly_before=True, bucket=bucket)
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"`{c}`").eqNullSafe(F.col(f"_before.`{c}`"))
    return joined.filter(F.col("_before").isNull() | ~same).drop("_before")


def value_periods(rows: DataFrame, by: list[str], at: str, values: list[str]) -> DataFrame:
    """How long each value held: ``by``, ``values``, ``valid_from`` and ``valid_to``.

    Periods of a key leave no gaps and do not overlap; the last one has no end.
    """
    later = Window.partitionBy(*by).orderBy("valid_from")
    return (changes(rows, by, at, values).select(*by, *values, F.col(at).alias("valid_from"))
            .withColumn("valid_to", F.lead("valid_from").over(later)))
