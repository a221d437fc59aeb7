"""Values over time against plain versions of the same search."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from metaforge.operators.history import as_of_join, changes, value_periods

START = dt.datetime(2024, 1, 20)


@pytest.fixture(scope="module")
def timeline(spark):
    """Made-up history over several months, most of it of one key, with NULLs."""
    rng = random.Random(3)
    rows = {}
    for _ in range(600):
        key = rng.choice(["hot", "hot", "hot", "a", "b", None])
        at = START + dt.timedelta(hours=rng.randrange(2500))
        rows[key, at] = rng.choice(["x", "y", None])
    return [(k, at, v) for (k, at), v in rows.items()]


@pytest.mark.parametrize("strictly", [False, True])
def test_as_of_join(spark, timeline, strictly):
    rng = random.Random(4)
    events = [(i, rng.choice(["hot", "a", "b", "new", None]),
               rng.choice([START + dt.timedelta(hours=rng.randrange(-500, 3000)), timeline[i][1], None]))
              for i in range(400)]
    got = as_of_join(spark.createDataFrame(events, "value int, key string, at timestamp"),
                     spark.createDataFrame(timeline, "key string, since timestamp, kind string")
                     .withColumn("known", F.lit(True)), ["key"], "at", "since", strictly)
    assert got.columns == ["value", "key", "at", "kind", "known"]
    want = []
    for i, key, at in events:
        past = [(s, v) for k, s, v in timeline
                if None not in (k, at) and k == key and (s < at or s == at and not strictly)]
        want.append((i, max(past, key=lambda p: p[0])[1] if past else None, True if past else None))
    assert sorted((r["value"], r["kind"], r["known"]) for r in got.collect()) == sorted(want)


def test_changes_and_periods(spark, timeline):
    rows = spark.createDataFrame([r for r in timeline if r[0]], "key string, at timestamp, kind string")
    want = []
    for key in ("hot", "a", "b"):
        last = object()
        for _, at, kind in sorted((r for r in timeline if r[0] == key), key=lambda r: r[1]):
            if kind != last:
                want.append((key, at, kind))
            last = kind
    assert sorted(map(tuple, changes(rows, ["key"], "at", ["kind"]).collect()), key=repr) == sorted(want, key=repr)
    periods = sorted(map(tuple, value_periods(rows, ["key"], "at", ["kind"]).select(
        "key", "valid_from", "valid_to").collect()))
    for (key, _, end), (after, start, _) in zip(periods, periods[1:]):
        assert end == (start if after == key else None)
