"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        f = float(f"{float(v):.9g}")
        return int(f) if f.is_integer() and abs(f) < 2**53 else f
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_localize(None) if v.tzinfo else v
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.datetime):
        return norm(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def diff_results(spark_df, duck_sql: str, con) -> tuple[bool, str]:
    """True when both results hold the same rows (as multisets) over the SQL's columns."""
    expected = con.execute(duck_sql).df()
    cols = list(expected.columns)
    lower = {c.lower(): c for c in spark_df.columns}
    missing = [c for c in cols if c.lower() not in lower]
    if missing:
        return False, f"columns missing from the Spark result: {missing}"
    got = spark_df.select([lower[c.lower()] for c in cols]).toPandas()
    got.columns = cols
    for c, (_, kind) in zip(cols, spark_df.select([lower[c.lower()] for c in cols]).dtypes):
        if kind in ("bigint", "int"):  # pandas turns integers beside NULLs into floats
            got[c], expected[c] = (df[c].astype("Int64") for df in (got, expected))
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(expected, cols), key=_key)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows; "
                   f"only spark: {only_a}; only duckdb: {only_b}")
