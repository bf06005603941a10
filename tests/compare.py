"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "sensor_readings",
    "reading_lines",
    "turbine_status",
    "power_readings",
    "power_predictions",
    "model_runs",
    "model_promotions",
)


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _exact_part(row):
    return tuple("<f>" if isinstance(v, float) else v for v in row)


def _close(a, b, rel=1e-6):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def same_rows(left, right, rel=1e-6):
    """Multiset equality with a relative tolerance on floats; returns (ok, detail)."""
    left = [tuple(_norm(v) for v in r) for r in left]
    right = [tuple(_norm(v) for v in r) for r in right]
    if len(left) != len(right):
        return False, f"row counts {len(left)} != {len(right)}"
    groups = {}
    for r in right:
        groups.setdefault(_exact_part(r), []).append(r)
    for r in left:
        bucket = groups.get(_exact_part(r))
        if not bucket:
            return False, f"no match for {r}"
        for i, cand in enumerate(bucket):
            if _close(r, cand, rel):
                bucket.pop(i)
                break
        else:
            return False, f"no close match for {r}; candidates {bucket[:3]}"
    return True, ""


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, rel=1e-6):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    ok, detail = same_rows(s_rows, d_rows, rel)
    assert ok, detail
