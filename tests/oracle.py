"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "notification_lines",
    "weather_lines",
    "curated_feature_lines",
    "curated_label_lines",
    "station_lines",
    "municipality_lines",
    "forecast_docs",
    "stored_predictions",
]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return tuple(norm_value(float(x)) for x in v.toArray())
    return v


def bag(rows, cols) -> Counter:
    return Counter(tuple(norm_value(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows)


def spark_bag(df) -> tuple[list[str], Counter]:
    cols = df.columns
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return cols, bag(rows, cols)


def assert_matches_sql(df, base_dir: str, sql: str) -> int:
    """Assert that ``df`` equals the SQL result as a bag of rows (column names too)."""
    cols, got = spark_bag(df)
    ecols, erows = duckdb_rows(base_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in ecols], (cols, ecols)
    want = bag([dict(zip(cols, r)) for r in erows], cols)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want-got).values())} missing e.g. {missing}; "
                             f"{sum((got-want).values())} extra e.g. {extra}")
    return sum(got.values())
