"""Run a job and its reference SQL on the same tables and compare the results.

Rows are compared as multisets.  Doubles are rounded as
floor(x * 1e6 + 0.501) / 1e6 on both sides so that summation order does
not matter; dates, timestamps and nested values are compared as text.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["household_readings", "heater_readings", "appliance_readings", "appliance_meters",
          "customer_records", "timer_links", "census_sections", "appliance_home_totals", "customer_meter_links"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return math.floor(v * 1e6 + 0.501) / 1e6
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str, max_show: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    got = normalize(spark_df.collect())
    want = normalize(con.execute(sql).fetchall())
    if got == want:
        return None
    extra = list((got - want).elements())[:max_show]
    missing = list((want - got).elements())[:max_show]
    return (f"rows spark={sum(got.values())} sql={sum(want.values())}; "
            f"only in spark: {extra}; only in sql: {missing}")
