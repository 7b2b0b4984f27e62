"""Compare a Spark DataFrame with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "task_events", "tasks", "practice_leads", "markets", "research_sites", "trials",
    "state_ratings", "campaign_results", "mso_contracts", "practice_loans", "trial_plans",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    spark = spark_df.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = spark_df.toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = duck(data_dir).sql(sql).df()
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns differ: {cols} vs {list(want.columns)}"
    want = want[cols]
    g, w = sorted(frame_rows(got), key=_key), sorted(frame_rows(want), key=_key)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        for c, a, b in zip(cols, x, y):
            if not same(a, b):
                return False, f"row {i} column {c}: {a!r} vs {b!r}\n  got {x}\n  want {y}"
    return True, f"{len(g)} rows"
