"""Helpers to compare a job's rows with rows computed by DuckDB from reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["bars", "context_series", "listings", "watchlist", "price_file_lines"]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        text = ts.isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def mismatches(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, rel: float = 1e-9,
               abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row sets, matched after sorting on every column's text."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in oracle_pdf.columns]
    if missing:
        return [f"oracle lacks columns {missing}"]
    a = sorted(rows_of(spark_pdf, cols), key=lambda r: [str(x) if not isinstance(x, float) else f"{x:.6e}" for x in r])
    b = sorted(rows_of(oracle_pdf, cols), key=lambda r: [str(x) if not isinstance(x, float) else f"{x:.6e}" for x in r])
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    out = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if not _close(x, y, rel, abs_):
                out.append(f"{c}: {x!r} != {y!r} in {ra[:3]}")
                break
        if len(out) >= limit:
            break
    return out
