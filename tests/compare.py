"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.9g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}") + 0.0
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in res.fetchall()]


def diff(a: list[tuple], b: list[tuple], show: int = 5) -> str | None:
    """None when the row multisets are equal, else a short description."""
    ka = sorted(map(repr, a))
    kb = sorted(map(repr, b))
    if ka == kb:
        return None
    from collections import Counter
    ca, cb = Counter(ka), Counter(kb)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return (f"spark rows {len(a)} vs sql rows {len(b)}\n  only spark: {only_a}\n"
            f"  only sql: {only_b}")


def register_views(con, base_dir: str, names) -> None:
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{base_dir}/{n}.parquet')")
