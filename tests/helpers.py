"""Comparing a Spark result with a DuckDB result of the same SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "purchases",
    "hour_peaks",
    "segment_profiles",
    "conversion_potential",
    "recommendation_detail",
    "report_files",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two row multisets agree (floats within tolerance), else a description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return f"row {i} widths differ: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    if u is not w:
                        return f"row {i}: {x} vs {y}"
                elif not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i}: {x} vs {y}"
            elif u != w:
                return f"row {i}: {x} vs {y}"
    return None


def compare(df, sql: str, data_dir: str, rel: float = 1e-9) -> str | None:
    """Compare a Spark DataFrame with the SQL's DuckDB result, by column name."""
    names, rows = duck_rows(sql, data_dir)
    if set(names) != set(df.columns):
        return f"columns differ: {sorted(df.columns)} vs {sorted(names)}"
    spark_rows = [tuple(r) for r in df.select(*names).collect()]
    return same_rows(spark_rows, rows, rel=rel)
