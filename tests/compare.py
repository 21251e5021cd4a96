"""Multiset comparison of a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb

TABLES = ("payments", "payment_files", "rate_history", "rate_lines", "daily_metrics")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, _dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _split(row):
    """(exact part, float part) of a normalized row."""
    exact = tuple(x for x in row if not isinstance(x, float))
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def _order(t):
    return tuple((x is None, str(x)) for x in t)


def _close(a: float, b: float, rel: float) -> bool:
    return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff_rows(s_rows, d_rows, rel: float = 1e-9, limit: int = 5) -> str | None:
    """None when equal as multisets (doubles within ``rel``), else a short report."""
    from collections import defaultdict

    groups = defaultdict(lambda: ([], []))
    for side, rows in ((0, s_rows), (1, d_rows)):
        for r in rows:
            exact, floats = _split(tuple(_norm(v) for v in r))
            groups[exact][side].append(floats)
    bad = []
    for exact, (a, b) in groups.items():
        if len(a) != len(b):
            bad.append((exact, len(a), len(b)))
            continue
        for fa, fb in zip(sorted(a), sorted(b)):
            if not all(_close(x, y, rel) for x, y in zip(fa, fb)):
                bad.append((exact, fa, fb))
                break
    if not bad:
        return None
    return f"{len(s_rows)} vs {len(d_rows)} rows; {len(bad)} groups differ, e.g. {bad[:limit]}"


def diff(spark_df, folder: str, sql: str, rel: float = 1e-9) -> str | None:
    """Compare a Spark result with DuckDB's rows for ``sql`` over ``folder``."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    return diff_rows(s_rows, d_rows, rel)
