"""Compare a Spark query with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("occurrences", "messages", "api_pages", "cpu_samples", "report_files", "source_registry", "events")
SQL_DIR = Path(__file__).resolve().parent.parent / "biotally" / "plans"


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(df, root: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between a Spark result and DuckDB SQL (empty when equal)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} vs {len(d_rows)}")
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if a != b:
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
