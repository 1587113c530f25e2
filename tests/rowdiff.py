"""Compare the rows of a Spark DataFrame with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("ref_files", "ref_meta", "sample_files", "sample_meta", "staged_lines", "record_files")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _key(row):
    return tuple((x[0] != "n", repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Problems found; empty when both sides hold the same rows and columns."""
    problems = []
    cols, expected = duckdb_rows(tables_dir, sql)
    if [c for c in spark_df.columns] != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} sql {len(want)}")
    missing = pd.Index(map(repr, want)).difference(pd.Index(map(repr, got)))
    extra = pd.Index(map(repr, got)).difference(pd.Index(map(repr, want)))
    for r in list(missing)[:limit]:
        problems.append(f"only in sql:   {r[:300]}")
    for r in list(extra)[:limit]:
        problems.append(f"only in spark: {r[:300]}")
    return problems
