"""Helpers that compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

# Tables a statement may read, registered as views over the landed files.
VIEW_TABLES = ["observation_submissions", "survey_submissions", "projects", "notifications",
               "user_profiles", "user_roles", "entities", "observations", "surveys", "solutions", "questions",
               "criteria_questions", "programs", "roles"]


def duck_connect(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in VIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}e}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized(rows, digits: int = 6) -> list:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def bag_difference(left: list, right: list, limit: int = 5) -> str:
    """A short description of how two normalized bags differ ('' when equal)."""
    if left == right:
        return ""
    from collections import Counter
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"rows {len(left)} vs {len(right)}\n only in spark: {only_a}\n only in sql: {only_b}")
