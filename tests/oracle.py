"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["archive_events", "fact_event_counts", "event_kinds", "event_kind_updates",
          "bronze_objects", "redelivered_lines", "served_versions", "version_holds"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, dict):
        return ("s", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("s", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if v is not None and type(v).__name__ == "Decimal":
        return ("f", round(float(v), 9))
    return ("v", v)


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff(spark_rows, duck_rows) -> tuple[Counter, Counter]:
    a, b = Counter(normalized(spark_rows)), Counter(normalized(duck_rows))
    return a - b, b - a
