"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("ticket_events", "messages", "message_log", "sync_requests", "channels", "message_authors")


def duck(tables_dir: str, sql: str, extra: dict[str, str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (extra or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def rows(df_or_rows, digits: int = 6) -> list[tuple]:
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return [tuple(_norm(v, digits) for v in r) for r in data]


def same_bag(left, right, digits: int = 6) -> bool:
    a, b = Counter(rows(left, digits)), Counter(rows(right, digits))
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"bags differ: spark-only {only_a} duck-only {only_b} sizes {sum(a.values())}/{sum(b.values())}")
    return True


def made_up_events(spark, folder: str) -> str:
    """Write 2,000 ticket events, made up for the test, as a table in ``folder``; ticket 0 has half of them."""
    spark.range(2_000).selectExpr(
        "id AS event_id",
        "if(id % 2 = 0, 0, id % 101) AS ticket_id",
        "timestamp_ntz'2024-04-20 00:00:00' + make_interval(0, 0, 0, 0, 0, cast(pmod(xxhash64(id), 9000) AS int)) AS created_at",
        "element_at(array('new', 'open', 'hold', 'solved', 'closed'), cast(pmod(xxhash64(id, 1), 5) AS int) + 1) AS value_status",
        "pmod(xxhash64(id, 2), 3) AS updater_id",
    ).write.parquet(os.path.join(folder, "ticket_events.parquet"))
    return folder
