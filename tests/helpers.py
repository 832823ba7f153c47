"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["trade_feed", "quote_feed", "landed_trades", "trade_metric_log", "instruments"]


def duck_rows(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return ("num", round(float(value), 9))
    return value


def spark_rows(frame) -> list[tuple]:
    return [tuple(r) for r in frame.collect()]


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_multiset(actual_rows, expected_rows, label: str = "") -> None:
    actual, expected = as_multiset(actual_rows), as_multiset(expected_rows)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")


def assert_same_sequence(actual_rows, expected_rows, label: str = "") -> None:
    a = [tuple(normalise(v) for v in r) for r in actual_rows]
    e = [tuple(normalise(v) for v in r) for r in expected_rows]
    assert a == e, f"{label}: ordered rows differ; first actual {a[:2]}, expected {e[:2]}"
