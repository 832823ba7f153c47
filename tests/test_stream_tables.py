"""Streams that land each trade once and keep late trades apart, against plain versions and across restarts."""

from __future__ import annotations
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from tickwise.sources.messages import arrival, parse_quotes, parse_trades
from tickwise.streaming import event_log, late, unique

DRAIN = {"trigger": "available-now", "drain": True}
HALF_MINUTE = timedelta(seconds=30)


def cuts(feed, count):
    times = sorted(row[0] for row in feed.select("timestamp").collect())
    return [times[len(times) * k // count] for k in range(1, count)]


def timely_messages(feed, decode):
    """Decoded messages timed within two hours of their arrival, each message once."""
    rows = decode(feed, F.col("timestamp").alias("arrived_at"), F.col("key"), F.col("value")).where("timestamp IS NOT NULL").collect()
    found = {(row["key"] and bytes(row["key"]), bytes(row["value"])): row for row in rows if abs(row["timestamp"] - row["arrived_at"]) <= timedelta(hours=2)}
    return list(found.values())


def positive(value):
    return value is not None and value > 0


def used_trades(feed):
    return [row for row in timely_messages(feed, parse_trades) if row["symbol"] is not None and positive(row["price"]) and positive(row["size"])]


def test_filing_parses_each_time_once(spark, capsys):
    feed = spark.sql("SELECT timestamp'2024-03-04 10:00:00' AS timestamp").select(F.lit(b"A").alias("key"), F.lit(b"{}").alias("value"), "timestamp")
    feed = spark.createDataFrame(feed.collect(), feed.schema)
    event_log.timely_events(feed, event_log.TRADES).explain()
    assert capsys.readouterr().out.count("try_cast(") == 1
