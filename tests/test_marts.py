"""Anomalies, latest trades and reads on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickwise.operators import marts, reports, revisions
from tickwise.plans import jobs

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _staged(spark, vwaps):
    rows = []
    for symbol, values in vwaps.items():
        for i, v in enumerate(values):
            start = T0 + dt.timedelta(seconds=30 * i)
            rows.append((start, start + dt.timedelta(minutes=1), symbol, v))
    return spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, "
                                       "symbol string, vwap double")


def test_anomaly_rule(spark):
    staged = _staged(spark, {
        "AAPL": [100.0] * 5 + [112.0],
        "MSFT": [100.0] * 4 + [1000.0],
        "GOOGL": [100.0] * 7 + [98.0, 102.0],
        "TSLA": [100.0] * 3,
        "AMZN": [100.0],
        "NULLS": [None, None]})
    stats = {r["symbol"]: (r["mean_vwap"], r["stddev_vwap"]) for r in marts.symbol_stats(staged).collect()}
    assert stats["AAPL"] == (102.0, 4.899)
    assert stats["MSFT"] == (280.0, 402.4922)
    assert stats["GOOGL"] == (100.0, 1.0)
    assert stats["TSLA"] == (100.0, 0.0)
    assert stats["AMZN"] == (100.0, None)
    assert stats["NULLS"] == (None, None)
    flagged = marts.anomalies(marts.anomaly_scores(staged)).collect()
    assert [(r["symbol"], r["vwap"], r["deviation"], r["is_anomaly"]) for r in flagged] == [
        ("AAPL", 112.0, 10.0, True)]
    assert marts.anomaly_scores(staged).count() == 26


def test_latest_trade_prefers_newest_then_highest_price(spark):
    trades = spark.createDataFrame(
        [("AAPL", 100.0, T0), ("AAPL", 101.0, T0 + dt.timedelta(seconds=10)),
         ("AAPL", 103.0, T0 + dt.timedelta(seconds=10)), ("AAPL", 999.0, None),
         ("AAPL", None, T0 + dt.timedelta(seconds=10)),
         ("ONLYNULL", 5.0, None), ("ONLYNULL", 7.0, None), (None, 1.0, T0)],
        "symbol string, price double, timestamp timestamp")
    got = [tuple(r) for r in reports.latest_trades(trades).collect()]
    assert got == [("AAPL", 103.0, T0 + dt.timedelta(seconds=10)), ("ONLYNULL", 7.0, None),
                   (None, 1.0, T0)]


def test_latest_revision_prefers_newest_then_largest(spark):
    later = T0 + dt.timedelta(seconds=30)
    log = spark.createDataFrame(
        [(T0, later, "S", 1.0, 1.0, 1.0, 1.0, 10, 1, T0),
         (T0, later, "S", 2.0, 2.0, 2.0, 2.0, None, 3, later),
         (T0, later, "S", 3.0, 3.0, 3.0, 3.0, 30, 3, later),
         (T0, later, "S", 3.0, 3.0, 3.0, 3.0, 30, 3, later),
         (T0, later, None, 4.0, 4.0, 4.0, 4.0, 5, 1, T0)],
        "window_start timestamp, window_end timestamp, symbol string, vwap double, "
        "avg_price double, min_price double, max_price double, total_volume bigint, "
        "trade_count bigint, processed_at timestamp")
    got = sorted((tuple(r) for r in revisions.latest_revisions(log).collect()),
                 key=lambda r: r[2] or "")
    assert len(got) == 2
    assert got[0][2] is None
    assert got[1][3] == 3.0 and got[1][7] == 30


def test_symbol_performance_ignores_argument_case(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    hourly = jobs.hourly_performance(spark, data_dir)
    symbol = jobs.busiest_symbol(hourly)
    lower = [tuple(r) for r in reports.symbol_performance(hourly, symbol.lower()).collect()]
    upper = [tuple(r) for r in reports.symbol_performance(hourly, symbol).collect()]
    assert lower == upper and 0 < len(lower) <= 24
    ranked = reports.per_symbol_recent_performance(hourly).where(F.col("symbol") == symbol)
    assert [tuple(r)[:-1] for r in ranked.orderBy("rank").collect()] == upper
    assert reports.symbol_performance(hourly, "no such symbol").count() == 0
