"""Window metrics against plain Python, on the feed and on hand-made trades."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce
from helpers import assert_same_multiset, spark_rows
from tickwise.plans import jobs

SCALES = ["sf0.01", "odd"]
TRADE_SCHEMA = "symbol string, price double, size int, timestamp timestamp"


def _decoded_feed(data_dir):
    values = pq.read_table(str(data_dir / "trade_feed.parquet"), columns=["value"]).column(0)
    trades = [bruteforce.decode_trade(v) for v in values.to_pylist()]
    return [(t[0], t[1], t[2], t[4], t[6]) for t in trades]


@pytest.mark.parametrize("scale", SCALES)
def test_window_metrics_match_plain_python(spark, data_root, scale):
    data_dir = data_root / scale
    expected = bruteforce.window_metrics(_decoded_feed(data_dir))
    actual = spark_rows(jobs.window_metrics(spark, str(data_dir)).drop("processed_at"))
    assert_same_multiset(actual, expected, "window_metrics")


@pytest.mark.parametrize("scale", SCALES)
def test_tumbling_windows_count_each_trade_once(spark, data_root, scale):
    data_dir = data_root / scale
    trades = _decoded_feed(data_dir)
    expected = bruteforce.window_metrics(trades, 60, 60)
    frame = jobs.tumbling_window_metrics(spark, str(data_dir))
    assert_same_multiset(spark_rows(frame.drop("processed_at")), expected, "tumbling")
    totals = frame.agg(F.sum("trade_count"), F.sum("total_volume")).first()
    timed = [t for t in trades if t[3] is not None]
    assert totals[0] == len(timed)
    assert totals[1] == sum(t[2] for t in timed if t[2] is not None)


@pytest.mark.parametrize("scale", SCALES)
def test_tumbling_hourly_totals_are_true_totals(spark, data_root, scale):
    data_dir = data_root / scale
    hourly = jobs.hourly_performance_tumbling(spark, str(data_dir))
    counts = {}
    for symbol, _, size, ts, _ in _decoded_feed(data_dir):
        if symbol is None or ts is None:
            continue
        key = (symbol, ts.replace(minute=0, second=0, microsecond=0))
        n, v = counts.get(key, (0, None))
        counts[key] = (n + 1, v if size is None else (v or 0) + size)
    got = {(r["symbol"], r["hour"]): (r["total_trades"], r["total_volume"]) for r in hourly.collect()}
    assert got == counts


def at(clock: str) -> dt.datetime:
    h, m, s = (int(x) for x in clock.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s)


def test_valid_window_vwap_between_low_and_high(spark, data_root):
    metrics = jobs.clean_window_metrics(spark, str(data_root / "sf0.01"))
    assert metrics.where(F.col("symbol").isNull() | F.col("vwap").isNull()).count() == 0
    outside = metrics.where(~F.isnan("min_price") & ~F.isnan("max_price") &
                            ((F.col("vwap") < F.col("min_price")) |
                             (F.col("vwap") > F.col("max_price"))))
    assert outside.count() == 0


def test_sliding_windows_count_each_trade_twice(spark, data_root):
    data_dir = data_root / "sf0.01"
    trades = [t for t in _decoded_feed(data_dir) if t[3] is not None]
    totals = jobs.window_metrics(spark, str(data_dir)).agg(
        F.sum("trade_count"), F.sum("total_volume")).first()
    assert totals[0] == 2 * len(trades)
    assert totals[1] == 2 * sum(t[2] for t in trades if t[2] is not None)
