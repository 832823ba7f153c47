"""Rare values with hand-worked answers; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise.__main__ import main
from tickwise.functions.rounding import r4
from tickwise.operators import marts, reports
from tickwise.plans import jobs
from tickwise.sources.messages import parse_trades

NOON = dt.datetime(2024, 3, 4, 12, 0)


def test_nan_price_survives_parquet_statistics(spark, scratch):
    table = pa.table({"symbol": ["A", "B"], "price": [float("nan"), -1.0], "size": pa.array([1, 1], pa.int32()), "exchange": ["X", "X"],
                      "timestamp": pa.array([NOON] * 2, pa.timestamp("us", "UTC")), "ingested_at": pa.array([NOON] * 2, pa.timestamp("us", "UTC")),
                      "loaded_at": pa.array([NOON] * 2, pa.timestamp("us", "UTC"))})
    pq.write_table(table, f"{scratch}/landed_trades.parquet")
    assert [row["symbol"] for row in jobs.clean_trades(spark, scratch).collect()] == ["A"]


def test_exactly_two_deviations_are_no_anomaly(spark):
    staged = spark.createDataFrame([(NOON, NOON, "A", 100.3), (NOON, NOON, "A", 100.31)], "window_start timestamp, window_end timestamp, symbol string, vwap double")
    stats = spark.createDataFrame([("A", 100.1, 0.1)], "symbol string, mean_vwap double, stddev_vwap double")
    assert {row["vwap"]: row["is_anomaly"] for row in marts.anomaly_scores(staged, stats).collect()} == {100.3: False, 100.31: True}


def test_latest_trade_takes_the_highest_price_of_the_newest_time(spark):
    rows = [("A", NOON, 5.0), ("A", NOON, 7.0), ("A", NOON - dt.timedelta(1), 9.0), ("B", None, 1.0), (None, NOON, None)]
    raw = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double")
    assert [(row[0], row[1]) for row in reports.latest_trades(raw).collect()] == [("A", 7.0), ("B", 1.0), (None, None)]
    assert "SortAggregate" not in reports.latest_trades(raw)._jdf.queryExecution().toString()


@pytest.mark.parametrize("token, price", [("Infinity", None), ("-Infinity", None), ("1.5", 1.5), ('"NaN"', None)])
def test_tokens_that_are_no_numbers(spark, token, price):
    feed = spark.createDataFrame([(bytearray(f'{{"symbol": "A", "price": {token}}}', "utf-8"),)], "value binary")
    assert parse_trades(feed).first()["price"] == price


@pytest.mark.parametrize("value, rounded", [(1.00004999996, 1.0), (1.00005, 1.0001), (-1.00005, -1.0001), (1.0000499999999998, 1.0001), (0.30005, 0.3001)])
def test_only_noise_counts_as_a_tie(spark, value, rounded):
    assert spark.createDataFrame([(value,)], "x double").select(r4(F.col("x"))).first()[0] == rounded


def test_a_stale_table_fails_the_monitor_run(spark, data_root, scratch, capsys):
    assert main(["run", "gated_refresh", str(data_root / "sf0.001"), "--output", f"{scratch}/report"]) == 1
    report = {row["check_name"]: row for row in spark.read.parquet(f"{scratch}/report").collect()}
    failed = sorted(name for name, row in report.items() if not row["passed"])
    assert set(report) == {"row_count", "freshness", "metric_nulls"} and "freshness" in failed
    said = capsys.readouterr().err
    assert all(name in said for name in failed) and not any(row["refreshed"] for row in report.values())
