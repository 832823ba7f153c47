"""Checks over feed data against plain Python, and the refresh jobs."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

import bruteforce
from tickwise.operators import checks
from tickwise.plans import jobs, layers
from tickwise.sources import tables

SCALES = ["sf0.01", "odd"]


def _values(data_dir, name):
    return pq.read_table(str(data_dir / f"{name}.parquet"), columns=["value"]).column(0).to_pylist()


def _positive(x):
    return x is not None and (math.isnan(x) or x > 0) if isinstance(x, float) else x is not None and x > 0


def _report(frame):
    return {r["check_name"]: (r["observed"], r["passed"]) for r in frame.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_trade_contract(spark, data_root, scale):
    data_dir = data_root / scale
    trades = [bruteforce.decode_trade(v) for v in _values(data_dir, "trade_feed")]
    missing = sum(any(f is None for f in t[:6]) for t in trades)
    bad_price = sum(t[1] is not None and not _positive(t[1]) for t in trades)
    bad_size = sum(t[2] is not None and not t[2] > 0 for t in trades)
    assert _report(jobs.check_trade_contract(spark, str(data_dir))) == {
        "trade_fields_present": (missing, missing == 0),
        "trade_price_positive": (bad_price, bad_price == 0),
        "trade_size_positive": (bad_size, bad_size == 0)}


@pytest.mark.parametrize("scale", SCALES)
def test_quote_contract(spark, data_root, scale):
    data_dir = data_root / scale
    quotes = [bruteforce.decode_quote(v) for v in _values(data_dir, "quote_feed")]
    missing = sum(any(f is None for f in q) for q in quotes)

    def above(ask, bid):
        if math.isnan(ask):
            return not math.isnan(bid)
        return not math.isnan(bid) and ask > bid

    crossed = sum(q[1] is not None and q[2] is not None and not above(q[2], q[1]) for q in quotes)
    assert _report(jobs.check_quote_contract(spark, str(data_dir))) == {
        "quote_fields_present": (missing, missing == 0),
        "quote_ask_above_bid": (crossed, crossed == 0)}


@pytest.mark.parametrize("scale", SCALES)
def test_symbol_coverage(spark, data_root, scale):
    data_dir = data_root / scale
    seen = {bruteforce.decode_trade(v)[0] for v in _values(data_dir, "trade_feed")}
    listed = pq.read_table(str(data_dir / "instruments.parquet")).to_pylist()
    expected = sorted(r["symbol"] for r in listed if r["tracked"] and r["symbol"] not in seen)
    got = sorted(r["symbol"] for r in jobs.check_symbol_coverage(spark, str(data_dir)).collect())
    assert got == expected


def test_symbol_coverage_counts_exact_text_only(spark):
    trades = spark.createDataFrame([("AAPL",), (" MSFT",), ("msft",), (None,)], "symbol string")
    listed = spark.createDataFrame([("AAPL", True), ("MSFT", True), ("IBM", False)],
                                   "symbol string, tracked boolean")
    assert sorted(r[0] for r in checks.check_symbol_coverage(trades, listed).collect()) == ["MSFT"]


@pytest.mark.parametrize("scale", SCALES)
def test_quality_report_collects_every_check(spark, data_root, scale):
    data_dir = str(data_root / scale)
    report = _report(jobs.quality_report(spark, data_dir))
    assert len(report) == 15
    parts = {}
    for name in ["check_row_count", "check_freshness", "check_metric_nulls", "check_not_null",
                 "check_trade_contract", "check_quote_contract"]:
        parts.update(_report(getattr(jobs, name)(spark, data_dir)))
    for name, value in parts.items():
        assert report[name] == value
    accepted = sum(r["row_count"] for r in jobs.check_accepted_values(spark, data_dir).collect())
    assert report["accepted_values"] == (accepted, accepted == 0)
    coverage = jobs.check_symbol_coverage(spark, data_dir).count()
    assert report["symbol_coverage"] == (coverage, coverage == 0)


def test_freshness_bound_is_inclusive(spark):
    as_of = dt.datetime(2024, 1, 1, 10, 10, 0)
    schema = "loaded_at timestamp"
    fresh = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0),)], schema)
    stale = spark.createDataFrame([(dt.datetime(2024, 1, 1, 9, 59, 59),)], schema)
    empty = spark.createDataFrame([], schema)
    assert _report(checks.check_freshness(fresh, as_of)) == {"freshness": (1, True)}
    assert _report(checks.check_freshness(stale, as_of)) == {"freshness": (0, False)}
    assert _report(checks.check_freshness(empty, as_of)) == {"freshness": (0, False)}


def test_accepted_values_reports_unlisted_symbols(spark):
    staged = spark.createDataFrame([("AAPL",), ("aapl",), ("NVDA",), ("NVDA",), (None,)],
                                   "symbol string")
    listed = spark.createDataFrame([("AAPL",), ("MSFT",)], "symbol string")
    got = sorted(tuple(r) for r in checks.check_accepted_values(staged, listed).collect())
    assert got == [("NVDA", 2), ("aapl", 1)]


def test_model_refresh_twice_gives_same_counts(spark, data_root, scratch):
    raw = tables.landed_trades(spark, str(data_root / "sf0.001"))
    log = tables.trade_metric_log(spark, str(data_root / "sf0.001"))
    first = sorted(tuple(r) for r in layers.model_refresh(raw, log, scratch).collect())
    second = sorted(tuple(r) for r in layers.model_refresh(raw, log, scratch).collect())
    assert first == second and len(first) == 4
    counts = dict(first)
    assert counts["mart_symbol_performance"] == jobs.hourly_performance(
        spark, str(data_root / "sf0.001")).count()


def test_gated_refresh_raises_after_report(spark, data_root, scratch):
    raw = tables.landed_trades(spark, str(data_root / "sf0.001"))
    log = tables.trade_metric_log(spark, str(data_root / "sf0.001"))
    as_of = layers.default_as_of(raw)
    with pytest.raises(checks.CheckFailed) as failure:
        layers.gated_refresh(raw, log, scratch, as_of, raise_on_failure=True)
    assert failure.value.names == ["metric_nulls"]
    report = _report(failure.value.report)
    assert report["metric_nulls"][1] is False


def test_gated_refresh_refreshes_when_checks_pass(spark, data_root, scratch):
    from pyspark.sql import functions as F
    raw = tables.landed_trades(spark, str(data_root / "sf0.001"))
    clean_log = tables.trade_metric_log(spark, str(data_root / "sf0.001")).where(
        F.col("vwap").isNotNull() & F.col("symbol").isNotNull())
    report = layers.gated_refresh(raw, clean_log, scratch, layers.default_as_of(raw))
    assert all(r["refreshed"] for r in report.collect())
    assert spark.read.parquet(f"{scratch}/mart_symbol_performance").count() > 0


def test_warehouse_roundtrip_replaces_the_stored_table(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    url = jobs.derby_memory_url("tickwise_replace_test")
    mart = jobs.hourly_performance(spark, data_dir)
    first = jobs.warehouse_roundtrip(spark, data_dir, url=url)
    second = jobs.warehouse_roundtrip(spark, data_dir, url=url)
    assert first.count() == second.count() == mart.count()
    assert second.exceptAll(mart).count() == 0 and mart.exceptAll(second).count() == 0
    assert second.columns == mart.columns
    assert [f.dataType for f in second.schema] == [f.dataType for f in mart.schema]


def test_warehouse_roundtrip_keeps_nan(spark, scratch):
    start = dt.datetime(2024, 1, 1, 10)
    row = (start, start + dt.timedelta(minutes=1), "A", float("nan"), 1.5, 1.0, 2.0, 3, 2, start)
    spark.createDataFrame([row], "window_start timestamp, window_end timestamp, symbol string, vwap double, avg_price double, "
                          "min_price double, max_price double, total_volume bigint, trade_count bigint, processed_at timestamp"
                          ).write.parquet(f"{scratch}/trade_metric_log.parquet")
    back = jobs.warehouse_roundtrip(spark, scratch).first()
    assert math.isnan(back.avg_vwap) and (back.avg_price, back.session_high, back.total_volume) == (1.5, 2.0, 3)


def test_not_null_tests_count_nulls_not_nans(spark):
    staged_trades = spark.createDataFrame(
        [("A", float("nan"), 1), ("B", 1.0, 2)], "symbol string, price double, size int")
    staged_metrics = spark.createDataFrame(
        [("A", float("nan")), ("B", None), ("C", None)], "symbol string, vwap double")
    report = _report(checks.check_not_null(staged_trades, staged_metrics))
    assert report == {"stg_trades.symbol": (0, True), "stg_trades.price": (0, True),
                      "stg_trades.size": (0, True), "stg_trade_metrics.symbol": (0, True),
                      "stg_trade_metrics.vwap": (2, False)}


def test_metric_null_check_counts_each_row_once(spark):
    log = spark.createDataFrame(
        [(None, None, None), (dt.datetime(2024, 1, 1), "A", float("nan")),
         (dt.datetime(2024, 1, 1), None, 1.0), (dt.datetime(2024, 1, 1), "A", 1.0)],
        "window_start timestamp, symbol string, vwap double")
    assert _report(checks.check_metric_nulls(log)) == {"metric_nulls": (2, False)}
