"""Decoding and encoding of topic messages."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

import bruteforce
from helpers import assert_same_multiset, spark_rows
from tickwise.plans import jobs
from tickwise.sources import messages

SCALES = ["sf0.01", "odd"]


def _feed_values(data_dir, name):
    return pq.read_table(str(data_dir / f"{name}.parquet"), columns=["value"]).column(0).to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_parse_trades_matches_plain_python(spark, data_root, scale):
    data_dir = data_root / scale
    expected = [bruteforce.decode_trade(v) for v in _feed_values(data_dir, "trade_feed")]
    actual = spark_rows(jobs.parse_trades(spark, str(data_dir)))
    assert len(actual) == len(expected)
    assert_same_multiset(actual, expected, "parse_trades")


@pytest.mark.parametrize("scale", SCALES)
def test_parse_quotes_matches_plain_python(spark, data_root, scale):
    data_dir = data_root / scale
    expected = [bruteforce.decode_quote(v) for v in _feed_values(data_dir, "quote_feed")]
    actual = spark_rows(jobs.parse_quotes(spark, str(data_dir)))
    assert_same_multiset(actual, expected, "parse_quotes")


def _decode(spark, values):
    feed = spark.createDataFrame([(v,) for v in values], "value binary")
    return [tuple(r) for r in messages.parse_trades(feed).collect()]


def test_partial_and_malformed_messages(spark):
    # Made-up, deliberately broken messages for the test.
    values = [
        b'{"symbol":"A","price":10.5,"size":2,"extra":1}',
        b'{"symbol":"A","size":2}',
        b'{"symbol":"A","price":"abc","size":2}',
        b'{"symbol":"A","price":"10.5","size":2}',
        b'{"symbol":"A","price":10.5,"size":2.5}',
        b'{"symbol":"A","price":10.5,"size":3000000000}',
        b'not json', b'', None, b'{"symbol": ',
        b'{"symbol":"A","price":"NaN","size":1}',
        b'{"symbol":"A","price":NaN,"size":1} trailing text',
    ]
    rows = _decode(spark, values)
    got = [(r[0], r[1], r[2]) for r in rows]
    assert got[:6] == [("A", 10.5, 2), ("A", None, 2), ("A", None, 2), ("A", None, 2),
                       ("A", 10.5, None), ("A", 10.5, None)]
    assert got[6:10] == [(None, None, None)] * 4
    assert got[10] == ("A", None, 1)
    assert got[11][0] == "A" and math.isnan(got[11][1]) and got[11][2] == 1


def test_timestamps_are_strict_iso_and_utc(spark):
    # Made-up timestamps, several deliberately malformed.
    stamps = ["2024-01-01T10:00:05", "2024-01-01T12:00:05+02:00", "2024-01-01T10:00:05Z",
              "2024-01-01 10:00:05.25", "x", "", "1709650931402", "2024-01-01T25:00:05",
              "2024-01-01", " 2024-01-01T10:00:05"]
    values = [('{"symbol":"A","timestamp":"%s"}' % s).encode() for s in stamps]
    got = [r[4] for r in _decode(spark, values)]
    ten = dt.datetime(2024, 1, 1, 10, 0, 5)
    assert got[:4] == [ten, ten, ten, ten.replace(microsecond=250000)]
    assert got[4:] == [None] * 6


def test_encode_then_parse_round_trips(spark):
    # Made-up trades for the round trip; odd symbols and NULLs on purpose.
    rows = [("AAPL", 182.0, 10, "NASDAQ", dt.datetime(2024, 3, 4, 14, 30, 0, 123456),
             dt.datetime(2024, 3, 4, 14, 30, 1)),
            (" aapl​", float("nan"), 0, None, None, dt.datetime(2024, 3, 4, 14, 30, 1)),
            (None, -5.25, None, "NY\"SE", dt.datetime(2024, 3, 4, 14, 30, 2), None),
            ("ＡＢＣ", 1e-7, 2147483647, "BATS", dt.datetime(2024, 3, 4, 23, 59, 59, 999999), None)]
    trades = spark.createDataFrame(
        rows, "symbol string, price double, size int, exchange string, timestamp timestamp, "
              "ingested_at timestamp")
    encoded = messages.encode_trade_messages(trades)
    keys = [r["key"] for r in encoded.collect()]
    assert keys[2] is None and bytes(keys[0]) == b"AAPL"
    back = messages.parse_trades(encoded).drop("trade_value")
    assert_same_multiset(spark_rows(back), rows, "round trip")


def test_quote_encoding_round_trips(spark):
    # Made-up quotes for the round trip, a crossed one and NULLs included.
    rows = [("MSFT", 415.0, 415.02, 100, 200, dt.datetime(2024, 3, 4, 15, 0, 0, 1),
             dt.datetime(2024, 3, 4, 15, 0, 0, 2)),
            ("msft", 415.02, 415.0, None, 1, None, dt.datetime(2024, 3, 4, 15, 0, 1)),
            (None, float("nan"), None, 0, 2147483647, dt.datetime(2024, 3, 4, 15, 0, 2), None)]
    quotes = spark.createDataFrame(
        rows, "symbol string, bid_price double, ask_price double, bid_size int, ask_size int, "
              "timestamp timestamp, ingested_at timestamp")
    back = messages.parse_quotes(messages.encode_quote_messages(quotes))
    assert_same_multiset(spark_rows(back), rows, "quote round trip")


def test_published_messages_decode_to_the_raw_trades(spark, data_root):
    data_dir = str(data_root / "odd")
    published = jobs.publish_trade_messages(spark, data_dir)
    raw = spark.read.parquet(str(data_root / "odd" / "landed_trades.parquet")).drop("loaded_at")
    back = messages.parse_trades(published).drop("trade_value")
    assert_same_multiset(spark_rows(back), spark_rows(raw), "publish")
    from pyspark.sql import functions as F
    text = F.col("value").cast("string")
    symbol = F.from_json(text, "symbol string")["symbol"]
    mismatched = published.where(~F.encode(symbol, "UTF-8").eqNullSafe(F.col("key")))
    assert mismatched.count() == 0
