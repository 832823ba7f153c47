"""Late-trade detection on hand-made load batches."""

from __future__ import annotations

import datetime as dt

from tickwise.operators.lateness import batch_watermarks, late_trade_report

SCHEMA = ("symbol string, price double, size int, timestamp timestamp, "
          "ingested_at timestamp, exchange string, loaded_at timestamp")
DAY = dt.datetime(2024, 3, 4)


def at(h, m, s=0, us=0):
    return DAY.replace(hour=h, minute=m, second=s, microsecond=us)


def _raw(spark, rows):
    return spark.createDataFrame(
        [(sym, 1.0, 1, ts, ts, "X", loaded) for sym, ts, loaded in rows], SCHEMA)


def test_watermark_comes_from_two_intervals_before(spark):
    b1, b2, b3, b4 = at(10, 0, 30), at(10, 1, 0), at(10, 1, 30), at(10, 2, 0)
    raw = _raw(spark, [
        ("A", at(10, 0, 10), b1),
        ("A", at(10, 5, 0), b2),
        ("H", at(9, 0, 0), b2 + dt.timedelta(seconds=20)),  # another load of the same interval, and only one before it
        ("B", at(10, 0, 0), b3),    # the jump is one interval old: not counted yet
        ("C", at(10, 3, 30), b4),   # last window ends 10:04:30 = watermark: late
        ("D", at(10, 3, 59, 999999), b4),  # same slot as C: late as well
        ("G", at(10, 4, 0), b4),    # last window ends 10:05:00 > 10:04:30: on time
        ("E", None, b4),            # no timestamp: never reported
        ("F", at(9, 0, 0), b1),     # first batch: no watermark yet
    ])
    marks = [row["watermark"] for row in batch_watermarks(raw).orderBy("batch").collect()]
    assert marks == [None, None, at(9, 59, 40), at(10, 4, 30)]
    late = sorted((r["symbol"], r["watermark"]) for r in late_trade_report(raw).collect())
    assert late == [("C", at(10, 4, 30)), ("D", at(10, 4, 30))]


def test_watermark_carries_across_days(spark):
    day2 = DAY + dt.timedelta(days=1)
    raw = _raw(spark, [
        ("A", at(23, 0, 0), at(23, 59, 5)),
        ("Z", at(23, 30, 0), at(23, 59, 59)),  # one interval before: not counted
        ("B", at(22, 0, 0), day2.replace(hour=0, minute=0, second=5)),
        ("C", at(23, 0, 0), day2.replace(hour=0, minute=0, second=5)),
    ])
    late = sorted(r["symbol"] for r in late_trade_report(raw).collect())
    # Watermark 22:59:30 from the previous day: B's window ended 22:01, C's is still open.
    assert late == ["B"]
