"""Daily bars and execution quality against plain loops over small made-up ticks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tickwise.operators import market

START = dt.datetime(2024, 1, 1, 23, 50)
TRADES = "symbol string, price double, size int, timestamp timestamp, ingested_at timestamp"
QUOTES = "symbol string, bid_price double, ask_price double, timestamp timestamp, ingested_at timestamp"


def _moment(rng):
    return START + dt.timedelta(seconds=rng.randrange(0, 1200, 5))


@pytest.fixture(scope="module")
def ticks():
    rng = random.Random(5)
    trades = [(rng.choice(["A", "B", None]), rng.choice([10.0, 10.5, 11.0, 0.0, None, float("nan")]), rng.choice([1, 5, 0, None]),
               rng.choice([_moment(rng), _moment(rng), None]), rng.choice([START, None])) for _ in range(400)]
    trades.append(("C", 3.0, 1, START, START))  # a symbol that is never quoted
    quotes = [(rng.choice(["A", "B", None]), rng.choice([9.5, 10.0, 12.0, float("nan")]), rng.choice([10.5, 11.0, None]),
               _moment(rng), rng.choice([START, START + dt.timedelta(1), None])) for _ in range(60)]
    return trades, quotes


def _usable(trades):
    return [t for t in trades if t[0] and t[3] and t[1] and t[1] > 0 and t[2]]


def _rank(value):
    return (value is not None, value or dt.datetime.min)


def test_daily_bars(spark, ticks):
    rows = market.daily_bars(spark.createDataFrame(ticks[0], TRADES)).collect()
    days = {}
    for trade in _usable(ticks[0]):
        days.setdefault((trade[0], trade[3].date()), []).append(trade)
    assert {(r.symbol, r.trade_date) for r in rows} == set(days) and len(rows) == len(days)
    for r in rows:
        held = sorted(days[r.symbol, r.trade_date], key=lambda t: (t[3], _rank(t[4]), t[1], t[2]))
        prices = [t[1] for t in held]
        assert (r.open, r.high, r.low, r.close) == (prices[0], max(prices), min(prices), prices[-1])
        assert (r.volume, r.trade_count) == (sum(t[2] for t in held), len(held))
        assert r.vwap == pytest.approx(sum(t[1] * t[2] for t in held) / r.volume, abs=6e-5)
        before = [x for x in rows if x.symbol == r.symbol and x.trade_date < r.trade_date]
        last = max(before, key=lambda x: x.trade_date).close if before else None
        assert r.change_pct == (pytest.approx((r.close - last) / last * 100) if last else None)


def test_execution_quality(spark, ticks):
    trades, quotes = ticks
    rows = {r.symbol: r for r in market.execution_quality(spark.createDataFrame(trades, TRADES),
                                                          spark.createDataFrame(quotes, QUOTES)).collect()}
    in_force = [q for q in quotes if q[0] and q[1] and q[2] and q[2] > q[1] > 0]
    assert set(rows) == {"A", "B", "C"}
    for symbol, row in rows.items():
        own = [t for t in _usable(trades) if t[0] == symbol]
        met = []
        for trade in own:
            before = [q for q in in_force if q[0] == symbol and q[3] <= trade[3]]
            if before:
                met.append((trade, max(before, key=lambda q: (q[3], _rank(q[4]), q[1], q[2]))))
        assert (row.trade_count, row.quoted_trades) == (len(own), len(met))
        assert row.outside_count == sum(t[1] > q[2] or t[1] < q[1] for t, q in met)
        if not met:
            assert row.avg_spread is None and row.midpoint_cost is None
            continue
        assert row.avg_spread == pytest.approx(sum(q[2] - q[1] for _, q in met) / len(met))
        assert row.midpoint_cost == pytest.approx(sum(t[2] * abs(t[1] - (q[1] + q[2]) / 2) for t, q in met), abs=6e-5)
