"""Merged price summaries stay within their stated errors of the exact distribution."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickwise.operators import distribution, market
from tickwise.plans import jobs
from tickwise.sources import messages


def check(found, prices):
    assert found["trade_count"] == len(prices)
    assert found["low_decile"] <= found["median"] <= found["high_decile"]
    for name, share in distribution.QUANTILES.items():
        below, up_to = (sum(test) / len(prices) for test in ([p < found[name] for p in prices], [p <= found[name] for p in prices]))
        assert below <= share + 0.02 and up_to >= share - 0.02
    levels = len(set(prices))
    assert abs(found["price_levels"] - levels) <= max(1, 0.05 * levels)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_figures_of_the_feed(spark, data_root, scale):
    folder = str(data_root / scale)
    feed = spark.read.parquet(f"{folder}/trade_feed.parquet")
    trades = market.usable_trades(messages.parse_trades(market.without_copies(feed))).select("symbol", F.to_date("timestamp").alias("day"), "price")
    prices = defaultdict(list)
    for row in trades.collect():
        prices[row["symbol"], row["day"]].append(row["price"])
    found = {(row["symbol"], row["trade_date"]): row for row in jobs.price_distribution(spark, folder).collect()}
    assert found.keys() == prices.keys()
    for key, row in found.items():
        check(row, prices[key])


def test_many_levels_in_many_hours(spark):
    """Prices made up for the test: 60,000 levels over 20 hours."""
    price = F.pmod(F.col("id") * 7919, F.lit(60_000)) / 100 + 1
    trades = spark.range(200_000).select(F.lit("A").alias("symbol"), F.timestamp_seconds(F.pmod("id", F.lit(72_000))).alias("timestamp"),
                                         price.alias("price"), F.lit(1).alias("size"))
    summaries = distribution.hourly_summaries(trades)
    assert summaries.agg(F.max(F.length("prices"))).first()[0] < 20_000
    check(distribution.daily_distribution(summaries).first(), [row["price"] for row in trades.select("price").collect()])
