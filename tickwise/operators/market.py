"""Daily price bars, and trades compared with the quotes they met.

Both count each sent message once and use only trades that name a symbol and
a time and have a positive price and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.rounding import r4
from tickwise.functions.timestamps import slot_start
from tickwise.session import stored

DAY_MICROS = 86_400_000_000
SLOT_SECONDS = 60


def without_copies(feed: DataFrame) -> DataFrame:
    """The messages of a topic, those sent again counted once."""
    return feed.select("key", "value").distinct()


def usable_trades(trades: DataFrame) -> DataFrame:
    return trades.where("symbol IS NOT NULL AND timestamp IS NOT NULL AND price > 0 AND NOT isnan(price) AND size > 0")


def daily_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, VWAP, volume and change per symbol and UTC day.

    Trades at the same time are ordered by ingestion time, price and size.
    The change compares with the close of the symbol's previous bar, in percent.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(DAY_MICROS)).cast("int"))
    order = F.struct("timestamp", "ingested_at", "price", "size")
    bars = (usable_trades(trades).groupBy("symbol", day.alias("trade_date"))
            .agg(F.min(order)["price"].alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max(order)["price"].alias("close"),
                 r4(F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
                 F.sum("size").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("trade_count")))
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return bars.withColumn("change_pct", (F.col("close") - previous) / previous * 100)


def quoted_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each usable trade with ``quote``, the newest one of its symbol at that time, or NULL.

    Trades and quotes are laid out together by symbol and minute, so a busy
    symbol is spread over many tasks.  The running maximum within a minute finds
    the quote; where the minute has none yet, the last quote of the minutes before
    it applies.  Quotes that are crossed, locked or not positive are not in force.
    """
    in_force = quotes.where("symbol IS NOT NULL AND timestamp IS NOT NULL AND bid_price > 0 AND ask_price > bid_price"
                            " AND NOT isnan(bid_price) AND NOT isnan(ask_price)")
    quote = F.struct("timestamp", "ingested_at", "bid_price", "ask_price").alias("quote")
    events = stored(usable_trades(trades).select("symbol", "timestamp", "price", "size")
                    .unionByName(in_force.select("symbol", "timestamp", quote), allowMissingColumns=True)
                    .withColumn("slot", slot_start(F.col("timestamp"), SLOT_SECONDS)), "trades_and_quotes")
    earlier = Window.partitionBy("symbol").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("symbol", "slot").agg(F.max("quote").alias("last"))
               .select("symbol", "slot", F.max("last").over(earlier).alias("carried")))
    so_far = (Window.partitionBy("symbol", "slot").orderBy("timestamp")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("newest", F.max("quote").over(so_far)).where("price IS NOT NULL")
            .join(carried, ["symbol", "slot"])
            .select("symbol", "timestamp", "price", "size", F.coalesce("newest", "carried").alias("quote")))


def execution_quality(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per symbol: trades, those with a quote, mean spread, cost beyond the midpoint, trades outside the quote."""
    bid, ask = F.col("quote.bid_price"), F.col("quote.ask_price")
    cost = F.col("size") * F.abs(F.col("price") - (bid + ask) / 2)
    return (quoted_trades(trades, quotes).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("trade_count"), F.count("quote").alias("quoted_trades"),
                 F.avg(ask - bid).alias("avg_spread"), r4(F.sum(cost)).alias("midpoint_cost"),
                 F.count_if((F.col("price") > ask) | (F.col("price") < bid)).alias("outside_count")))
