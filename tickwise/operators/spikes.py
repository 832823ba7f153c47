"""Trades priced far from their symbol's own last half hour.

Time is cut into blocks as long as the history, so one busy symbol spreads
over many tasks.  The history of a trade is then the end of the block before
plus the beginning of its own block.  Both are running summaries, and every
trade hands the summary from it to the end of its block on to the next block.
No frame is summed again for each trade, however many trades it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.operators.market import usable_trades

HISTORY_MINUTES = 30
THRESHOLD = 2.0


def _summary(frame: WindowSpec) -> Column:
    """Count, shares, traded value, and mean, squared deviations and range of the prices in ``frame``."""
    return F.struct(F.count("price").over(frame).alias("trades"), F.sum("size").over(frame).alias("shares"),
                    F.sum(F.col("price") * F.col("size")).over(frame).alias("value"), F.avg("price").over(frame).alias("mean"),
                    (F.var_pop("price").over(frame) * F.count("price").over(frame)).alias("squares"),
                    F.min("price").over(frame).alias("low"), F.max("price").over(frame).alias("high"))


def with_history(trades: DataFrame, minutes: int = HISTORY_MINUTES) -> DataFrame:
    """Usable trades with at least two earlier ones at more than one price in their last ``minutes``.

    ``history_count``, ``rolling_vwap`` and ``stddev_price`` describe those
    earlier trades.  Trades of the same instant are no history of each other.
    """
    length = minutes * 60_000_000
    moment = F.unix_micros("timestamp")
    timed = usable_trades(trades).select("symbol", "price", "size", "timestamp", moment.alias("moment"), (moment - F.pmod(moment, F.lit(length))).alias("block"))

    block = Window.partitionBy("symbol", "block")
    from_here = block.orderBy(F.desc("moment")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    until_here = block.orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    summed = timed.select("*", _summary(from_here).alias("rest"), _summary(until_here).alias("begun"))

    trade = F.struct("block", "moment", F.struct("price", "size", "timestamp", "begun").alias("trade"), F.lit(None).alias("rest"))
    handed_on = F.struct((F.col("block") + length).alias("block"), (F.col("moment") + length).alias("moment"), F.lit(None).alias("trade"), "rest")
    events = summed.select("symbol", F.inline(F.array(trade, handed_on)))
    met = events.withColumn("rest", F.last("rest", ignorenulls=True).over(from_here)).where("trade IS NOT NULL").select("symbol", "trade.*", "rest")

    def total(name: str) -> Column:
        return F.coalesce(f"rest.{name}", F.lit(0)) + F.coalesce(f"begun.{name}", F.lit(0))

    apart = F.coalesce(F.col("rest.mean") - F.col("begun.mean"), F.lit(0.0))
    squares = total("squares") + apart * apart * F.coalesce("rest.trades", F.lit(0)) * F.col("begun.trades") / total("trades")
    varied = (total("trades") > 1) & (F.least("rest.low", "begun.low") < F.greatest("rest.high", "begun.high"))
    return met.where(varied).select("symbol", "price", "size", "timestamp", total("trades").alias("history_count"),
                                    (total("value") / total("shares")).alias("rolling_vwap"), F.sqrt(squares / (total("trades") - 1)).alias("stddev_price"))


def price_spikes(trades: DataFrame, minutes: int = HISTORY_MINUTES, threshold: float = THRESHOLD) -> DataFrame:
    """Trades more than ``threshold`` standard deviations away from the VWAP of their history, with that distance as ``z_score``."""
    distance = F.col("price") - F.col("rolling_vwap")
    return (with_history(trades, minutes).where((F.col("stddev_price") > 0) & (F.abs(distance) > threshold * F.col("stddev_price")))
            .withColumn("z_score", distance / F.col("stddev_price")))
