"""Which instruments move together: correlated hourly price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timestamps import hour_start
from tickwise.session import stored

FEWEST_HOURS = 2


def hourly_returns(history: DataFrame) -> DataFrame:
    """(symbol, hour, change): the hour's last price against that of the clock hour just before; hours without both are left out."""
    order = F.struct("timestamp", "ingested_at", "price", "size")
    closes = history.groupBy("symbol", hour_start(F.col("timestamp")).alias("hour")).agg(F.max(order)["price"].alias("close"))
    before = F.lag(F.struct("hour", "close")).over(Window.partitionBy("symbol").orderBy("hour"))
    return (closes.withColumn("before", before).where(F.unix_seconds("hour") - F.unix_seconds("before.hour") == 3600)
            .select("symbol", "hour", (F.col("close") / F.col("before.close") - 1).alias("change")))


def symbol_correlations(history: DataFrame) -> DataFrame:
    """Pearson correlation of the hourly changes of each pair of symbols with at least two hours in common.

    Symbols meet hour by hour, and each task sums up its pairs before they are
    shuffled.  An hour holds one row per listed instrument, however many trades it had.
    """
    changes = stored(hourly_returns(history), "hourly_returns")
    first, second = (changes.select(F.col("symbol").alias(f"symbol_{side}"), "hour", F.col("change").alias(side)) for side in "ab")
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    spread = F.nullif(F.stddev_pop("a") * F.stddev_pop("b"), F.lit(0.0))
    pairs = first.join(second, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    return (pairs.agg(F.count("*").alias("common_hours"), F.when(varied, F.covar_pop("a", "b") / spread).alias("correlation"))
            .where(F.col("common_hours") >= FEWEST_HOURS))
