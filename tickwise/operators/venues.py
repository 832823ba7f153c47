"""Trading totals by venue, symbol and hour, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.schemas import TRADE_COLUMNS
from tickwise.functions.timestamps import hour_start
from tickwise.operators.staging import clean_trades

LEVELS = ["exchange", "symbol", "hour"]


def venue_totals(raw_trades: DataFrame) -> DataFrame:
    """Trades, shares and traded value for each of the eight ways to group by venue, symbol and hour.

    ``grouped_by`` names the columns of a row's group, so a missing venue or
    time, which is a group of its own, differs from a total over all of them.
    A trade that was loaded twice counts once.  The finest groups are summed
    first, and all subtotals follow from them in one pass.
    """
    trades = clean_trades(raw_trades).where("NOT isnan(price)").select(*TRADE_COLUMNS).distinct()
    finest = trades.groupBy("exchange", "symbol", hour_start(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("trades"), F.sum("size").alias("shares"), F.sum(F.col("price") * F.col("size")).alias("value"))
    names = F.concat_ws(",", *(F.when(F.grouping(level) == 0, level) for level in LEVELS))
    return finest.cube(*LEVELS).agg(
        names.alias("grouped_by"), F.sum("trades").alias("trade_count"), F.sum("shares").alias("volume"), F.sum("value").alias("traded_value"),
    ).select("grouped_by", *LEVELS, "trade_count", "volume", "traded_value")
