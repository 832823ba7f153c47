"""Price distributions from small summaries that merge.

One summary holds a quantile sketch of the prices and a distinct-count sketch
of the price levels of a symbol in one hour.  Its size hardly depends on the
number of trades, and summaries merge into any longer period within the same
errors: about one percent in rank, and under one percent in the number of levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timestamps import hour_start
from tickwise.operators.market import usable_trades

SKETCH_SIZE = 400
LEVEL_BITS = 14
QUANTILES = {"low_decile": 0.1, "median": 0.5, "high_decile": 0.9}


def hourly_summaries(trades: DataFrame) -> DataFrame:
    """(symbol, hour, trade_count, prices, levels) for each symbol and UTC hour with a usable trade."""
    return usable_trades(trades).groupBy("symbol", hour_start(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("trade_count"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"),
        F.hll_sketch_agg(F.col("price").cast("string"), LEVEL_BITS).alias("levels"))


def daily_distribution(summaries: DataFrame) -> DataFrame:
    """Price quantiles and number of price levels per symbol and UTC day, from hourly summaries alone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86_400).cast("int"))
    merged = summaries.groupBy("symbol", day.alias("trade_date")).agg(
        F.sum("trade_count").alias("trade_count"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"), F.hll_union_agg("levels").alias("levels"))
    return merged.select("symbol", "trade_date", "trade_count",
                         *(F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for name, share in QUANTILES.items()),
                         F.hll_sketch_estimate("levels").alias("price_levels"))
