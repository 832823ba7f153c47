"""Read-side reports: symbol lists, latest trades and top-k slices of the marts.

Top-k reads are ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition, never a global sort.
The per-symbol top-k is a ranked window with a rank filter, which Spark
pushes below the shuffle (window group limit), so a hot symbol sends at most
k rows per partition.  The newest trade per symbol is an aggregate of a
(timestamp, price) pair rather than a window, so it combines partially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.rounding import r4
from tickwise.session import stored

RECENT_PERFORMANCE_ROWS = 50
SYMBOL_PERFORMANCE_ROWS = 24
RECENT_ANOMALY_ROWS = 50


def symbols(raw_trades: DataFrame) -> DataFrame:
    """Distinct symbols, NULL included, in code-point order with NULL last."""
    return (raw_trades.select("symbol").distinct()
            .orderBy(F.asc_nulls_last("symbol")))


def latest_trades(raw_trades: DataFrame) -> DataFrame:
    """The newest trade of each symbol: its price and event time.

    Newest means greatest timestamp (NULL lowest), then greatest price (NaN
    highest, NULL lowest).  Both maxima are of plain values, which Spark
    aggregates by hash; a maximum of pairs would sort every trade.
    """
    newest = stored(raw_trades.groupBy(F.col("symbol").alias("newest_symbol"))
                    .agg(F.max("timestamp").alias("latest_timestamp")), "newest_times")
    same = F.col("symbol").eqNullSafe(F.col("newest_symbol")) & F.col("timestamp").eqNullSafe(F.col("latest_timestamp"))
    return (raw_trades
            .join(newest, same)
            .groupBy("symbol", "latest_timestamp")
            .agg(F.max("price").alias("latest_price"))
            .select("symbol", "latest_price", "latest_timestamp")
            .orderBy(F.asc_nulls_last("symbol")))


def recent_performance(hourly: DataFrame, rows: int = RECENT_PERFORMANCE_ROWS) -> DataFrame:
    """The newest hourly rows across all symbols: hour descending, then symbol."""
    return hourly.orderBy(F.desc("hour"), F.asc_nulls_last("symbol")).limit(rows)


def symbol_performance(hourly: DataFrame, symbol: str,
                       rows: int = SYMBOL_PERFORMANCE_ROWS) -> DataFrame:
    """The newest hourly rows of one symbol given in any case; empty if not found.

    The argument is upper-cased and compared as a value, never pasted into
    SQL text.
    """
    wanted = F.upper(F.lit(symbol))
    return (hourly.where(F.col("symbol") == wanted)
            .orderBy(F.desc("hour"))
            .limit(rows))


def per_symbol_recent_performance(hourly: DataFrame,
                                  rows: int = SYMBOL_PERFORMANCE_ROWS) -> DataFrame:
    """Every symbol's newest hourly rows at once, with ``rank`` 1 for the newest."""
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("hour"))
    return (hourly
            .withColumn("rank", F.row_number().over(newest_first))
            .where(F.col("rank") <= rows))


def recent_anomalies(flagged: DataFrame, rows: int = RECENT_ANOMALY_ROWS) -> DataFrame:
    """The newest flagged windows: window start descending, then symbol, VWAP, end."""
    return (flagged
            .orderBy(F.desc("window_start"), F.asc_nulls_last("symbol"),
                     F.asc_nulls_last("vwap"), F.asc_nulls_last("window_end"))
            .limit(rows))


def symbol_summary(hourly: DataFrame) -> DataFrame:
    """Per-symbol dashboard figures from the hourly mart."""
    return (hourly
            .groupBy("symbol")
            .agg(r4(F.avg("avg_vwap")).alias("avg_vwap"),
                 F.sum("total_volume").cast("bigint").alias("total_volume"),
                 r4(F.max("session_high") - F.min("session_low")).alias("price_range"),
                 r4(F.avg("avg_volatility_pct")).alias("avg_volatility_pct")))
