"""The marts: hourly performance per symbol, and price anomalies.

Hourly performance groups by (symbol, UTC hour); the per-symbol baseline of
the anomaly test is an aggregate joined back to every window.  The baseline
has one row per symbol and is stored first: its size is then known, so Spark
broadcasts it and no window moves.  If it were ever large, the join would be a
sort-merge join whose hot-symbol partitions are split.  A
window function partitioned by symbol would instead put a symbol's whole
history into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.rounding import r4
from tickwise.functions.schemas import ANOMALY_COLUMNS, HOURLY_COLUMNS
from tickwise.functions.timestamps import hour_start
from tickwise.session import stored

ANOMALY_THRESHOLD = 2.0
EXACT = "decimal(24,9)"


def hourly_performance(staged: DataFrame) -> DataFrame:
    """One row per (symbol, hour of ``window_start``) with eight measures.

    Every staged row counts, so overlapping windows and repeated revisions
    add to volumes and counts as they do in the stored metrics.
    """
    return (staged
            .groupBy(F.col("symbol"), hour_start(F.col("window_start")).alias("hour"))
            .agg(r4(F.avg("vwap")).alias("avg_vwap"),
                 r4(F.avg("avg_price")).alias("avg_price"),
                 r4(F.min("min_price")).alias("session_low"),
                 r4(F.max("max_price")).alias("session_high"),
                 F.sum("total_volume").cast("bigint").alias("total_volume"),
                 F.sum("trade_count").cast("bigint").alias("total_trades"),
                 r4(F.avg("price_volatility_pct")).alias("avg_volatility_pct"),
                 r4(F.max("max_price") - F.min("min_price")).alias("price_range"))
            .select(*HOURLY_COLUMNS))


def symbol_stats(staged: DataFrame) -> DataFrame:
    """Per-symbol mean and sample standard deviation of window VWAP, rounded."""
    return (staged
            .groupBy("symbol")
            .agg(r4(F.avg("vwap")).alias("mean_vwap"),
                 r4(F.stddev_samp("vwap")).alias("stddev_vwap")))


def is_outlier(value: str, threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Whether column ``value`` lies more than ``threshold`` deviations from its symbol's mean VWAP."""
    exact, mean, deviation = (F.col(name).try_cast(EXACT) for name in (value, "mean_vwap", "stddev_vwap"))
    beyond = F.coalesce(F.abs(exact - mean) > F.lit(str(threshold)).cast("decimal(6,4)") * deviation,
                        F.abs(F.col(value) - F.col("mean_vwap")) > F.lit(threshold) * F.col("stddev_vwap"))
    return (F.col("stddev_vwap") > 0) & beyond


def anomaly_scores(staged: DataFrame, stats: DataFrame | None = None,
                   threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each staged window against its symbol's whole history.

    ``deviation = r4(|vwap - mean_vwap|)``; ``is_anomaly`` holds when
    ``stddev_vwap > 0`` and the unrounded distance is strictly above
    ``threshold * stddev_vwap``, and is false whenever a term is NULL.  The
    comparison is made in decimals, so a distance of exactly the threshold is
    not flagged; NaN and values beyond the decimal compare as doubles.
    """
    stats = stored(stats if stats is not None else symbol_stats(staged), "symbol_stats")
    distance = F.abs(F.col("vwap") - F.col("mean_vwap"))
    flagged = is_outlier("vwap", threshold)
    return (staged
            .select("window_start", "window_end", "symbol", "vwap")
            .join(stats, on="symbol", how="inner")
            .withColumn("deviation", r4(distance))
            .withColumn("is_anomaly", F.coalesce(flagged, F.lit(False)))
            .select(*ANOMALY_COLUMNS))


def anomalies(scores: DataFrame) -> DataFrame:
    """Only the flagged windows: the anomaly mart."""
    return scores.where(F.col("is_anomaly"))
