"""Reducing the metric log to the newest revision of each window.

The stream sink appends every revision of a (window, symbol), and several
runs may have written the same window.  The newest revision is the maximum
of (processed_at, trade_count, total_volume, ...) per key, an aggregate
Spark combines partially, so a busy key never gathers all its revisions in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.schemas import METRIC_COLUMNS

REVISION_KEY = ["window_start", "window_end", "symbol"]
# Order of preference among revisions of one key; the remaining columns only
# break ties between rows that agree on these, so the choice is deterministic.
REVISION_ORDER = ["processed_at", "trade_count", "total_volume",
                  "vwap", "avg_price", "min_price", "max_price"]


def newest_revision(columns: list[str] = REVISION_ORDER) -> Column:
    return F.max(F.struct(*[F.col(c) for c in columns])).alias("newest")


def latest_revisions(metric_log: DataFrame) -> DataFrame:
    """One row per (window_start, window_end, symbol): its newest revision."""
    return (metric_log
            .groupBy(*REVISION_KEY)
            .agg(newest_revision())
            .select(*REVISION_KEY, *[F.col(f"newest.{c}").alias(c) for c in REVISION_ORDER])
            .select(*METRIC_COLUMNS))
