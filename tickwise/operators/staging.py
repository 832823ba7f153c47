"""The staging layer: validated raw trades and enriched raw metrics.

Both are row-wise filters and projections, so they fuse into the scan's
code-generated stage and push their predicates into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.rounding import r4
from tickwise.functions.schemas import RAW_TRADE_COLUMNS, STAGED_METRIC_COLUMNS


def clean_trades(raw_trades: DataFrame) -> DataFrame:
    """Valid raw trades: ``price > 0``, ``size > 0`` and a symbol; adds ``trade_value``.

    NaN compares above every number, so a NaN price passes.  The test for it
    is spelled out because Parquet statistics leave NaN out: a plain
    ``price > 0`` pushed into the scan could skip a row group that holds one.
    Symbols are not trimmed or case-folded, and repeated rows stay.
    """
    valid = (F.isnan("price") | (F.col("price") > 0)) & (F.col("size") > 0) & F.col("symbol").isNotNull()
    return (raw_trades
            .where(valid)
            .select(*RAW_TRADE_COLUMNS)
            .withColumn("trade_value", F.col("price") * F.col("size")))


def stage_metrics(metrics: DataFrame) -> DataFrame:
    """Raw window metrics with a symbol, plus ``price_range`` and ``price_volatility_pct``.

    ``price_range = max_price - min_price`` unrounded;
    ``price_volatility_pct = r4(price_range / avg_price * 100)`` when
    ``avg_price > 0``, else NULL.  Every revision and repeated row stays.
    """
    spread = F.col("max_price") - F.col("min_price")
    volatility = F.when(F.col("avg_price") > 0,
                        r4(F.try_divide(spread, F.col("avg_price")) * F.lit(100)))
    return (metrics
            .where(F.col("symbol").isNotNull())
            .withColumn("price_range", spread)
            .withColumn("price_volatility_pct", volatility)
            .select(*STAGED_METRIC_COLUMNS))
