"""Reading the stored tables.

A data folder holds one Parquet table per name: the trade and quote topic
captures (``trade_feed``, ``quote_feed``), the raw layer the stream sinks
load (``landed_trades``, ``trade_metric_log``) and the instrument list
(``instruments``).  Reads are lazy, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_FEED = "trade_feed"
QUOTE_FEED = "quote_feed"
LANDED_TRADES = "landed_trades"
TRADE_METRIC_LOG = "trade_metric_log"
INSTRUMENTS = "instruments"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE_FEED)


def quote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUOTE_FEED)


def landed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED_TRADES)


def trade_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADE_METRIC_LOG)


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INSTRUMENTS)
