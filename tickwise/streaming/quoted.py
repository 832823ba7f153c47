"""Every streamed trade with the bid and ask in force when it happened.

Trades wait until their hour is closed, because a quote may arrive after the
trade it applies to.  A quote more than ten minutes older than the trade does not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.market import quoted_trades
from tickwise.streaming import queries
from tickwise.streaming.event_log import QUOTES, TRADES, EventLog, tagged

OLDEST_QUOTE = 10 * 60 * 1_000_000
SCHEMA = "symbol string, price double, size int, timestamp timestamp, bid_price double, ask_price double, quote_timestamp timestamp"


def _log(root: str) -> EventLog:
    return EventLog(f"{root}/events", (TRADES, QUOTES))


def _with_quotes(spark: SparkSession, log: EventLog, first: int | None, end: int | None = None) -> DataFrame:
    """The trades of some hours with their quotes, which may stand in the hour before."""
    quotes = log.events(spark, QUOTES, None if first is None else first - 1, end)
    found = quoted_trades(log.events(spark, TRADES, first, end), quotes)
    recent = F.unix_micros("timestamp") - F.unix_micros("quote.timestamp") <= OLDEST_QUOTE
    quote = F.when(recent, F.col("quote"))
    return found.select("symbol", "price", "size", "timestamp", quote["bid_price"].alias("bid_price"), quote["ask_price"].alias("ask_price"),
                        quote["timestamp"].alias("quote_timestamp"))


def store_quoted_trades(trade_topic: DataFrame, quote_topic: DataFrame, root: str, trigger=None, drain: bool = False) -> None:
    """File both topics below ``root`` and store the trades of each hour that closes; a new start goes on from there."""
    log = _log(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log.add(batch, batch_id)
        before, now = log.closed(spark, batch_id), log.closed(spark, batch_id + 1)
        if now is not None and now != before:
            _with_quotes(spark, log, before, now).write.mode("overwrite").parquet(f"{root}/trades/batch={batch_id}")

    spark = trade_topic.sparkSession
    spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(f"{root}/trades/batch=-1")  # readable before any hour closes
    started = (tagged(trade_topic, quote_topic).writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{root}/checkpoint").trigger(**queries.trigger_options(trigger)).start())
    queries.run_queries([started], drain=drain)


def read_quoted_trades(spark: SparkSession, root: str) -> DataFrame:
    """All trades so far: the stored ones, and those of open hours with the quotes known by now."""
    log = _log(root)
    stored = spark.read.schema(SCHEMA).parquet(f"{root}/trades").drop("batch")
    return stored.unionByName(_with_quotes(spark, log, log.closed(spark)))
