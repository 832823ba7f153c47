"""Window metrics of a live trade stream, with every trade that came too late for them kept apart.

Messages that arrive in the same 30-second interval form a load batch and are
tested against the watermark of one interval earlier, as in
``operators.lateness``.  What later batches need travels from one micro-batch
to the next: the greatest event time of recent intervals, and the sums of the
windows that are still open.  The outcome therefore depends on arrival times
alone, not on how the stream is cut or whether it was stopped in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.rounding import r4
from tickwise.functions.schemas import METRIC_COLUMNS
from tickwise.functions.timestamps import slot_start
from tickwise.operators.lateness import batch_watermarks, load_batch
from tickwise.sources import messages
from tickwise.streaming import queries
from tickwise.streaming.state import Carried

SLOT_SECONDS = 30
WINDOW_SECONDS = 60
WINDOWS_PER_TRADE = WINDOW_SECONDS // SLOT_SECONDS

OPEN_WINDOW = ("window_start timestamp, symbol string, value double, shares bigint, price double, priced bigint, "
               "low double, high double, trades bigint")


def trades_with_windows(trades: DataFrame, seen: DataFrame) -> DataFrame:
    """Trades with a time, their batch's ``watermark`` and the starts of the windows they are ``on_time`` for.

    ``seen`` holds (loaded_at, timestamp) of earlier batches.
    """
    arrivals = trades.select(F.col("arrived_at").alias("loaded_at"), "timestamp")
    marks = batch_watermarks(seen.unionByName(arrivals))
    starts = F.array(*(F.col("slot") - F.make_dt_interval(secs=F.lit(SLOT_SECONDS * k)) for k in range(WINDOWS_PER_TRADE)))
    ends_later = F.filter(starts, lambda start: F.col("watermark").isNull()
                          | (start + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS)) > F.col("watermark")))
    return (trades.where(F.col("timestamp").isNotNull()).withColumn("batch", load_batch(F.col("arrived_at")))
            .join(F.broadcast(marks), "batch")  # a row for each 30 seconds of one micro-batch
            .withColumn("slot", slot_start(F.col("timestamp"), SLOT_SECONDS)).withColumn("on_time", ends_later))


def seen_times(trades: DataFrame, seen: DataFrame) -> DataFrame:
    """(loaded_at, timestamp): the greatest event time of each recent interval, older ones as one."""
    both = seen.unionByName(trades.select(F.col("arrived_at").alias("loaded_at"), "timestamp"))
    last = both.agg(F.max(load_batch(F.col("loaded_at")))).first()[0]
    interval = F.greatest(load_batch(F.col("loaded_at")), F.lit((last or 0) - 2))
    return both.groupBy(F.timestamp_seconds(interval * SLOT_SECONDS).alias("loaded_at")).agg(F.max("timestamp").alias("timestamp"))


def window_sums(windowed: DataFrame) -> DataFrame:
    """What each window's metrics need of its new trades, in a form that adds up."""
    return (windowed.withColumn("window_start", F.explode("on_time")).groupBy("window_start", "symbol")
            .agg(F.sum("trade_value").alias("value"), F.sum("size").alias("shares"), F.sum("price").alias("price"), F.count("price").alias("priced"),
                 F.min("price").alias("low"), F.max("price").alias("high"), F.count("*").alias("trades")))


def changed_windows(new: DataFrame, open_windows: DataFrame) -> DataFrame:
    """Sums of all windows, with ``changed`` true for those that have new trades."""
    totals = [F.sum(name).alias(name) for name in ("value", "shares", "price", "priced", "trades")]
    return (new.withColumn("changed", F.lit(True)).unionByName(open_windows.withColumn("changed", F.lit(False)))
            .groupBy("window_start", "symbol").agg(*totals, F.min("low").alias("low"), F.max("high").alias("high"), F.max("changed").alias("changed")))


def metrics(sums: DataFrame) -> DataFrame:
    """The stored window metrics that follow from the sums."""
    return sums.select(
        "window_start", (F.col("window_start") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))).alias("window_end"), "symbol",
        r4(F.try_divide("value", "shares")).alias("vwap"), r4(F.try_divide("price", "priced")).alias("avg_price"),
        r4(F.col("low")).alias("min_price"), r4(F.col("high")).alias("max_price"), F.col("shares").alias("total_volume"),
        F.col("trades").alias("trade_count"), F.current_timestamp().alias("processed_at")).select(*METRIC_COLUMNS)


def split_late_trades(trade_topic: DataFrame, root: str, trigger=None, drain: bool = False) -> None:
    """Append changed windows and late trades to two tables below ``root``; a new start goes on from there.

    A trade is late for each of its windows that had closed when it arrived,
    and counts in the others.  The topic must deliver messages in order of arrival.
    """
    times = Carried(f"{root}/seen_times", "loaded_at timestamp, timestamp timestamp")
    windows = Carried(f"{root}/open_windows", OPEN_WINDOW)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        trades = messages.parse_trades(batch, messages.arrival()).persist()
        try:
            seen = times.read(spark, batch_id)
            windowed = trades_with_windows(trades, seen)
            missed = F.lit(WINDOWS_PER_TRADE) - F.size("on_time")
            late = windowed.withColumn("missed_windows", missed).where("missed_windows > 0")
            late.select("symbol", "price", "size", "timestamp", "arrived_at", "missed_windows").write.mode("overwrite").parquet(
                f"{root}/late_trades/batch={batch_id}")
            sums = changed_windows(window_sums(windowed), windows.read(spark, batch_id)).persist()
            metrics(sums.where("changed")).write.mode("overwrite").parquet(f"{root}/metrics/batch={batch_id}")
            known = seen_times(trades, seen)
            closed = batch_watermarks(known).agg(F.max(F.unix_micros("watermark"))).first()[0]
            still_open = F.unix_micros("window_start") + WINDOW_SECONDS * 1_000_000 > F.lit(closed or 0)
            windows.write(sums.where(still_open).drop("changed"), batch_id)
            times.write(known, batch_id)
            sums.unpersist()
        finally:
            trades.unpersist()

    started = (trade_topic.select("value", "timestamp").writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{root}/checkpoint").trigger(**queries.trigger_options(trigger)).start())
    queries.run_queries([started], drain=drain)


def read_late_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every trade that missed a window, once."""
    return spark.read.parquet(f"{root}/late_trades").drop("batch")


def read_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All revisions of the window metrics, with the number of their micro-batch."""
    return spark.read.parquet(f"{root}/metrics").select(*METRIC_COLUMNS, F.col("batch").alias("batch_id"))
