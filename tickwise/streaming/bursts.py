"""Bursts of trading: runs of trades in one symbol without a pause of more than a minute.

Trades of one symbol within a clock minute always belong together, so they
merge into one row before bursts are formed; a busy symbol then has at most
1,440 rows a day.  A burst is stored once its hour is closed and the next
trade can only come more than a minute later.  Until then its sums are carried on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.market import usable_trades
from tickwise.streaming import queries
from tickwise.streaming.event_log import HOUR, TRADES, EventLog, tagged
from tickwise.streaming.state import Carried

PAUSE = 60 * 1_000_000
RUN = ("symbol string, burst_start timestamp, burst_end timestamp, trade_count bigint, volume bigint, value double, "
       "low double, high double")


def _merged(runs: DataFrame, *key: str) -> DataFrame:
    return runs.groupBy("symbol", *key).agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("trade_count").alias("trade_count"),
        F.sum("volume").alias("volume"), F.sum("value").alias("value"), F.min("low").alias("low"), F.max("high").alias("high"))


def minute_runs(trades: DataFrame) -> DataFrame:
    """Usable trades merged by symbol and clock minute."""
    single = usable_trades(trades).select(
        "symbol", F.col("timestamp").alias("burst_start"), F.col("timestamp").alias("burst_end"), F.lit(1).cast("bigint").alias("trade_count"),
        F.col("size").cast("bigint").alias("volume"), (F.col("price") * F.col("size")).alias("value"), F.col("price").alias("low"), F.col("price").alias("high"),
        F.floor(F.unix_micros("timestamp") / PAUSE).alias("minute"))
    return _merged(single, "minute").drop("minute")


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs of trades joined wherever at most a minute lies between them."""
    order = Window.partitionBy("symbol").orderBy("burst_start")
    end_before = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.coalesce(F.unix_micros("burst_start") - F.unix_micros("end_before") > PAUSE, F.lit(True))
    numbered = runs.withColumn("end_before", end_before).withColumn("burst", F.sum(pause.cast("int")).over(order))
    return _merged(numbered, "burst").drop("burst")


def find_bursts(trade_topic: DataFrame, root: str, trigger=None, drain: bool = False) -> None:
    """File the topic below ``root`` and store each burst that can no longer change; a new start goes on from there."""
    log, carried = EventLog(f"{root}/events"), Carried(f"{root}/open", RUN)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log.add(batch, batch_id)
        before, now = log.closed(spark, batch_id), log.closed(spark, batch_id + 1)
        runs = carried.read(spark, batch_id)
        if now is None or now == before:
            carried.write(runs, batch_id)
            return
        runs = joined_runs(minute_runs(log.events(spark, TRADES, before, now)).unionByName(runs)).persist()
        over = F.lit(now * HOUR) - F.unix_micros("burst_end") > PAUSE
        runs.where(over).write.mode("overwrite").parquet(f"{root}/bursts/batch={batch_id}")
        carried.write(runs.where(~over), batch_id)
        runs.unpersist()

    spark = trade_topic.sparkSession
    spark.createDataFrame([], RUN).write.mode("overwrite").parquet(f"{root}/bursts/batch=-1")  # readable before any hour closes
    started = (tagged(trade_topic).writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{root}/checkpoint").trigger(**queries.trigger_options(trigger)).start())
    queries.run_queries([started], drain=drain)


def read_bursts(spark: SparkSession, root: str) -> DataFrame:
    """All bursts so far: the stored ones, and those that later trades may still extend."""
    log = EventLog(f"{root}/events")
    batches = spark.read.schema("kind string, newest long, batch long").parquet(f"{root}/events/seen").agg(F.max("batch")).first()[0]
    still_open = minute_runs(log.events(spark, TRADES, log.closed(spark)))
    if batches is not None:
        still_open = still_open.unionByName(Carried(f"{root}/open", RUN).read(spark, batches + 1))
    stored = spark.read.schema(RUN).parquet(f"{root}/bursts").drop("batch")
    return stored.unionByName(joined_runs(still_open)).select(
        "symbol", "burst_start", "burst_end", "trade_count", "volume", (F.col("value") / F.col("volume")).alias("vwap"), "low", "high")
