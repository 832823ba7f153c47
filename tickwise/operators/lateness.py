"""Trades that reached the raw table too late for any of their windows.

Rows loaded within one trigger interval, counted from 1970-01-01 UTC, form a
load batch.  Structured Streaming tests a batch against the watermark of one
trigger earlier, which knows the event times of all batches at least two
intervals before: the greatest of them minus the delay.  A trade is late when
that watermark is at or past the end of the last window holding it, so it
could change no open window.

The running maximum over batches is a prefix scan.  It is computed in two
levels so that no task holds the whole batch history: a per-day maximum
scanned over the (few) days, and a running maximum within each day.  The
per-batch watermarks are stored, so that their size is known, and joined back
to the rows by batch; the rows stay where they lie if the marks are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timestamps import slot_start
from tickwise.session import stored

DELAY = "30 seconds"
TRIGGER = "30 seconds"


def _seconds(text: str) -> int:
    amount, unit = text.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(amount) * scale[unit]


def load_batch(loaded_at: Column, trigger: str = TRIGGER) -> Column:
    """Number of the trigger interval that holds a load time."""
    return F.floor(F.unix_micros(loaded_at) / F.lit(_seconds(trigger) * 1_000_000)).cast("bigint")


def batch_watermarks(raw_trades: DataFrame, delay: str = DELAY, trigger: str = TRIGGER) -> DataFrame:
    """One row per load batch: ``batch``, its number, and the ``watermark`` it was tested against, if any."""
    per_batch = raw_trades.groupBy(load_batch(F.col("loaded_at"), trigger).alias("batch")).agg(F.max("timestamp").alias("latest"))
    # What a batch has seen counts for the batch two intervals later, whether or not there is one.
    known = (per_batch.select((F.col("batch") + 2).alias("batch"), "latest", F.lit(False).alias("loaded"))
             .unionByName(per_batch.select("batch", F.lit(None).cast("timestamp").alias("latest"), F.lit(True).alias("loaded")))
             .groupBy("batch").agg(F.max("latest").alias("latest"), F.max("loaded").alias("loaded"))
             .withColumn("day", F.floor(F.col("batch") * _seconds(trigger) / 86_400)))
    days_before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = known.groupBy("day").agg(F.max("latest").alias("latest")).select("day", F.max("latest").over(days_before).alias("before_day"))
    so_far = Window.partitionBy("day").orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.greatest("before_day", F.max("latest").over(so_far))
    return (known.join(before, "day").select("batch", "loaded", (seen - F.make_dt_interval(secs=F.lit(_seconds(delay)))).alias("watermark"))
            .where("loaded").drop("loaded"))


def late_trade_report(raw_trades: DataFrame, delay: str = DELAY, length: str = "1 minute", slide: str = "30 seconds",
                      trigger: str = TRIGGER) -> DataFrame:
    """Raw trades whose last window had already closed when their batch arrived."""
    last_window_end = (slot_start(F.col("timestamp"), _seconds(slide))
                       + F.make_dt_interval(secs=F.lit(_seconds(length))))
    marks = stored(batch_watermarks(raw_trades, delay, trigger), "batch_watermarks")
    return (raw_trades.where(F.col("timestamp").isNotNull())
            .withColumn("batch", load_batch(F.col("loaded_at"), trigger))
            .join(marks, on="batch", how="inner")
            .where(F.col("watermark") >= last_window_end)
            .select("symbol", "price", "size", "timestamp", "loaded_at", "watermark"))
