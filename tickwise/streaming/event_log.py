"""Trades and quotes of live topics, filed by the hour of their own time until nothing can change there.

Messages timed more than two hours before or after their arrival are left out.
Once the topics have moved more than two hours past an hour, that hour is
closed: all its events are known, and what follows from them can be stored for
good.  Closed hours are not read again, so their folders may be deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources import messages

MOST_SKEW = 2 * 3600 * 1_000_000
HOUR = 3600 * 1_000_000
TRADES, QUOTES = "trades", "quotes"
COLUMNS = {TRADES: "symbol string, price double, size int, timestamp timestamp",
           QUOTES: "symbol string, bid_price double, ask_price double, timestamp timestamp, ingested_at timestamp"}
DECODERS = {TRADES: messages.parse_trades, QUOTES: messages.parse_quotes}


def tagged(trade_topic: DataFrame, quote_topic: DataFrame | None = None) -> DataFrame:
    """One stream of both topics, each message with the ``kind`` of what it holds."""
    topics = {TRADES: trade_topic, QUOTES: quote_topic}
    trades, *quotes = (topic.select(F.lit(kind).alias("kind"), "key", "value", "timestamp") for kind, topic in topics.items() if topic is not None)
    return trades.unionByName(quotes[0]) if quotes else trades


def timely_events(feed: DataFrame, kind: str) -> DataFrame:
    """The events to file, with the ``hour`` of their time and a digest of their ``message``.

    Spark does not push a filter through ``inline``, so each time is parsed once
    and not again for the filter.
    """
    key = F.coalesce(F.sha2("key", 256), F.lit("-")).cast("binary")
    message = F.unhex(F.sha2(F.concat(key, F.col("value")), 256)).alias("message")
    names = [column.split()[0] for column in COLUMNS[kind].split(", ")]
    decoded = DECODERS[kind](feed, messages.arrival(), message)
    events = decoded.select(F.inline(F.array(F.struct(*names, "message", messages.ARRIVAL))))
    time = F.unix_micros("timestamp")
    timely = F.abs(time - F.unix_micros(messages.ARRIVAL)) <= MOST_SKEW
    return events.where(timely).select(*names, "message", F.floor(time / HOUR).alias("hour"))


@dataclass(frozen=True)
class EventLog:
    """The filed events of some ``kinds`` of topic below ``path``."""

    path: str
    kinds: tuple[str, ...] = (TRADES,)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """File one micro-batch of tagged messages; a batch that runs again replaces its own files."""
        for kind in self.kinds:
            (timely_events(batch.where(F.col("kind") == kind), kind)
             .write.mode("overwrite").partitionBy("hour").parquet(f"{self.path}/{kind}/batch={batch_id}"))
        seen = batch.groupBy("kind").agg(F.max(F.unix_micros("timestamp")).alias("newest"))
        seen.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/seen/batch={batch_id}")

    def closed(self, spark: SparkSession, batches: int | None = None) -> int | None:
        """The first hour that is still open after the first ``batches`` micro-batches, or after all."""
        seen = spark.read.schema("kind string, newest long, batch long").parquet(f"{self.path}/seen")
        seen = seen if batches is None else seen.where(F.col("batch") < batches)
        newest = [row["newest"] for row in seen.groupBy("kind").agg(F.max("newest").alias("newest")).collect()]
        return (min(newest) - MOST_SKEW) // HOUR if len(newest) == len(self.kinds) else None

    def events(self, spark: SparkSession, kind: str, first: int | None, end: int | None = None) -> DataFrame:
        """Events of the hours from ``first`` up to ``end``, each message once."""
        found = spark.read.schema(f"{COLUMNS[kind]}, message binary, hour long, batch long").parquet(f"{self.path}/{kind}")
        for limit, inside in ((first, F.col("hour") >= F.lit(first)), (end, F.col("hour") < F.lit(end))):
            found = found if limit is None else found.where(inside)
        return found.drop("batch").distinct().drop("message", "hour")  # equal messages are equal in all columns
