"""Landing each trade once, although senders repeat messages after a failed delivery.

A message is a re-sent copy if an equal one, key and value byte for byte,
arrived at most 30 seconds before it.  Each micro-batch compares its messages
with one another and with a digest of what arrived in the 30 seconds before
it, so neither its size nor a restart changes what lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.schemas import TRADE_COLUMNS
from tickwise.sources import messages
from tickwise.streaming import queries
from tickwise.streaming.state import Carried

COPY_SECONDS = 30
DIGESTS = ["key_digest", "value_digest"]


def first_arrivals(batch: DataFrame, recent: DataFrame, seconds: int = COPY_SECONDS) -> DataFrame:
    """The messages of ``batch`` that are no copies, with their envelope's key, value and timestamp.

    ``recent`` holds digests and last arrival of earlier messages.  Messages
    equal in everything merge before they are compared, so many copies of one
    message cost one row for each time of arrival.
    """
    arrivals = (batch.select("key", "value", "timestamp").distinct()
                .withColumns({"key_digest": F.sha2("key", 256), "value_digest": F.sha2("value", 256), "fresh": F.lit(True)}))
    earlier = recent.select(F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), "timestamp",
                            *DIGESTS, F.lit(False).alias("fresh"))
    before = F.lag("timestamp").over(Window.partitionBy(*DIGESTS).orderBy("timestamp", "fresh"))
    apart = F.unix_micros("timestamp") - F.unix_micros("before") > seconds * 1_000_000
    return (arrivals.unionByName(earlier).withColumn("before", before)
            .where(F.col("fresh") & (F.col("before").isNull() | apart)).select("key", "value", "timestamp"))


def recent_messages(batch: DataFrame, recent: DataFrame, seconds: int = COPY_SECONDS) -> DataFrame:
    """Digests and last arrival of all messages that a later one can still be a copy of."""
    seen = recent.unionByName(batch.select(F.sha2("key", 256).alias("key_digest"), F.sha2("value", 256).alias("value_digest"), "timestamp"))
    newest = seen.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    in_reach = seen.where(F.unix_micros("timestamp") >= F.lit(newest) - seconds * 1_000_000)
    return in_reach.groupBy(*DIGESTS).agg(F.max("timestamp").alias("timestamp"))


def land_unique_trades(trade_topic: DataFrame, root: str, trigger=None, drain: bool = False) -> None:
    """Append every trade of the topic once to the table below ``root``, and go on from there when started again.

    The topic must deliver messages in order of arrival.  Undecodable and late
    messages land too.
    """
    carried = Carried(f"{root}/recent", "key_digest string, value_digest string, timestamp timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            recent = carried.read(batch.sparkSession, batch_id)
            landed = messages.parse_trades(first_arrivals(batch, recent), messages.arrival())
            landed.select(*TRADE_COLUMNS, "arrived_at").write.mode("overwrite").parquet(f"{root}/trades/batch={batch_id}")
            carried.write(recent_messages(batch, recent), batch_id)
        finally:
            batch.unpersist()

    started = (trade_topic.select("key", "value", "timestamp").writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{root}/checkpoint").trigger(**queries.trigger_options(trigger)).start())
    queries.run_queries([started], drain=drain)


def read_unique_trades(spark: SparkSession, root: str) -> DataFrame:
    """All trades landed so far."""
    return spark.read.parquet(f"{root}/trades").select(*TRADE_COLUMNS, "arrived_at")
