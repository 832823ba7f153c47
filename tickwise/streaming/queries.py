"""Starting, running and stopping the stream queries.

Every query has its own fixed checkpoint folder, so a restart resumes where
the last committed micro-batch ended.  Sinks are exactly-once: the raw
tables use the file sink, whose commit log ignores files of an unfinished
batch, and revision batches are written by ``foreachBatch`` into a folder
named for the batch id and replaced if that batch is run again.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.schemas import METRIC_COLUMNS, QUOTE_COLUMNS, RAW_TRADE_COLUMNS

TRIGGER_INTERVAL = "30 seconds"


def trigger_options(trigger: str | dict | None) -> dict:
    """``"30 seconds"`` -> processing-time trigger; ``"available-now"`` -> drain and stop."""
    if trigger is None:
        trigger = TRIGGER_INTERVAL
    if isinstance(trigger, dict):
        return trigger
    if trigger == "available-now":
        return {"availableNow": True}
    return {"processingTime": trigger}


def stamp_load_time(decoded: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the decoded columns and add ``loaded_at``, the micro-batch time.

    Within a micro-batch ``current_timestamp()`` is the batch's own time, the
    same for all its rows and kept in the offset log, so a retried batch
    writes the same value.
    """
    return decoded.select(*columns, F.current_timestamp().alias("loaded_at"))


def land_raw(decoded: DataFrame, columns: list[str], output: str, checkpoint: str,
             trigger=None, name: str | None = None) -> StreamingQuery:
    """Append every decoded message, unfiltered, to the Parquet table at ``output``."""
    writer = (stamp_load_time(decoded, columns).writeStream
              .format("parquet")
              .outputMode("append")
              .option("path", output)
              .option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(trigger)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def land_raw_trades(trades: DataFrame, output: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Raw trade landing: decoded trades without ``trade_value``, stamped with load time."""
    return land_raw(trades, RAW_TRADE_COLUMNS[:-1], output, checkpoint, trigger, "raw_trades")


def land_raw_quotes(quotes: DataFrame, output: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Raw quote landing: decoded quotes, stamped with load time."""
    return land_raw(quotes, QUOTE_COLUMNS, output, checkpoint, trigger, "raw_quotes")


def revision_writer(output: str, checkpoint: str):
    """``foreachBatch`` function writing a batch's changed windows below ``output``.

    Folders are named for the checkpoint and the batch.  A batch that runs
    again replaces its own folder, so retries add no rows, and a run with a new
    checkpoint keeps what earlier runs wrote.  Empty batches write nothing.
    """
    source = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(f"{output}/source={source}/batch={batch_id}"))
        finally:
            batch.unpersist()
    return write


def read_revisions(spark: SparkSession, output: str) -> DataFrame:
    """All revisions written so far, with their ``batch_id``."""
    return (spark.read.option("recursiveFileLookup", "true").parquet(output)
            .select(*METRIC_COLUMNS, "batch_id"))


def run_queries(queries: list[StreamingQuery], drain: bool = False,
                poll_seconds: float = 0.5, timeout_seconds: float | None = None) -> None:
    """Wait on ``queries`` together.

    With ``drain`` (available-now triggers) wait until all have finished;
    otherwise the run ends as soon as any query stops.  A failure in one
    query stops the others and is raised.  All queries are stopped on exit.
    After ``timeout_seconds`` an endless run stops, and a drain raises
    TimeoutError, since its result would lack part of the input.
    """
    started = time.monotonic()
    try:
        while True:
            for q in queries:
                error = q.exception()
                if error is not None:
                    raise error
            active = [q for q in queries if q.isActive]
            if not active or (not drain and len(active) < len(queries)):
                return
            if timeout_seconds is not None and time.monotonic() - started > timeout_seconds:
                if drain:
                    raise TimeoutError(f"input was left over after {timeout_seconds} seconds")
                return
            active[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
