"""Merging window-metric revisions into a table keyed by window and symbol.

Each micro-batch is reduced to the newest revision of every key it touches
and written as one change set, ``changes/source=<checkpoint id>/batch=N``,
replaced if the batch runs again.  Naming change sets by their checkpoint
as well keeps a replay from a new checkpoint, which counts batches from 0
again, from overwriting older change sets.  Reading the table keeps, per key, the newest revision over all
change sets (the same preference as ``latest_revisions``), so replaying a
batch, or the whole stream, changes nothing.  ``compact`` writes the merged
result as a snapshot and notes the last batch of each checkpoint in it; later
reads take the newest snapshot and only the change sets after it.  Writes stay
proportional to the batch, not to the table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.schemas import METRIC_COLUMNS
from tickwise.operators.revisions import latest_revisions
from tickwise.streaming.queries import trigger_options


COVERED = "source string, last_batch long"


def _change_writer(table: str, checkpoint: str):
    source = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        (latest_revisions(batch.select(*METRIC_COLUMNS))
         .write.mode("overwrite").parquet(f"{table}/changes/source={source}/batch={batch_id}"))
    return write


def merge_revisions(revision_stream: DataFrame, table: str, checkpoint: str,
                    trigger=None) -> StreamingQuery:
    """Upsert each micro-batch of revisions into the keyed table at ``table``."""
    spark = revision_stream.sparkSession
    no_rows = spark.createDataFrame([], revision_stream.select(*METRIC_COLUMNS).schema)
    # An empty change set and snapshot make a new table readable; an existing table stays as it is.
    no_rows.write.mode("ignore").parquet(f"{table}/snapshots/version=0")
    spark.createDataFrame([], COVERED).write.mode("ignore").parquet(f"{table}/covered/version=0")
    no_rows.write.mode("ignore").parquet(f"{table}/changes/source=none/batch=0")
    return (revision_stream.writeStream
            .foreachBatch(_change_writer(table, checkpoint))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger))
            .queryName("merge_revisions")
            .start())


def _newest_snapshot(spark: SparkSession, table: str) -> tuple[int, DataFrame, Column]:
    """Version and rows of the newest snapshot, and the condition for change sets it covers.

    The notes hold one row per checkpoint that ever fed the table.
    """
    notes = spark.read.schema(f"{COVERED}, version long").parquet(f"{table}/covered")
    version = notes.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    covered = F.lit(False)
    for source, last_batch, _ in notes.where(F.col("version") == version).collect():
        covered |= (F.col("source") == source) & (F.col("batch") <= last_batch)
    return version, spark.read.parquet(f"{table}/snapshots/version={version}"), covered


def _changes(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return spark.read.schema(f"{columns}, source string, batch long").parquet(f"{table}/changes")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table: the newest revision of each (window_start, window_end, symbol)."""
    _, snapshot, covered = _newest_snapshot(spark, table)
    newer = _changes(spark, table, snapshot).where(~covered)
    return latest_revisions(snapshot.select(*METRIC_COLUMNS).unionByName(newer.select(*METRIC_COLUMNS)))


def compact(spark: SparkSession, table: str) -> DataFrame:
    """Write the merged table as its next snapshot and return it.

    The notes are written last, so an unfinished snapshot is never read.
    Change sets that arrive meanwhile are left to later reads.
    """
    version, snapshot, covered = _newest_snapshot(spark, table)
    changes = _changes(spark, table, snapshot)
    last = changes.groupBy("source").agg(F.max("batch").alias("last_batch")).collect()
    included = F.lit(False)
    for source, last_batch in last:
        included |= (F.col("source") == source) & (F.col("batch") <= last_batch)
    newer = changes.where(included & ~covered).select(*METRIC_COLUMNS)
    path = f"{table}/snapshots/version={version + 1}"
    latest_revisions(snapshot.select(*METRIC_COLUMNS).unionByName(newer)).write.mode("overwrite").parquet(path)
    spark.createDataFrame(last, COVERED).coalesce(1).write.parquet(f"{table}/covered/version={version + 1}")
    return spark.read.parquet(path)
