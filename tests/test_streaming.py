"""Stream jobs replayed from small hand-made topic files."""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from helpers import assert_same_multiset, spark_rows
from tickwise.functions.schemas import ENVELOPE_SCHEMA
from tickwise.operators import revisions
from tickwise.streaming import merge, queries

DRAIN = "available-now"


def _message(clock, price, size, symbol="S"):
    body = {"symbol": symbol, "price": price, "size": size, "exchange": "X",
            "timestamp": f"2024-01-01T{clock}", "ingested_at": f"2024-01-01T{clock}"}
    return json.dumps(body).encode()


def _write_batches(spark, folder, batches):
    offset = 0
    for batch in batches:
        rows = []
        for clock, price, size in batch:
            rows.append((b"S", _message(clock, price, size), "trades", 0, offset,
                         dt.datetime(2024, 1, 1, 12, 0, 0), 0))
            offset += 1
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


REPLAY = [[("10:00:05", 100, 10), ("10:00:20", 102, 30)], [("10:00:40", 104, 10)],
          [("10:03:00", 110, 5)], [("10:03:10", 112, 5)], [("10:00:10", 90, 100)]]


def _feed_folder(spark, data_root, scratch, slices):
    feed = spark.read.parquet(str(data_root / "sf0.001" / "trade_feed.parquet"))
    folder = f"{scratch}/topic"
    if slices == 1:
        feed.write.parquet(folder)
        return folder
    micros = F.unix_micros("timestamp")
    low, high = feed.agg(F.min(micros), F.max(micros)).first()
    part = F.floor((micros - F.lit(low)) * F.lit(slices) / F.lit(high - low + 1))
    for i in range(slices):
        feed.where(part == i).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return folder


def test_merge_keeps_newest_revision_and_ignores_replays(spark, data_root, scratch):
    log = spark.read.parquet(str(data_root / "odd" / "trade_metric_log.parquet"))
    folder = f"{scratch}/log"
    log.write.parquet(folder)
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "1").parquet(folder)
    table = f"{scratch}/merged"
    queries.run_queries([merge.merge_revisions(stream, table, f"{scratch}/ckpt", DRAIN)],
                        drain=True)
    # Replaying the whole stream from a fresh checkpoint leaves the table unchanged.
    stream = spark.readStream.schema(log.schema).parquet(folder)
    queries.run_queries([merge.merge_revisions(stream, table, f"{scratch}/ckpt2", DRAIN)],
                        drain=True)
    merged = merge.read_merged(spark, table)
    assert_same_multiset(spark_rows(merged), spark_rows(revisions.latest_revisions(log)), "merge")


def test_compacted_table_reads_only_newer_change_sets(spark, data_root, scratch):
    log = spark.read.parquet(str(data_root / "sf0.001" / "trade_metric_log.parquet"))
    log.write.parquet(f"{scratch}/log")
    table = f"{scratch}/merged"

    def run(checkpoint):
        stream = spark.readStream.schema(log.schema).parquet(f"{scratch}/log")
        queries.run_queries([merge.merge_revisions(stream, table, f"{scratch}/{checkpoint}", DRAIN)], drain=True)

    run("first")
    merge.compact(spark, table)
    files = merge.read_merged(spark, table).inputFiles()
    assert_same_multiset(spark_rows(merge.read_merged(spark, table)), spark_rows(revisions.latest_revisions(log)), "compacted")
    assert any("/snapshots/version=1/" in f for f in files)
    newer = log.limit(1).withColumn("processed_at", F.lit("2099-01-01").cast("timestamp"))
    newer.write.mode("append").parquet(f"{scratch}/log")
    run("first")
    assert merge.read_merged(spark, table).where("processed_at > '2098-01-01'").count() == 1
    assert merge.compact(spark, table).where("processed_at > '2098-01-01'").count() == 1
