"""Relations that outlast their session, and the hourly mart kept load by load."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
from functools import reduce
from pathlib import Path

import pytest
from helpers import assert_same_multiset, spark_rows
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators import marts, staging
from tickwise.plans import hourly_store, jobs, lasting

READER = """
import sys
from tickwise.plans import lasting
from tickwise.session import build_session
spark = build_session("local[1]", conf={"spark.ui.enabled": "false"})
lasting.attach(spark, sys.argv[1])
print("rows", *(spark.table(name).count() for name in sys.argv[2:]))
"""


@pytest.fixture()
def folder(spark, data_root, scratch):
    for name in ("landed_trades", "trade_metric_log"):
        spark.read.parquet(str(data_root / "odd" / f"{name}.parquet")).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_another_application_reads_all_relations_by_name(spark, folder):
    catalog = f"{folder}/catalog"
    counts = {row["relation"]: (row["kind"], row["row_count"]) for row in jobs.lasting_models(spark, folder, catalog).collect()}
    trades, staged = jobs.clean_trades(spark, folder), jobs.stage_metrics(spark, folder)
    assert counts == {"stg_trades": ("view", trades.count()), "stg_trade_metrics": ("view", staged.count()),
                      "mart_symbol_performance": ("table", jobs.hourly_performance(spark, folder).count()),
                      "mart_anomalies": ("table", jobs.anomalies(spark, folder).count())}
    here = {**os.environ, "PYTHONPATH": os.pathsep.join([str(Path(lasting.__file__).parents[2]), os.environ.get("PYTHONPATH", "")])}
    read = subprocess.run([sys.executable, "-c", READER, catalog, *counts], capture_output=True, text=True, env=here, timeout=300, check=True)
    assert read.stdout.split()[-4:] == [str(rows) for _, rows in counts.values()]

    reader = spark.newSession()
    lasting.attach(reader, catalog)
    assert_same_multiset(spark_rows(reader.table("stg_trades")), spark_rows(trades))
    assert_same_multiset(spark_rows(reader.table("stg_trade_metrics")), spark_rows(staged))


def test_views_follow_the_raw_tables_and_marts_change_only_when_complete(spark, folder):
    catalog = f"{folder}/catalog"
    before = {row["relation"]: row["row_count"] for row in jobs.lasting_models(spark, folder, catalog).collect()}
    reader = spark.newSession()
    lasting.attach(reader, catalog)
    extra = jobs.clean_trades(spark, folder).drop("trade_value").limit(5).collect()
    raw = spark.read.parquet(f"{folder}/landed_trades.parquet")
    spark.createDataFrame(extra, raw.select(*extra[0].asDict()).schema).write.mode("append").parquet(f"{folder}/landed_trades.parquet")
    assert reader.table("stg_trades").count() == before["stg_trades"] + 5

    kind, complete = lasting.relations(spark, catalog)["mart_anomalies"]
    unfinished = f"{catalog}/{kind}/mart_anomalies/{'9' * 20}-dead"  # what a run leaves that dies while writing
    shutil.copytree(complete, unfinished, ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
    assert lasting.relations(spark, catalog)["mart_anomalies"] == (kind, complete)


def test_hourly_mart_equals_a_full_rebuild_after_each_load(spark, data_root, scratch):
    log = spark.read.parquet(str(data_root / "odd" / "trade_metric_log.parquet"))
    parts = [log.where(F.pmod(F.xxhash64("symbol", "processed_at"), F.lit(3)) == k) for k in range(3)]
    loaded = {}
    for number in (2, 0, 1, 0):  # one load comes twice
        hourly_store.add_load(parts[number], scratch, str(number))
        loaded[number] = parts[number]
        expected = marts.hourly_performance(staging.stage_metrics(reduce(DataFrame.unionByName, loaded.values())))
        assert_same_multiset(spark_rows(hourly_store.read_hours(spark, scratch)), spark_rows(expected), f"after load {number}")


def test_a_load_leaves_the_files_of_other_hours_alone(spark, data_root, scratch):
    log = spark.read.parquet(str(data_root / "sf0.001" / "trade_metric_log.parquet"))
    hourly_store.add_load(log, scratch, "all")
    before = {path: path.stat().st_mtime_ns for path in Path(scratch).glob("hours/*/*.parquet")}
    hourly_store.add_load(log.orderBy("window_start").limit(1), scratch, "one")
    after = {path: path.stat().st_mtime_ns for path in Path(scratch).glob("hours/*/*.parquet")}
    assert len(set(before) - set(after)) == 1 and all(before.get(path, 0) in (0, when) for path, when in after.items())
