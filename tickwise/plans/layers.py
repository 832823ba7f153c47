"""Refreshing the modelled layers: staging views, then marts rebuilt in full.

The staged metrics are defined once over one listing of the raw files and
both marts are built from that same relation, so the two marts describe
the same rows.  Marts are Parquet folders replaced on every refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import checks
from tickwise.operators.marts import anomalies, anomaly_scores, hourly_performance
from tickwise.operators.staging import clean_trades, stage_metrics

STAGED_TRADES_VIEW = "stg_trades"
STAGED_METRICS_VIEW = "stg_trade_metrics"
PERFORMANCE_MART = "mart_symbol_performance"
ANOMALY_MART = "mart_anomalies"
RELATIONS = [STAGED_TRADES_VIEW, STAGED_METRICS_VIEW, PERFORMANCE_MART, ANOMALY_MART]


def publish_staging(raw_trades: DataFrame, metric_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish the two staging relations as views and return them."""
    staged_trades = clean_trades(raw_trades)
    staged_metrics = stage_metrics(metric_log)
    staged_trades.createOrReplaceTempView(STAGED_TRADES_VIEW)
    staged_metrics.createOrReplaceTempView(STAGED_METRICS_VIEW)
    return staged_trades, staged_metrics


def rebuild_marts(staged_metrics: DataFrame, warehouse: str) -> dict[str, str]:
    """Rebuild both marts in full from the same staged rows; returns their paths."""
    spark = staged_metrics.sparkSession
    paths = {PERFORMANCE_MART: f"{warehouse}/{PERFORMANCE_MART}",
             ANOMALY_MART: f"{warehouse}/{ANOMALY_MART}"}
    hourly_performance(staged_metrics).write.mode("overwrite").parquet(paths[PERFORMANCE_MART])
    anomalies(anomaly_scores(staged_metrics)).write.mode("overwrite").parquet(paths[ANOMALY_MART])
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return paths


def relation_counts(spark: SparkSession) -> DataFrame:
    """``(relation, row_count)`` from a full read of each published relation."""
    counts = [spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("relation"), "row_count") for name in RELATIONS]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


def model_refresh(raw_trades: DataFrame, metric_log: DataFrame, warehouse: str) -> DataFrame:
    """Publish staging views, rebuild both marts under ``warehouse``, report row counts."""
    _, staged_metrics = publish_staging(raw_trades, metric_log)
    rebuild_marts(staged_metrics, warehouse)
    return relation_counts(raw_trades.sparkSession)


def gate_report(raw_trades: DataFrame, metric_log: DataFrame, as_of) -> DataFrame:
    """The monitor's three checks: row count, freshness and metric nulls."""
    return (checks.check_row_count(raw_trades)
            .unionByName(checks.check_freshness(raw_trades, as_of))
            .unionByName(checks.check_metric_nulls(metric_log)))


def gated_refresh(raw_trades: DataFrame, metric_log: DataFrame, warehouse: str, as_of,
                  raise_on_failure: bool = True) -> DataFrame:
    """Run the three checks; refresh the layers only if all pass.

    Returns the report with a ``refreshed`` flag.  With ``raise_on_failure``
    a failed check raises ``CheckFailed`` naming it, after the report has
    been computed (the report travels on the error as ``report``).
    """
    spark = raw_trades.sparkSession
    rows = gate_report(raw_trades, metric_log, as_of).collect()
    passed = all(r["passed"] for r in rows)
    if passed:
        model_refresh(raw_trades, metric_log, warehouse)
    report = spark.createDataFrame(
        [(r["check_name"], r["observed"], r["passed"], passed) for r in rows],
        "check_name string, observed bigint, passed boolean, refreshed boolean")
    if raise_on_failure and not passed:
        error = checks.CheckFailed(sorted(r["check_name"] for r in rows if not r["passed"]))
        error.report = report
        raise error
    return report


def latest_load_time(raw_trades: DataFrame):
    """The newest ``loaded_at`` as a scalar column, a default "now" for replayed data."""
    return raw_trades.select(F.max("loaded_at")).scalar()


def default_as_of(raw_trades: DataFrame) -> dt.datetime | None:
    """The newest load time as a value (one aggregated row to the Spark driver)."""
    return raw_trades.agg(F.max("loaded_at")).first()[0]
