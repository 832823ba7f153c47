"""The modelled layers under names that outlast a session and its application.

A catalog is a shared folder.  Below it every relation has one folder per
version: the rows of a mart, or the statement of a view.  A version counts once
Spark has marked it complete, and the newest complete one is in force, so a run
that dies midway changes nothing and readers never see half a mart.
``attach`` gives any session the relations under their names.  Views read the
raw tables anew each time; older versions stay until someone removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.marts import anomalies, anomaly_scores, hourly_performance
from tickwise.plans.layers import ANOMALY_MART, PERFORMANCE_MART, STAGED_METRICS_VIEW, STAGED_TRADES_VIEW

VIEW, TABLE = "view", "table"

STAGED_TRADES = """
SELECT symbol, price, size, exchange, timestamp, ingested_at, loaded_at, price * size AS trade_value
FROM parquet.`{path}`
WHERE (isnan(price) OR price > 0) AND size > 0 AND symbol IS NOT NULL
"""

STAGED_METRICS = """
WITH spread AS (
    SELECT *, max_price - min_price AS price_range, try_divide(max_price - min_price, avg_price) * 100 AS volatility
    FROM parquet.`{path}`
    WHERE symbol IS NOT NULL
)
SELECT window_start, window_end, symbol, vwap, avg_price, min_price, max_price, total_volume, trade_count, processed_at, price_range,
       CASE WHEN avg_price > 0 THEN coalesce(CAST(round(try_cast(volatility AS decimal(28, 9)), 4) AS double), round(volatility, 4)) END
           AS price_volatility_pct
FROM spread
"""


def _new_version(catalog: str, kind: str, name: str) -> str:
    return f"{catalog}/{kind}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_view(spark: SparkSession, catalog: str, name: str, statement: str) -> None:
    """Put the view ``name`` in force; ``statement`` is a query that any session can run."""
    flat = " ".join(statement.split())
    spark.createDataFrame([(flat,)], "statement string").coalesce(1).write.text(_new_version(catalog, VIEW, name))


def publish_table(rows: DataFrame, catalog: str, name: str) -> None:
    """Put a table with ``rows`` in force once all of them are written."""
    rows.write.parquet(_new_version(catalog, TABLE, name))


def relations(spark: SparkSession, catalog: str) -> dict[str, tuple[str, str]]:
    """Kind and folder of the version in force of every relation, by name."""
    jvm = spark._jvm.org.apache.hadoop.fs
    files = jvm.Path(catalog).getFileSystem(spark._jsc.hadoopConfiguration())

    def children(folder: str) -> list[str]:
        path = jvm.Path(folder)
        return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []

    found = {}
    for kind in (VIEW, TABLE):
        for name in children(f"{catalog}/{kind}"):
            folders = [f"{catalog}/{kind}/{name}/{version}" for version in children(f"{catalog}/{kind}/{name}")]
            complete = [folder for folder in folders if files.exists(jvm.Path(f"{folder}/_SUCCESS"))]
            if complete:
                found[name] = (kind, complete[-1])
    return found


def attach(spark: SparkSession, catalog: str) -> dict[str, str]:
    """Make every relation of the catalog readable by its name in this session; returns their kinds."""
    found = relations(spark, catalog)
    for name, (kind, folder) in found.items():
        statement = spark.read.text(folder).first()[0] if kind == VIEW else f"SELECT * FROM parquet.`{folder}`"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {statement}")
    return {name: kind for name, (kind, _) in found.items()}


def publish_models(spark: SparkSession, raw_trades: str, metric_log: str, catalog: str) -> None:
    """Publish both staging views over the raw tables at the given paths, then rebuild both marts from one of them."""
    publish_view(spark, catalog, STAGED_TRADES_VIEW, STAGED_TRADES.format(path=raw_trades))
    publish_view(spark, catalog, STAGED_METRICS_VIEW, STAGED_METRICS.format(path=metric_log))
    staged = spark.sql(STAGED_METRICS.format(path=metric_log))
    publish_table(hourly_performance(staged), catalog, PERFORMANCE_MART)
    publish_table(anomalies(anomaly_scores(staged)), catalog, ANOMALY_MART)


def relation_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """``(relation, kind, row_count)`` from a full read of every relation by its name."""
    counts = [spark.table(f"`{name}`").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count")
              for name, kind in attach(spark, catalog).items()]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
