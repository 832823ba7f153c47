"""An hourly performance mart that is kept current load by load.

Each load leaves its sums and counts per symbol and hour in a folder named for
it.  These merge in any order, so the mart rows of the hours that a load
touches follow from the stored sums alone: no metric row is read twice, and
all other hours keep their files.  A load that runs again replaces its own
sums and therefore counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.rounding import r4
from tickwise.functions.schemas import HOURLY_COLUMNS, HOURLY_SCHEMA
from tickwise.functions.timestamps import hour_start
from tickwise.operators.staging import stage_metrics

AVERAGED = {"avg_vwap": "vwap", "avg_price": "avg_price", "avg_volatility_pct": "price_volatility_pct"}


def hourly_sums(staged: DataFrame) -> DataFrame:
    """What the hourly measures need of some staged rows, per symbol and hour, in a form that adds up."""
    averages = [part for name, column in AVERAGED.items()
                for part in (F.sum(column).alias(f"{name}_sum"), F.count(column).alias(f"{name}_count"))]
    return staged.groupBy("symbol", hour_start(F.col("window_start")).alias("hour")).agg(
        *averages, F.min("min_price").alias("low"), F.max("max_price").alias("high"),
        F.sum("total_volume").alias("volume"), F.sum("trade_count").alias("trades"))


def merged_hours(sums: DataFrame) -> DataFrame:
    """Hourly performance from the sums of any number of loads."""

    def average(name: str) -> Column:
        return r4(F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))).alias(name)

    return sums.groupBy("symbol", "hour").agg(
        *map(average, AVERAGED), r4(F.min("low")).alias("session_low"), r4(F.max("high")).alias("session_high"),
        F.sum("volume").alias("total_volume"), F.sum("trades").alias("total_trades"),
        r4(F.max("high") - F.min("low")).alias("price_range")).select(*HOURLY_COLUMNS)


def add_load(metric_rows: DataFrame, root: str, load: str) -> None:
    """Add the raw metric rows of one load to the mart below ``root``; ``load`` names it for good."""
    spark = metric_rows.sparkSession
    own = f"{root}/sums/load={load}"
    sums = hourly_sums(stage_metrics(metric_rows))
    sums.write.mode("overwrite").parquet(own)
    touched = spark.read.schema(sums.schema).parquet(own).select("hour").distinct()
    stored = spark.read.schema(sums.schema).parquet(f"{root}/sums").join(touched, "hour", "left_semi")
    hours = merged_hours(stored).withColumn("hours_since_1970", F.floor(F.unix_seconds("hour") / 3600))
    (hours.repartition("hours_since_1970").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hours_since_1970").parquet(f"{root}/hours"))


def read_hours(spark: SparkSession, root: str) -> DataFrame:
    """The mart after the last load."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{root}/hours").select(*HOURLY_COLUMNS)
