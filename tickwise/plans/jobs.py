"""Batch jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables ``trade_feed``, ``quote_feed``,
``landed_trades``, ``trade_metric_log`` and ``instruments``.  Each job reads
the whole of the tables it names and composes the operators lazily, so
Catalyst sees one plan per job: filters and column pruning reach the scans,
and aggregations combine partially before their shuffles.  Jobs that write
(refresh, backfill, export, database round trip) put their output in a new
folder below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.schemas import HOURLY_COLUMNS
from tickwise.operators import (checks, correlations, distribution, history, market, marts, reports, revisions, spikes, staging, venues,
                                windows)
from tickwise.operators.lateness import late_trade_report as _late_trade_report
from tickwise.plans import lasting, layers
from tickwise.session import reliable_checkpoint, run_folder, stored
from tickwise.sources import messages, sinks, tables


# Decoding ------------------------------------------------------------------


def parse_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade message decoded into typed trades with their trade value."""
    return messages.parse_trades(tables.trade_feed(spark, data_dir))


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote message decoded into typed quotes."""
    return messages.parse_quotes(tables.quote_feed(spark, data_dir))


def publish_trade_messages(spark: SparkSession, data_dir: str,
                           output: str | None = None) -> DataFrame:
    """Raw trades encoded as topic messages keyed by symbol, written to a message folder.

    The messages go to ``output`` (a new folder below the shared folder by
    default) in the topic's key/value shape, and are returned as written.
    """
    output = output or f"{run_folder(spark, 'publish')}/md.trades.v1"
    encoded = messages.encode_trade_messages(tables.landed_trades(spark, data_dir))
    return sinks.write_messages(encoded, output)


def publish_quote_messages(spark: SparkSession, data_dir: str,
                           output: str | None = None) -> DataFrame:
    """Decoded quotes encoded as topic messages keyed by symbol, written to a message folder."""
    output = output or f"{run_folder(spark, 'publish')}/md.quotes.v1"
    return sinks.write_messages(messages.encode_quote_messages(parse_quotes(spark, data_dir)), output)


# Prices ------------------------------------------------------------------------

def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low, close, VWAP and volume per symbol; messages sent again count once."""
    return market.daily_bars(messages.parse_trades(market.without_copies(tables.trade_feed(spark, data_dir))))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price quantiles and price levels per symbol, from stored hourly summaries."""
    trades = messages.parse_trades(market.without_copies(tables.trade_feed(spark, data_dir)))
    return distribution.daily_distribution(stored(distribution.hourly_summaries(trades), "hourly_price_summaries"))


def execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How trades of each symbol compare with the quotes in force when they happened."""
    return market.execution_quality(
        messages.parse_trades(market.without_copies(tables.trade_feed(spark, data_dir))),
        messages.parse_quotes(market.without_copies(tables.quote_feed(spark, data_dir))))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades priced far from their symbol's own last 30 minutes; messages sent again count once."""
    return spikes.price_spikes(messages.parse_trades(market.without_copies(tables.trade_feed(spark, data_dir))))


def trade_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Valid trades with repaired symbols, stored by trading day; all other messages go to a quarantine table beside them."""
    output = output or run_folder(spark, "history")
    return history.store_history(tables.trade_feed(spark, data_dir), tables.instruments(spark, data_dir), output)[0]


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the hourly price changes of each pair of instruments move together."""
    return correlations.symbol_correlations(trade_history(spark, data_dir))


def venue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, volume and traded value by venue, symbol and hour with every subtotal."""
    return venues.venue_totals(tables.landed_trades(spark, data_dir))


# Window metrics --------------------------------------------------------------

def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding one-minute / 30-second window metrics of the decoded trade feed."""
    return windows.window_metrics(parse_trades(spark, data_dir))


def tumbling_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping one-minute window metrics of the decoded trade feed."""
    return windows.tumbling_window_metrics(parse_trades(spark, data_dir))


def clean_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding window metrics of the valid raw trades only."""
    return windows.window_metrics(staging.clean_trades(tables.landed_trades(spark, data_dir)))


def backfill_window_metrics(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """Rebuild the stored window metrics from the whole raw trade history.

    The result replaces the metrics table at ``output`` (a new folder below
    the shared folder by default) and is read back from it.
    """
    output = output or f"{run_folder(spark, 'backfill')}/trade_metrics"
    raw = windows.with_trade_value(tables.landed_trades(spark, data_dir))
    windows.window_metrics(raw).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


# Staging, revisions and marts ---------------------------------------------------

def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view of raw trades: valid rows plus trade value."""
    return staging.clean_trades(tables.landed_trades(spark, data_dir))


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view of the metric log: rows with a symbol, plus range and volatility."""
    return staging.stage_metrics(tables.trade_metric_log(spark, data_dir))


def latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest revision of each (window, symbol) in the metric log."""
    return revisions.latest_revisions(tables.trade_metric_log(spark, data_dir))


def hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly performance mart over every staged metric row."""
    return marts.hourly_performance(stage_metrics(spark, data_dir))


def hourly_performance_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly performance counting each window once, through its newest revision."""
    return marts.hourly_performance(staging.stage_metrics(latest_revisions(spark, data_dir)))


def hourly_performance_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly performance from tumbling windows of the feed: true volume and trade totals."""
    return marts.hourly_performance(staging.stage_metrics(tumbling_window_metrics(spark, data_dir)))


def hourly_performance_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly performance from the window metrics of valid raw trades only.

    Built from ``clean_window_metrics``, so no window lacks a symbol or a
    VWAP: the rollup a refresh publishes when the metric checks must pass.
    """
    return marts.hourly_performance(staging.stage_metrics(clean_window_metrics(spark, data_dir)))


def symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol VWAP mean and sample deviation over the staged history."""
    return marts.symbol_stats(stage_metrics(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged window scored against its symbol's history."""
    return marts.anomaly_scores(stage_metrics(spark, data_dir))


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly mart: flagged staged windows."""
    return marts.anomalies(anomaly_scores(spark, data_dir))


def feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feed, window it, stage, score and keep the flagged windows.

    Scoring reads the staged windows twice (symbol statistics, then every
    window), so they are checkpointed once: the feed is decoded and windowed
    a single time, and the windows are far smaller than the feed.
    """
    staged = reliable_checkpoint(staging.stage_metrics(window_metrics(spark, data_dir)))
    return marts.anomalies(marts.anomaly_scores(staged))


def clean_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly flags over the window metrics of valid raw trades only.

    Invalid trades (NULL, zero or negative prices and sizes, missing
    symbols) and repeated revisions cannot distort a symbol's baseline here.
    The staged windows are checkpointed once and read by both scoring passes.
    """
    staged = reliable_checkpoint(staging.stage_metrics(clean_window_metrics(spark, data_dir)))
    return marts.anomalies(marts.anomaly_scores(staged))


# Reads ---------------------------------------------------------------------------

def symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw trade symbols, NULL included, in order."""
    return reports.symbols(tables.landed_trades(spark, data_dir))


def latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest raw trade of each symbol."""
    return reports.latest_trades(tables.landed_trades(spark, data_dir))


def recent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest hourly performance rows."""
    return reports.recent_performance(hourly_performance(spark, data_dir))


def feed_recent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship run: feed to windows to staging to hourly mart, 50 newest rows."""
    staged = staging.stage_metrics(window_metrics(spark, data_dir))
    return reports.recent_performance(marts.hourly_performance(staged))


def busiest_symbol(hourly: DataFrame) -> str | None:
    """The upper-case mart symbol with the most trades (ties by symbol): one value to the Spark driver.

    Only upper-case symbols can be found by a case-insensitive read.
    """
    row = (hourly.where(F.col("symbol") == F.upper("symbol"))
           .groupBy("symbol").agg(F.sum("total_trades").alias("n"))
           .orderBy(F.desc("n"), F.asc("symbol")).select("symbol").first())
    return row[0] if row else None


def symbol_performance(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """The 24 newest hourly rows of one symbol, named in any case.

    Without a symbol, the busiest one is asked for in lower case.
    """
    hourly = hourly_performance(spark, data_dir)
    if symbol is None:
        symbol = (busiest_symbol(hourly) or "").lower()
    return reports.symbol_performance(hourly, symbol)


def per_symbol_recent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's 24 newest hourly rows, ranked."""
    return reports.per_symbol_recent_performance(hourly_performance(spark, data_dir))


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest anomalies."""
    return reports.recent_anomalies(anomalies(spark, data_dir))


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol dashboard figures from the hourly mart."""
    return reports.symbol_summary(hourly_performance(spark, data_dir))


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trades that arrived behind the watermark of earlier load batches."""
    return _late_trade_report(tables.landed_trades(spark, data_dir))


# Checks --------------------------------------------------------------------------

def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liveness: the number of raw trades; always passes."""
    return checks.check_row_count(tables.landed_trades(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Freshness as of ``as_of``; by default as of the newest load time in the table."""
    raw = tables.landed_trades(spark, data_dir)
    return checks.check_freshness(raw, as_of if as_of is not None else layers.latest_load_time(raw))


def check_metric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metric rows lacking a VWAP, a symbol or a window start; fails above zero."""
    return checks.check_metric_nulls(tables.trade_metric_log(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five not-null tests of the staging layer."""
    return checks.check_not_null(clean_trades(spark, data_dir), stage_metrics(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trade symbols that are not listed instruments, with row counts."""
    return checks.check_accepted_values(clean_trades(spark, data_dir),
                                        tables.instruments(spark, data_dir))


def check_trade_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick contract over decoded trades: fields present, price and size positive."""
    return checks.check_trade_contract(parse_trades(spark, data_dir))


def check_quote_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote contract over decoded quotes: fields present, ask above bid."""
    return checks.check_quote_contract(parse_quotes(spark, data_dir))


def check_symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked instruments never seen in the decoded trade feed."""
    return checks.check_symbol_coverage(parse_trades(spark, data_dir),
                                        tables.instruments(spark, data_dir))


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six declared data tests of the staging layer, with failure counts."""
    return checks.staging_tests(clean_trades(spark, data_dir), stage_metrics(spark, data_dir),
                                tables.instruments(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every data-quality check over raw, staged and feed data in one report.

    Each table is read once: raw trades (row count, freshness, staged-trade
    not-null and accepted-values tests), the metric log (metric nulls,
    staged-metric not-null tests), the quote feed (quote contract) and the
    trade feed, decoded once for the tick contract and symbol coverage.
    """
    raw = tables.landed_trades(spark, data_dir)
    listed = tables.instruments(spark, data_dir)
    as_of = as_of if as_of is not None else layers.latest_load_time(raw)
    return (checks.raw_trade_checks(raw, listed, as_of)
            .unionByName(checks.metric_log_checks(tables.trade_metric_log(spark, data_dir)))
            .unionByName(checks.feed_checks(parse_trades(spark, data_dir), listed))
            .unionByName(checks.check_quote_contract(parse_quotes(spark, data_dir))))


# Layers and exports ----------------------------------------------------------------

def model_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish staging views and rebuild both marts; report each relation's row count."""
    warehouse = warehouse or run_folder(spark, "warehouse")
    return layers.model_refresh(tables.landed_trades(spark, data_dir),
                                tables.trade_metric_log(spark, data_dir), warehouse)


def lasting_models(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish staging views and marts under lasting names; count each relation's rows from another session."""
    warehouse = warehouse or run_folder(spark, "catalog")
    lasting.publish_models(spark, tables.table_path(data_dir, tables.LANDED_TRADES),
                           tables.table_path(data_dir, tables.TRADE_METRIC_LOG), warehouse)
    return lasting.relation_counts(spark.newSession(), warehouse)


def gated_refresh(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None,
                  raise_on_failure: bool = False) -> DataFrame:
    """Monitor run: three checks, then a refresh only if all pass.

    Returns the report; with ``raise_on_failure`` a failed check raises
    after the report is computed.
    """
    raw = tables.landed_trades(spark, data_dir)
    as_of = as_of if as_of is not None else layers.default_as_of(raw)
    warehouse = warehouse or run_folder(spark, "warehouse")
    return layers.gated_refresh(raw, tables.trade_metric_log(spark, data_dir), warehouse, as_of,
                                raise_on_failure=raise_on_failure)


def export_json(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The hourly mart as JSON lines, written to a folder and read back."""
    output = output or f"{run_folder(spark, 'export')}/hourly_performance_json"
    return sinks.export_json(hourly_performance(spark, data_dir), output)


def derby_memory_url(name: str) -> str:
    """URL of an embedded in-memory database inside this JVM (single-machine sessions)."""
    return f"jdbc:derby:memory:{name};create=true"


def warehouse_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None,
                        table: str = "MART_SYMBOL_PERFORMANCE") -> DataFrame:
    """Store the hourly mart in a database over JDBC and read it back through SQL.

    Without ``url`` an embedded in-memory database in this JVM is used, which
    only suits single-machine sessions; clusters pass the URL of a shared
    database.  The embedded one has no NaN, so it keeps measures as text.
    """
    mart = hourly_performance(spark, data_dir)
    kept = mart
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the URL of a database that every executor can reach")
        url = derby_memory_url(f"tickwise_{uuid.uuid4().hex[:12]}")
        kept = mart.select(*(F.col(f.name).cast("string") if f.dataType.typeName() == "double" else f.name
                             for f in mart.schema.fields))
    sinks.write_jdbc_table(kept, url, table)
    quoted = ", ".join(f'"{c}"' for c in HOURLY_COLUMNS)
    bounds = sinks.read_jdbc_query(
        spark, url, f'SELECT MIN("hour") AS first_hour, MAX("hour") AS last_hour FROM {table}').first()
    partitions = max(1, spark.sparkContext.defaultParallelism)
    if bounds[0] is None or bounds[0] == bounds[1]:
        partitions = 1
    back = sinks.read_jdbc_query(spark, url, f"SELECT {quoted} FROM {table}",
                                 partition_column='"hour"' if partitions > 1 else None,
                                 lower_bound=bounds[0], upper_bound=bounds[1],
                                 num_partitions=partitions)
    return back.select(*[F.col(c).cast(t) for c, t in
                         zip(HOURLY_COLUMNS, [f.dataType for f in mart.schema.fields])])
