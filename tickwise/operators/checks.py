"""Data-quality checks over raw, staged and feed data.

Each check is one aggregation and returns rows of ``(check_name, observed,
passed)``; several counts over one table share one scan and one
aggregation, then are unpivoted into rows.  Membership tests aggregate the
large side to distinct symbols first and only then compare with the
instrument list, so the join sees one row per symbol.  Raising on failure is
a separate step (``failed_checks`` / ``raise_if_failed``), so a failing
check still produces its report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRESHNESS_MAX_AGE = dt.timedelta(minutes=10)


class CheckFailed(RuntimeError):
    """Raised after a report when one or more checks failed."""

    def __init__(self, names: list[str]):
        super().__init__("failed checks: " + ", ".join(names))
        self.names = names


def _count_if(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def _report(counts: DataFrame, names: list[str], passes_when_zero: bool = True) -> DataFrame:
    """Unpivot a one-row frame of counts (one column per check) into report rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    rows = counts.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, observed)")
    observed = F.col("observed").cast("bigint")
    passed = (observed == 0) if passes_when_zero else F.lit(True)
    return rows.select("check_name", observed.alias("observed"), passed.alias("passed"))


def check_row_count(raw_trades: DataFrame) -> DataFrame:
    """Liveness: the number of raw trades; always passes."""
    counts = raw_trades.agg(F.count(F.lit(1)).alias("row_count"))
    return _report(counts, ["row_count"], passes_when_zero=False)


def freshness_cutoff(as_of, max_age: dt.timedelta = FRESHNESS_MAX_AGE) -> Column:
    seconds = int(max_age.total_seconds())
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return as_of_col - F.make_dt_interval(secs=F.lit(seconds))


def check_freshness(raw_trades: DataFrame, as_of,
                    max_age: dt.timedelta = FRESHNESS_MAX_AGE) -> DataFrame:
    """Rows loaded at or after ``as_of - max_age``; fails when there are none."""
    recent = F.col("loaded_at") >= freshness_cutoff(as_of, max_age)
    counts = raw_trades.agg(_count_if(recent).alias("freshness"))
    return (_report(counts, ["freshness"])
            .withColumn("passed", F.col("observed") > 0))


def check_metric_nulls(metric_log: DataFrame) -> DataFrame:
    """Raw metric rows lacking a VWAP, a symbol or a window start; fails above zero."""
    lacking = (F.col("vwap").isNull() | F.col("symbol").isNull()
               | F.col("window_start").isNull())
    counts = metric_log.agg(_count_if(lacking).alias("metric_nulls"))
    return _report(counts, ["metric_nulls"])


NOT_NULL_TRADE_TESTS = ["symbol", "price", "size"]
NOT_NULL_METRIC_TESTS = ["symbol", "vwap"]


def check_not_null(staged_trades: DataFrame, staged_metrics: DataFrame) -> DataFrame:
    """The five not-null tests of the staging layer, one row each."""
    trade_names = [f"stg_trades.{c}" for c in NOT_NULL_TRADE_TESTS]
    metric_names = [f"stg_trade_metrics.{c}" for c in NOT_NULL_METRIC_TESTS]
    trade_counts = staged_trades.agg(*[
        _count_if(F.col(c).isNull()).alias(n) for c, n in zip(NOT_NULL_TRADE_TESTS, trade_names)])
    metric_counts = staged_metrics.agg(*[
        _count_if(F.col(c).isNull()).alias(n) for c, n in zip(NOT_NULL_METRIC_TESTS, metric_names)])
    return _report(trade_counts, trade_names).unionByName(_report(metric_counts, metric_names))


def check_accepted_values(staged_trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Staged symbols that are not listed instruments, with their row counts.

    Comparison is exact.  NULL symbols are left to the not-null test.
    """
    per_symbol = (staged_trades.where(F.col("symbol").isNotNull())
                  .groupBy("symbol").agg(F.count(F.lit(1)).alias("row_count")))
    listed = instruments.select("symbol").distinct()
    return per_symbol.join(listed, on="symbol", how="left_anti").select("symbol", "row_count")


TRADE_CONTRACT_CHECKS = ["trade_fields_present", "trade_price_positive", "trade_size_positive"]


def _trade_contract_counts() -> list[Column]:
    fields = ["symbol", "price", "size", "exchange", "timestamp", "ingested_at"]
    any_missing = F.lit(False)
    for c in fields:
        any_missing = any_missing | F.col(c).isNull()
    return [
        _count_if(any_missing).alias("trade_fields_present"),
        _count_if(F.col("price").isNotNull() & ~(F.col("price") > 0)).alias("trade_price_positive"),
        _count_if(F.col("size").isNotNull() & ~(F.col("size") > 0)).alias("trade_size_positive"),
    ]


def check_trade_contract(trades: DataFrame) -> DataFrame:
    """Tick contract over decoded trades: fields present, price and size positive."""
    return _report(trades.agg(*_trade_contract_counts()), TRADE_CONTRACT_CHECKS)


def _membership_counts(profile: DataFrame, instruments: DataFrame, tracked_only: bool,
                       sums: list[str], unlisted: tuple[str, str] | None = None,
                       missing: str | None = None) -> DataFrame:
    """One-row totals over a per-symbol profile joined to the instrument list.

    ``sums`` are summed over every profile row (NULL symbols included, which
    never match).  ``unlisted = (name, column)`` sums ``column`` over profile
    symbols that are not instruments; ``missing`` counts instruments absent
    from the profile.  Both inputs hold one row per symbol, so the full
    outer join is between two small tables.
    """
    listed = instruments.where(F.col("tracked")) if tracked_only else instruments
    listed = listed.select(F.col("symbol").alias("_listed")).distinct()
    joined = profile.join(listed, profile["symbol"] == listed["_listed"], "full_outer")
    in_profile = F.col("_in_profile").isNotNull()
    totals = [F.coalesce(F.sum(F.col(f"`{c}`")), F.lit(0)).alias(c) for c in sums]
    if unlisted:
        name, column = unlisted
        totals.append(F.coalesce(F.sum(F.when(F.col("_listed").isNull() & F.col("symbol").isNotNull(),
                                              F.col(column))), F.lit(0)).alias(name))
    if missing:
        totals.append(_count_if(F.col("_listed").isNotNull() & ~in_profile).alias(missing))
    return joined.agg(*totals)


def feed_checks(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Tick contract and symbol coverage from one pass over the decoded feed.

    The feed is reduced to one row per decoded symbol with its violation
    counts (combined partially, so small whatever the feed's size); the
    contract sums them and coverage counts tracked symbols with no row.
    """
    profile = (trades.groupBy("symbol").agg(*_trade_contract_counts())
               .withColumn("_in_profile", F.lit(True)))
    counts = _membership_counts(profile, instruments, tracked_only=True,
                                sums=TRADE_CONTRACT_CHECKS, missing="symbol_coverage")
    return _report(counts, TRADE_CONTRACT_CHECKS + ["symbol_coverage"])


def check_quote_contract(quotes: DataFrame) -> DataFrame:
    """Quote contract over decoded quotes: fields present, ask strictly above bid."""
    fields = ["symbol", "bid_price", "ask_price", "bid_size", "ask_size",
              "timestamp", "ingested_at"]
    any_missing = F.lit(False)
    for c in fields:
        any_missing = any_missing | F.col(c).isNull()
    both = F.col("bid_price").isNotNull() & F.col("ask_price").isNotNull()
    counts = quotes.agg(
        _count_if(any_missing).alias("quote_fields_present"),
        _count_if(both & ~(F.col("ask_price") > F.col("bid_price"))).alias("quote_ask_above_bid"))
    return _report(counts, ["quote_fields_present", "quote_ask_above_bid"])


def check_symbol_coverage(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Tracked instruments never seen, by exact symbol text, in the decoded trades."""
    seen = trades.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    tracked = instruments.where(F.col("tracked")).select("symbol")
    return tracked.join(seen, on="symbol", how="left_anti")


def raw_trade_checks(raw_trades: DataFrame, instruments: DataFrame, as_of,
                     max_age: dt.timedelta = FRESHNESS_MAX_AGE) -> DataFrame:
    """Checks of raw trades in one pass: row count, freshness, staged-trade tests.

    Returns ``row_count``, ``freshness``, the three ``stg_trades`` not-null
    tests and ``accepted_values`` (valid rows whose symbol is not an
    instrument).  The table is reduced to one row per symbol first.
    """
    valid = (F.col("price") > 0) & (F.col("size") > 0) & F.col("symbol").isNotNull()
    null_names = [f"stg_trades.{c}" for c in NOT_NULL_TRADE_TESTS]
    profile = (raw_trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_if(F.col("loaded_at") >= freshness_cutoff(as_of, max_age)).alias("freshness"),
        *[_count_if(valid & F.col(c).isNull()).alias(n)
          for c, n in zip(NOT_NULL_TRADE_TESTS, null_names)],
        _count_if(valid).alias("_valid"))
        .withColumn("_in_profile", F.lit(True)))
    counts = _membership_counts(profile, instruments, tracked_only=False,
                                sums=["row_count", "freshness"] + null_names,
                                unlisted=("accepted_values", "_valid"))
    report = _report(counts, ["row_count", "freshness"] + null_names + ["accepted_values"])
    passed = (F.when(F.col("check_name") == "row_count", F.lit(True))
              .when(F.col("check_name") == "freshness", F.col("observed") > 0)
              .otherwise(F.col("passed")))
    return report.withColumn("passed", passed)


def metric_log_checks(metric_log: DataFrame) -> DataFrame:
    """Raw metric nulls and the staged-metric not-null tests in one pass over the log."""
    lacking = (F.col("vwap").isNull() | F.col("symbol").isNull()
               | F.col("window_start").isNull())
    staged = F.col("symbol").isNotNull()
    names = [f"stg_trade_metrics.{c}" for c in NOT_NULL_METRIC_TESTS]
    counts = metric_log.agg(
        _count_if(lacking).alias("metric_nulls"),
        *[_count_if(staged & F.col(c).isNull()).alias(n)
          for c, n in zip(NOT_NULL_METRIC_TESTS, names)])
    return _report(counts, ["metric_nulls"] + names)


def staging_tests(staged_trades: DataFrame, staged_metrics: DataFrame,
                  instruments: DataFrame) -> DataFrame:
    """The six declared staging tests, all reported even when some fail."""
    not_null = check_not_null(staged_trades, staged_metrics)
    accepted = (check_accepted_values(staged_trades, instruments)
                .agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("observed"))
                .select(F.lit("stg_trades.symbol.accepted_values").alias("check_name"),
                        "observed", (F.col("observed") == 0).alias("passed")))
    return (not_null.unionByName(accepted)
            .select(F.col("check_name").alias("test_name"),
                    F.col("observed").alias("failures"), "passed"))


def failed_checks(report: DataFrame) -> list[str]:
    """Names of failed checks in a report (a small, bounded collect)."""
    return [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]


def raise_if_failed(report: DataFrame) -> None:
    names = failed_checks(report)
    if names:
        raise CheckFailed(sorted(names))
