"""Jobs over the raw tables agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from helpers import assert_same_multiset, assert_same_sequence, duck_rows, spark_rows
from tickwise.plans import jobs, duckdb_sql

# Jobs whose processed_at is the run time, which no statement can state.
RUN_TIME_STAMPED = {"clean_window_metrics", "backfill_window_metrics"}
ORDERED = {"symbols", "latest_trades", "recent_performance", "symbol_performance"}
# Sums that are not rounded: the order of adding shows in the last digits.
UNROUNDED = {"venue_totals"}
# Both engines break no ties here, so compare as multisets of rows.
SCALES = ["sf0.001", "sf0.01", "odd"]


def ten_digits(rows):
    return [tuple(float(f"{value:.10g}") if isinstance(value, float) else value for value in row) for row in rows]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", duckdb_sql.names())
def test_job_matches_duckdb_sql(spark, data_root, name, scale):
    data_dir = data_root / scale
    if not data_dir.exists():
        pytest.skip(f"no {scale} data")
    frame = getattr(jobs, name)(spark, str(data_dir))
    if name in RUN_TIME_STAMPED:
        frame = frame.drop("processed_at")
    columns, expected = duck_rows(duckdb_sql.statement(name), data_dir)
    assert frame.columns == columns
    actual = spark_rows(frame)
    if name in UNROUNDED:
        actual, expected = ten_digits(actual), ten_digits(expected)
    if name in ORDERED:
        assert_same_sequence(actual, expected, name)
    else:
        assert_same_multiset(actual, expected, name)
