"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import inspect

import pytest

from tickwise.plans import jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
WRITERS = {"backfill_window_metrics", "model_refresh", "gated_refresh", "export_json",
           "warehouse_roundtrip", "publish_trade_messages", "publish_quote_messages"}


def _batch_jobs():
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def _executed_plan(spark, name, data_dir):
    frame = getattr(jobs, name)(spark, data_dir)
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", [n for n in _batch_jobs() if n not in WRITERS])
def test_no_python_or_pairwise_operators(spark, data_root, name):
    plan = _executed_plan(spark, name, str(data_root / "sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("name", ["recent_performance", "recent_anomalies",
                                  "feed_recent_performance", "symbol_performance"])
def test_top_k_without_global_sort(spark, data_root, name):
    plan = _executed_plan(spark, name, str(data_root / "sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_per_symbol_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = _executed_plan(spark, "per_symbol_recent_performance", str(data_root / "sf0.001"))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(spark, data_root):
    plan = _executed_plan(spark, "clean_trades", str(data_root / "sf0.001"))
    assert "GreaterThan(size,0)" in plan
    plan = _executed_plan(spark, "symbol_performance", str(data_root / "sf0.001"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol," in plan


def test_unused_columns_are_not_read(spark, data_root):
    plan = _executed_plan(spark, "symbol_stats", str(data_root / "sf0.001"))
    assert "ReadSchema: struct<symbol:string,vwap:double>" in plan


def test_messages_are_decoded_once(spark, data_root):
    plan = _executed_plan(spark, "window_metrics", str(data_root / "sf0.001"))
    assert plan.count("from_json(") == 1


def test_symbol_baseline_is_broadcast_after_measuring(spark, data_root):
    plan = _executed_plan(spark, "anomaly_scores", str(data_root / "sf0.01"))
    assert "BroadcastHashJoin" in plan and "isFinalPlan=true" in plan
