"""Physical plans: scans read only needed columns; data jobs stay inside the JVM."""

from __future__ import annotations

import re

import pytest

from tradewind.plans import agents, feed, forecasting, prices, trading


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")

DATA_JOBS = [prices.prepare_price_splits, prices.price_quality_report, prices.sequence_windows,
             prices.trailing_mean_forecast_eval, trading.backtest_signals, trading.profit_curve,
             trading.ledger_transitions, forecasting.trend_accuracy, agents.td_loss,
             agents.sample_transitions, feed.trade_feed_quality, feed.late_trade_report,
             feed.reconcile_trade_vs_csv_close]


@pytest.mark.parametrize("job", DATA_JOBS, ids=[j.__name__ for j in DATA_JOBS])
def test_data_jobs_have_no_python_evaluation(spark, root, job):
    assert not PYTHON_NODES.search(executed_plan(job(spark, root)))


def test_market_scan_reads_only_used_columns(spark, root):
    plan = executed_plan(trading.backtest_signals(spark, root))
    for schema in read_schemas(plan):
        for unused in ("open:", "high:", "low:", "adj_close:", "volume:"):
            assert unused not in schema


def test_transition_scan_skips_state_arrays_when_unused(spark, root):
    plan = executed_plan(agents.sample_transitions(spark, root))
    for schema in read_schemas(plan):
        assert "state:" not in schema and "q_values:" not in schema


def test_transitions_build_their_arrays_after_the_last_exchange(spark, root):
    above, _, below = executed_plan(trading.ledger_transitions(spark, root)).partition("collect_list(close")
    assert "Exchange" not in above and "Exchange" in below


def test_feed_scan_skips_broker_positions(spark, root):
    plan = executed_plan(feed.trade_feed_quality(spark, root))
    for schema in read_schemas(plan):
        assert "kafka_offset" not in schema


def test_split_read_prunes_partitions(spark, root):
    df = prices.read_price_split(spark, root, "validation")
    plan = executed_plan(df)
    assert "PartitionFilters: [isnotnull(split" in plan and "validation" in plan
