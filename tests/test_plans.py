"""Physical plans: pushdown, pruning, group limits and no Python in batch jobs."""

from __future__ import annotations

import pytest

from tidepool.operators.keyed import apply_change_log
from tidepool.plans import behavior, calls, visits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_query_prunes_months(spark, small):
    plan = _plan(calls.calls_between_job(spark, small))
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_subscriber_query_prunes_month_and_salt(spark, small):
    plan = _plan(calls.subscriber_calls_job(spark, small))
    filt = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "month" in filt and "salt" in filt


def test_top_k_uses_group_limit(spark, small):
    df = behavior.hot_items(behavior._events(spark, small))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
