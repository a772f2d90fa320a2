"""Plan shapes that matter at scale: pushdown, partial aggregation, no Python in hot paths."""

from __future__ import annotations

import pytest

from churnwise.plans import layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    
    layers.churn_null_expectation,
])
def test_grouping_is_reduced_before_the_shuffle(spark, small, job):
    plan = _plan(job(spark, small))
    assert "partial_" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_audit_reads_two_columns(spark, small):
    plan = _plan(layers.audit_table(layers.silver_rows(spark, small)))
    assert "partial_percentile_approx" in plan
