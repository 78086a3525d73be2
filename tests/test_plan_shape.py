"""Physical plans: no Python evaluation, map-side limits for de-duplication,
and filters reaching the Parquet scan."""

from __future__ import annotations

import pytest

from tillroll.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_orders", "validate_contracts", "executive_overview", "customer_analysis",
                                  "int_order_lines", "hierarchy_drilldown", "standardize_text", "dedup_keep_first"])
def test_no_python_evaluation(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_dedup_limits_before_the_shuffle(spark, tiny_dir):
    plan = _plan(jobs.dedup_keep_first(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_staged_quarantine_filter_reaches_the_scan(spark, tiny_dir):
    df = jobs.quarantine_rows(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(_reject)]" in plan
