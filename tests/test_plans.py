"""Plan checks: no Python UDFs or cartesian products, and pushed-down scans."""

from __future__ import annotations

import pytest

from quoteflow.plans import jobs

CHECKED = [
    jobs.conversion_sla,
    jobs.fact_quote,
    jobs.fact_sale,
    jobs.fact_installment,
    jobs.fact_funnel_position,
    jobs.dim_customer,
    jobs.kpi_slice,
    jobs.gate_business_integrity,
    jobs.dq_duplicate_names,
    jobs.source_acceptance_gate,
    jobs.kpi_differential_test,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CHECKED, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, sf001):
    plan = jobs.conversion_sla(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in plan and "gross_total" not in plan


def test_watermark_bounds_reach_the_scan(spark, sf001):
    plan = jobs.watermark_delta(spark, sf001, mark=5)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(rv,5)" in plan
