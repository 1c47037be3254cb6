"""Plan checks: batch jobs stay in the JVM and read only the columns they use."""

import pytest

from ledgerline.plans import analytics, changes, integrity, orders, workforce

BATCH_JOBS = [orders.order_totals, orders.customer_revenue, orders.product_sales_summary, orders.order_reports,
              orders.customer_running_spend, orders.customer_order_intervals, workforce.salary_summary,
              workforce.staff_pay_by_job, workforce.call_latency_by_routine, integrity.foreign_key_check,
              integrity.domain_check, analytics.approx_category_reach, changes.payroll_keyed_update]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, tiny_dir, job):
    plan = _physical(job(spark, tiny_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _physical(orders.orders_without_items(spark, small_dir))
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_ordered_scan_computes_its_input_once(spark, small_dir):
    df = orders.customer_running_spend(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    # The per-bucket summaries read the windowed rows, so the data exchange is reused, not recomputed.
    assert "ReusedExchange" in final
