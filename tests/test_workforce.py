import pytest

from ledgerline.plans import analytics
from ledgerline.plans import workforce as plans
from tests.helpers import assert_same

CASES = [
    (plans.salary_median, plans.SALARY_MEDIAN_SQL),
    (plans.salary_mean, plans.SALARY_MEAN_SQL),
    (plans.salary_mode, plans.SALARY_MODE_SQL),
    (plans.salary_modes, plans.SALARY_MODES_SQL),
    (plans.salary_modes_by_edlevel, plans.SALARY_MODES_BY_EDLEVEL_SQL),
    (analytics.customer_cohort_retention, analytics.CUSTOMER_COHORT_RETENTION_SQL),
    (plans.salary_summary, plans.SALARY_SUMMARY_SQL),
    (plans.payroll_stats_by_edlevel, plans.PAYROLL_STATS_BY_EDLEVEL_SQL),
    (plans.staff_pay_by_job, plans.STAFF_PAY_BY_JOB_SQL),
    (plans.pay_rule_breaches_current, plans.PAY_RULE_BREACHES_CURRENT_SQL),
    (plans.pay_rule_check, plans.PAY_RULE_CHECK_SQL),
    (plans.total_compensation, plans.TOTAL_COMPENSATION_SQL),
    (plans.vowel_count, plans.VOWEL_COUNT_SQL),
    (plans.commission_row_count, plans.COMMISSION_ROW_COUNT_SQL),
    (plans.hires_by_year_and_title, plans.HIRES_BY_YEAR_AND_TITLE_SQL),
    (plans.call_latency_by_routine, plans.CALL_LATENCY_BY_ROUTINE_SQL),
    (plans.duplicate_call_report, plans.DUPLICATE_CALL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)
