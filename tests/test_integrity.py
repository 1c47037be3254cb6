import pytest

from ledgerline.plans import integrity as plans
from tests.helpers import assert_same

CASES = [
    (plans.not_null_check, plans.NOT_NULL_CHECK_SQL),
    (plans.domain_check, plans.DOMAIN_CHECK_SQL),
    (plans.primary_key_check, plans.PRIMARY_KEY_CHECK_SQL),
    (plans.foreign_key_check, plans.FOREIGN_KEY_CHECK_SQL),
    (plans.load_validate_publish, plans.LOAD_VALIDATE_PUBLISH_SQL),
    (plans.typed_scan_customers, plans.TYPED_SCAN_CUSTOMERS_SQL),
    (plans.staff_name_width_check, plans.STAFF_NAME_WIDTH_CHECK_SQL),
    (plans.customer_removal_cascade, plans.CUSTOMER_REMOVAL_CASCADE_SQL),
    (plans.org_levels, plans.ORG_LEVELS_SQL),
    (plans.management_chains, plans.MANAGEMENT_CHAINS_SQL),
    (plans.broken_chain_report, plans.BROKEN_CHAIN_REPORT_SQL),
    (plans.span_of_control, plans.SPAN_OF_CONTROL_SQL),
    (plans.team_revenue_rollup, plans.TEAM_REVENUE_ROLLUP_SQL),
    (plans.employee_subtree_removal, plans.EMPLOYEE_SUBTREE_REMOVAL_SQL),
    (plans.salesman_unassign, plans.SALESMAN_UNASSIGN_SQL),
    (plans.schema_cascade_delete, plans.SCHEMA_CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)
