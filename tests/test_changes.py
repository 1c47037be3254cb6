import datetime as dt

import pytest

from ledgerline.plans import changes as plans
from tests import loops
from tests.helpers import assert_same, normalize

SQL_CASES = [
    (plans.payroll_keyed_update, plans.PAYROLL_KEYED_UPDATE_SQL),
    (plans.commission_update_audit, plans.COMMISSION_UPDATE_AUDIT_SQL),
    (plans.staff_insert_guard, plans.STAFF_INSERT_GUARD_SQL),
    (plans.staff_hiring, plans.STAFF_HIRING_SQL),
    (plans.add_orders_batch, plans.ADD_ORDERS_BATCH_SQL),
    (plans.comm_change_audit, plans.COMM_CHANGE_AUDIT_SQL),
    (plans.staff_package_session, plans.STAFF_PACKAGE_SESSION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def _same(df, expected):
    got = [tuple(r) for r in df.collect()]
    a, b = normalize(got), normalize(expected)
    assert a == b, (len(got), len(expected), list((a - b).elements())[:3], list((b - a).elements())[:3])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_pay_changes_equal_call_by_call_loop(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    outcomes, audit, final = loops.pay_changes(d)
    _same(plans.payroll_change_audit(spark, d), outcomes)
    _same(plans.pay_audit_log(spark, d), audit)
    _same(plans.audit_log_filter(spark, d), audit)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_payroll_as_of_equals_loop(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    _, _, final = loops.pay_changes(d, "AND received_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'")
    _same(plans.payroll_as_of(spark, d), final)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_education_equals_loop(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    _same(plans.education_level_updates(spark, d), loops.education(d))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rating_raises_equal_loop(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    _same(plans.rating_raises(spark, d), loops.raises(d))


def test_rating_example():
    from decimal import Decimal

    from ledgerline.operators.raises import raise_step

    st, pay = raise_step((Decimal(50000), Decimal(1000), Decimal(4000)), 1)
    assert st == "applied" and pay == (Decimal(60000), Decimal(1300), Decimal("5040.00"))
    st, pay = raise_step(pay, 2)
    assert st == "applied" and pay == (Decimal(65000), Decimal(1500), Decimal("5569.20"))
    assert raise_step((Decimal(0), Decimal(0), Decimal(0)), 1)[0] == "zero_salary"
    assert raise_step((Decimal(100), Decimal(0), Decimal(0)), 4)[0] == "invalid_rating"
    assert raise_step((Decimal(100), None, Decimal(0)), 1)[0] == "pay_rule"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_history_versions_follow_loop(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    hist = plans.payroll_history_versions(spark, d)
    cur = [(r["empno"], r["edlevel"], r["salary"], r["bonus"], r["comm"])
           for r in hist.filter("is_current").collect()]
    _, _, final = loops.pay_changes(d)
    assert normalize(cur) == normalize(final)
    rows = hist.collect()
    by_emp = {}
    for r in rows:
        by_emp.setdefault(r["empno"], []).append(r)
    for vs in by_emp.values():
        vs.sort(key=lambda r: r["version"])
        assert [v["version"] for v in vs] == list(range(1, len(vs) + 1))
        assert sum(1 for v in vs if v["is_current"]) <= 1
        for a, b in zip(vs, vs[1:]):
            assert a["valid_to"] is not None and b["valid_from"] is not None
            assert a["valid_to"] <= b["valid_from"]
    assert isinstance(rows[0]["valid_to"], (dt.datetime, type(None)))
