"""Property tests: bulk jobs equal a call-by-call loop on generated calls.

Generated calls use few employees (one of them hot), NULL values and keys, and
seq gaps wider than a scan bucket, so carry-ins between buckets are exercised.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import changes as ch
from tests.helpers import normalize
from tests.loops import LEVELS, image, rule_ok

MONEY = st.one_of(st.none(), st.sampled_from([Decimal(x) for x in ("0", "100", "1000", "5000", "15000.50")]))
EMPNO = st.sampled_from([None, 10, 10, 10, 20, 30, 40])
CALL = st.tuples(st.sampled_from(["pay_insert", "pay_update", "pay_delete"]), EMPNO, MONEY, MONEY, MONEY,
                 st.integers(min_value=1, max_value=100_000))
PAYROLL = st.lists(st.tuples(st.sampled_from([10, 20, 30]), st.one_of(st.none(), st.integers(14, 25)),
                             MONEY, MONEY, MONEY), max_size=3, unique_by=lambda r: r[0])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
CALL_SCHEMA = ("seq long, routine string, empno long, salary decimal(9,2), bonus decimal(9,2), comm decimal(9,2), "
               "received_at timestamp, user_name string, client_ip string, client_host string, edu_code string")
PAYROLL_SCHEMA = "empno long, edlevel int, salary decimal(9,2), bonus decimal(9,2), comm decimal(9,2)"
T0 = dt.datetime(2026, 1, 1)


def _calls(spark, raw):
    seq, rows = 0, []
    for routine, e, s, b, c, gap in raw:
        seq += gap
        rows.append((seq, routine, e, s, b, c, T0 + dt.timedelta(seconds=seq), "u", None, "h", None))
    return rows, spark.createDataFrame(rows, CALL_SCHEMA)


def _loop(rows, payroll):
    pay = {r[0]: list(r) for r in payroll}
    outcomes, audit = [], []
    for seq, r, e, s, b, c, *_ in rows:
        ok = rule_ok(s, b, c)
        before = None
        if r == "pay_insert":
            stt = "pay_rule" if not ok else "missing_key" if e is None else "duplicate_key" if e in pay else "applied"
            if stt == "applied":
                pay[e] = [e, None, s, b, c]
        elif r == "pay_update":
            stt = "not_found" if e is None or e not in pay else "pay_rule" if not ok else "applied"
            if stt == "applied":
                before = image(e, *pay[e][2:])
                pay[e][2:] = [s, b, c]
        else:
            stt = "not_found" if e is None or e not in pay else "applied"
            if stt == "applied":
                del pay[e]
        outcomes.append((seq, r, e, stt, -20001 if stt == "pay_rule" else None))
        if stt == "applied" and r != "pay_delete":
            audit.append((seq, "INSERT" if r == "pay_insert" else "UPDATE", before or "NULL", image(e, s, b, c)))
    return outcomes, audit, [tuple(v) for v in pay.values()]


@SETTINGS
@given(raw=st.lists(CALL, max_size=25), payroll=PAYROLL)
def test_pay_changes_equal_loop(spark, raw, payroll):
    rows, calls = _calls(spark, raw)
    table = spark.createDataFrame(payroll, PAYROLL_SCHEMA)
    outcomes, final, audit = ch.apply_pay_changes(calls, table)
    e_out, e_audit, e_final = _loop(rows, payroll)
    assert normalize(tuple(r) for r in outcomes.collect()) == normalize(e_out)
    assert normalize(tuple(r) for r in final.collect()) == normalize(e_final)
    got_audit = audit.select("seq", "transaction_name", "current_values", "supplied_values").collect()
    assert normalize(tuple(r) for r in got_audit) == normalize(e_audit)


EDU = st.tuples(EMPNO, st.sampled_from(["H", "C", "U", "M", "P", "m", "X", " C", None]),
                st.integers(min_value=1, max_value=100_000))


@SETTINGS
@given(raw=st.lists(EDU, max_size=25), payroll=PAYROLL)
def test_education_equals_loop(spark, raw, payroll):
    seq, rows = 0, []
    for e, code, gap in raw:
        seq += gap
        rows.append((seq, "update_education_level", e, None, None, None, T0, "u", None, "h", code))
    calls = spark.createDataFrame(rows, CALL_SCHEMA)
    table = spark.createDataFrame(payroll, PAYROLL_SCHEMA)
    outcomes, _, _ = ch.apply_education_updates(calls, table)
    pay = {r[0]: list(r) for r in payroll}
    expected = []
    for seq, _, e, *_, code in rows:
        if e is None or e not in pay:
            expected.append((seq, e, "not_found", None, None))
            continue
        cur, lvl = pay[e][1], LEVELS.get(code)
        if lvl is None:
            stt = "invalid_code"
        elif cur is not None and lvl < cur:
            stt = "cannot_reduce"
        elif not rule_ok(*pay[e][2:]):
            stt = "pay_rule"
        else:
            stt = "applied"
            pay[e][1] = lvl
        expected.append((seq, e, stt, cur, lvl if stt == "applied" else None))
    assert normalize(tuple(r) for r in outcomes.collect()) == normalize(expected)


STAFF = st.lists(st.tuples(st.integers(1, 40), st.sampled_from(["Mgr", "clerk", " Sales", "PREZ", "Engineer", None]),
                           MONEY, MONEY), max_size=8, unique_by=lambda r: r[0])


@SETTINGS
@given(staff=STAFF)
def test_commission_rule_is_idempotent(spark, staff):
    df = spark.createDataFrame([(i * 10, f"n{i}", j, s, c, 1, 1) for i, j, s, c in staff],
                               "id long, name string, job string, salary decimal(9,2), comm decimal(9,2), "
                               "dept int, years int")
    once, audit1, matched = ch.apply_commission_rule(df)
    twice, audit2, _ = ch.apply_commission_rule(once)
    assert audit2.count() == 0
    assert normalize(tuple(r) for r in once.collect()) == normalize(tuple(r) for r in twice.collect())
    assert matched.first()["matched"] == sum(1 for _, j, _, _ in staff if j and j.upper() in ("MGR", "CLERK", "SALES", "PREZ"))
    assert audit1.filter(F.col("oldcomm") == F.col("newcomm")).count() == 0
