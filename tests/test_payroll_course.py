"""Payroll without one user's calls, and payroll month by month, against loops over single calls."""

import datetime as dt
from collections import Counter
from statistics import median

import pytest

from ledgerline.plans import changes
from tests import loops
from tests.helpers import normalize


def final_rows(data_dir, history):
    rows = {r["empno"]: r for r in loops.rows(data_dir, "SELECT * FROM payroll")}
    for _, _, empno, row in history:
        rows[empno] = row
    return {e: tuple(r[c] for c in ("edlevel", "salary", "bonus", "comm")) for e, r in rows.items() if r}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_undoing_a_users_calls_equals_replaying_the_others(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    with_all, without = [], []
    was, _ = loops.payroll_feed(data_dir, "", with_all)
    now, _ = loops.payroll_feed(data_dir, "AND user_name IS DISTINCT FROM 'clerk07'", without)
    old, new, status = final_rows(data_dir, with_all), final_rows(data_dir, without), {o[0]: o[3] for o in was}
    rejudged = Counter(o[2] for o in now if status[o[0]] != o[3])
    expected = [(e, "removed" if e not in new else "returned" if e not in old else "changed", *old.get(e, [None] * 4), *new.get(e, [None] * 4),
                 rejudged[e]) for e in old.keys() | new.keys() if old.get(e) != new.get(e)]
    assert expected and normalize(map(tuple, changes.undo_user_changes(spark, data_dir).collect())) == normalize(expected)


def test_a_user_without_calls_changes_nothing(spark, tiny_dir):
    assert changes.undo_user_changes(spark, tiny_dir, "nobody").count() == 0


def test_undoing_calls_gives_the_same_when_no_table_is_broadcast(spark, tiny_dir):
    expected = normalize(map(tuple, changes.undo_user_changes(spark, tiny_dir).collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert expected and normalize(map(tuple, changes.undo_user_changes(spark, tiny_dir).collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_trend_equals_the_payroll_at_each_instant(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    history = []
    loops.payroll_feed(data_dir, "", history)
    first, last = loops.rows(data_dir, "SELECT min(received_at) AS a, max(received_at) AS b FROM call_log")[0].values()
    months, at = [], dt.datetime(first.year, first.month, 1, tzinfo=dt.timezone.utc)
    while not months or months[-1] <= last:
        months.append(at)
        at = (at + dt.timedelta(days=32)).replace(day=1)
    expected, before = [], None
    for month in months:
        rows = final_rows(data_dir, sorted((h for h in history if h[0] < month), key=lambda h: h[1]))
        pay = {e: r[1] for e, r in rows.items()}
        known = [s for s in pay.values() if s is not None]
        both = [(before[e], pay[e]) for e in pay.keys() & before.keys() if None not in (before[e], pay[e])] if before else []
        expected.append((month.date(), len(pay), sum(known), float(median(known)), sum(b > a for a, b in both), sum(b < a for a, b in both),
                         len(pay.keys() - before.keys()) if before else 0, len(before.keys() - pay.keys()) if before else 0))
        before = pay
    assert normalize(map(tuple, changes.salary_trend(spark, data_dir).collect())) == normalize(expected)
