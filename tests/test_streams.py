"""Streaming jobs, replayed in two stages with a restart in between.

Every job equals its batch form, also on a shuffled feed. Only new order ids
follow arrival, so they equal the batch ids on a feed in seq order.
"""

import os
from statistics import median

import pyarrow.parquet as pq
import pytest

from ledgerline.operators.payroll_calls import PAYROLL_ROUTINES, apply_payroll_calls
from ledgerline.operators.stats import salary_modes_by_edlevel
from ledgerline.plans import changes, streams
from ledgerline.sources.calls import read_calls
from ledgerline.sources.tables import read_table
from tests.helpers import assert_same, normalize


def _same(a, b):
    ra, rb = normalize([tuple(r) for r in a.collect()]), normalize([tuple(r) for r in b.collect()])
    assert ra == rb, (sum(ra.values()), sum(rb.values()), list((ra - rb).elements())[:3],
                      list((rb - ra).elements())[:3])


@pytest.fixture(scope="module", params=["small", "odd"])
def d(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_dedup(spark, d):
    assert_same(streams.stream_call_dedup(spark, d), streams.STREAM_CALL_DEDUP_SQL, d)


def test_rates(spark, d):
    assert_same(streams.stream_call_rates(spark, d), streams.STREAM_CALL_RATES_SQL, d)


def test_ordered_feed_matches_reference_sql(spark, tiny_dir):
    for job, sql in ((streams.stream_job_guard, streams.STREAM_JOB_GUARD_SQL),
                     (streams.stream_commission_audit, streams.STREAM_COMMISSION_AUDIT_SQL),
                     (streams.stream_add_orders, streams.STREAM_ADD_ORDERS_SQL)):
        assert_same(job(spark, tiny_dir), sql, tiny_dir)


def test_keyed_jobs_equal_batch(spark, d):
    _same(streams.stream_job_guard(spark, d), changes.staff_insert_guard(spark, d))
    _same(streams.stream_commission_audit(spark, d), changes.comm_change_audit(spark, d))
    _same(streams.stream_pay_audit(spark, d), changes.pay_audit_log(spark, d))


def test_order_ids_follow_arrival(spark, odd_dir, tmp_path):
    """Over a feed of several files of unequal size, the largest not first."""
    for name in ("customer_orders", "customers", "employees"):
        os.symlink(f"{odd_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    feed = pq.read_table(f"{odd_dir}/call_log.parquet")
    (tmp_path / "call_log.parquet").mkdir()
    cuts = [0, feed.num_rows // 10, feed.num_rows * 8 // 10, feed.num_rows]
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(feed.slice(start, end - start), tmp_path / "call_log.parquet" / f"part-{i}.parquet")
    got = {r.seq: r for r in streams.stream_add_orders(spark, str(tmp_path)).collect()}
    batch = {r.seq: r for r in changes.add_orders_batch(spark, str(tmp_path)).collect()}
    assert {s: r[1:3] + r[4:] for s, r in got.items()} == {s: r[1:3] + r[4:] for s, r in batch.items()}
    arrived = dict.fromkeys(s for s, routine in zip(feed["seq"].to_pylist(), feed["routine"].to_pylist())
                            if routine == "add_order")
    ids = [got[s].new_order_id for s in arrived if got[s].status == "applied"]
    first = min(r.new_order_id for r in batch.values() if r.new_order_id)
    assert list(got.keys() - arrived.keys()) == [] and ids == list(range(first, first + len(ids)))


def test_salary_statistics_equal_those_of_the_final_payroll(spark, tiny_dir, odd_dir):
    for data_dir, slices in ((tiny_dir, 3), (odd_dir, 2)):
        calls, payroll = read_calls(spark, data_dir, PAYROLL_ROUTINES), read_table(spark, data_dir, "payroll")
        _, final, _ = apply_payroll_calls(calls, payroll)
        expected = {}
        for row in final.collect():
            expected.setdefault(row.edlevel, []).append(row.salary)
        modes = {r.edlevel: r.modes for r in salary_modes_by_edlevel(final).collect()}
        got = {r.edlevel: r for r in streams.stream_salary_stats(spark, data_dir, slices).collect()}
        assert got.keys() == expected.keys()
        for level, salaries in expected.items():
            known = [s for s in salaries if s is not None]
            assert (got[level].employees, got[level].modes) == (len(salaries), modes[level])
            assert got[level].median_salary == (pytest.approx(float(median(known))) if known else None)
