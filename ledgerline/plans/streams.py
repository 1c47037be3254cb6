"""Streaming jobs run over a replay of the stored call feed.

Each job lands the feed in deliveries and after each one processes everything
available, stops, and later starts again from its checkpoint, so the result
covers restarts. The returned DataFrame is the job's final output read from
its sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import changes
from ledgerline.session import run_dir
from ledgerline.sources.tables import read_table
from ledgerline.streaming import jobs
from ledgerline.streaming.feed import FeedReplay
from ledgerline.streaming.salary_stats import current_salary_stats, start_salary_stats

# Reference SQL (DuckDB dialect) for the final results. New order ids follow
# arrival, so that job equals its batch form when the feed arrives in seq order.
STREAM_CALL_DEDUP_SQL = "SELECT DISTINCT * FROM call_log"
STREAM_CALL_RATES_SQL = """
SELECT date_trunc('hour', requested_at) AS window_start, routine, COUNT(DISTINCT seq) AS calls
FROM call_log GROUP BY 1, 2
"""
STREAM_JOB_GUARD_SQL = changes.STAFF_INSERT_GUARD_SQL
STREAM_COMMISSION_AUDIT_SQL = changes.COMM_CHANGE_AUDIT_SQL
STREAM_ADD_ORDERS_SQL = changes.ADD_ORDERS_BATCH_SQL


def _replay(spark: SparkSession, data_dir: str, name: str, start: Callable[[str, str, str], None],
            slices: int = 2) -> str:
    base = run_dir(spark, name)
    feed, sink, checkpoint = f"{base}/feed", f"{base}/sink", f"{base}/checkpoint"
    replay = FeedReplay(read_table(spark, data_dir, "call_log"), feed, slices)
    for number in range(slices):
        replay.land(number)
        start(feed, sink, checkpoint)
    return sink


def _replay_changes(spark: SparkSession, data_dir: str, name: str, table: str, changes: jobs.KeyedChanges,
                    slices: int = 2) -> str:
    rows = read_table(spark, data_dir, table)
    return _replay(spark, data_dir, name, lambda feed, sink, checkpoint: jobs.start_keyed_changes(
        spark, feed, rows, changes, sink, checkpoint), slices)


def stream_call_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed deliveries removed from the streaming feed, first copy kept."""
    sink = _replay(spark, data_dir, "stream_call_dedup",
                   lambda feed, sink, checkpoint: jobs.start_call_dedup(spark, feed, sink, checkpoint))
    return jobs.read_output(spark, sink, "calls").drop("batch")


def stream_call_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time call counts per routine, revised as late calls arrive."""
    sink = _replay(spark, data_dir, "stream_call_rates",
                   lambda feed, sink, checkpoint: jobs.start_call_rates(spark, feed, sink, checkpoint))
    return jobs.current_call_rates(spark, sink)


def stream_job_guard(spark: SparkSession, data_dir: str, slices: int = 2) -> DataFrame:
    """staff_insert calls guarded continuously; valid rows and audited refusals go to sinks."""
    sink = _replay_changes(spark, data_dir, "stream_job_guard", "staff", jobs.STAFF_INSERTS, slices)
    return jobs.current_output(spark, sink, "outcomes")


def stream_commission_audit(spark: SparkSession, data_dir: str, slices: int = 2) -> DataFrame:
    """comm_update calls applied continuously to each member's last commission; real changes audited."""
    sink = _replay_changes(spark, data_dir, "stream_commission_audit", "staff", jobs.COMMISSION_UPDATES, slices)
    return jobs.current_output(spark, sink, "outcomes")


def stream_pay_audit(spark: SparkSession, data_dir: str, slices: int = 2) -> DataFrame:
    """Pay calls validated continuously against current pay; audit rows of accepted changes."""
    sink = _replay_changes(spark, data_dir, "stream_pay_audit", "payroll", jobs.PAY_CHANGES, slices)
    return jobs.current_output(spark, sink, "app_audit")


def stream_add_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """add_order calls turned into orders continuously, ids gap-free across batches in order of arrival."""
    orders = read_table(spark, data_dir, "customer_orders")
    customers = read_table(spark, data_dir, "customers")
    employees = read_table(spark, data_dir, "employees")
    sink = _replay(spark, data_dir, "stream_add_orders", lambda feed, sink, checkpoint: jobs.start_add_orders(
        spark, feed, orders, customers, employees, sink, checkpoint))
    return jobs.read_output(spark, sink, "outcomes").select("seq", "customer_id", "status", "new_order_id", "order_date")


def stream_payroll_changes(spark: SparkSession, data_dir: str, slices: int = 2) -> DataFrame:
    """All payroll-changing calls applied continuously per employee, every change validated and audited."""
    sink = _replay_changes(spark, data_dir, "stream_payroll_changes", "payroll", jobs.PAYROLL_CHANGES, slices)
    return jobs.current_output(spark, sink, "outcomes")


def stream_salary_stats(spark: SparkSession, data_dir: str, slices: int = 2) -> DataFrame:
    """Exact median and modes of salaries at each education level, current after every micro-batch of payroll calls."""
    payroll = read_table(spark, data_dir, "payroll")
    sink = _replay(spark, data_dir, "stream_salary_stats", lambda feed, sink, checkpoint: start_salary_stats(
        spark, feed, payroll, sink, checkpoint), slices)
    return current_salary_stats(spark, sink)
