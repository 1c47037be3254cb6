"""Jobs that apply routine calls to orders, staff and payroll.

Each job reads its calls from the call feed (replays once), writes the new
tables and audit rows under a fresh run folder in the shared folder, and
returns the per-call outcomes read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changes as ch
from ledgerline.operators.history import merge_history, read_history, start_history
from ledgerline.operators.payroll_calls import PAYROLL_ROUTINES, undo_calls
from ledgerline.operators.payroll_calls import salary_trend as trend_between
from ledgerline.operators.raises import apply_rating_raises, payroll_after_raises
from ledgerline.operators.tables import append_rows
from ledgerline.schema import SPECS
from ledgerline.session import run_dir, shared_dir
from ledgerline.sources.calls import read_calls
from ledgerline.sources.tables import read_table

PAY_ROUTINES = ["pay_insert", "pay_update", "pay_delete"]
AS_OF_INSTANT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

# Reference SQL (DuckDB dialect) for the jobs whose outcome needs no ordered fold.
PAYROLL_KEYED_UPDATE_SQL = """
WITH c AS (SELECT DISTINCT seq, empno, salary, bonus, comm FROM call_log
           WHERE routine = 'pay_update' AND empno IN (SELECT empno FROM payroll)),
     w AS (SELECT empno, arg_max(seq, seq) AS seq FROM c GROUP BY empno)
SELECT p.empno, w.seq, p.salary AS old_salary, p.bonus AS old_bonus, p.comm AS old_comm,
       c.salary AS new_salary, c.bonus AS new_bonus, c.comm AS new_comm
FROM w JOIN c ON c.seq = w.seq JOIN payroll p ON p.empno = w.empno
"""

COMMISSION_UPDATE_AUDIT_SQL = """
SELECT id, 'U' AS action, CAST(NULL AS VARCHAR) AS incjob, comm AS oldcomm, newcomm FROM (
  SELECT id, comm, CAST(ROUND(salary * CASE upper(job) WHEN 'MGR' THEN 0.2 WHEN 'CLERK' THEN 0.1
                                    WHEN 'SALES' THEN 0.3 WHEN 'PREZ' THEN 0.5 END, 2) AS DECIMAL(9,2)) AS newcomm
  FROM staff WHERE upper(job) IN ('MGR', 'CLERK', 'SALES', 'PREZ'))
WHERE comm IS NOT NULL AND newcomm IS NOT NULL AND comm <> newcomm
"""

STAFF_INSERT_GUARD_SQL = """
WITH c AS (SELECT DISTINCT seq, staff_id, job FROM call_log WHERE routine = 'staff_insert'),
     j AS (SELECT c.*, coalesce(upper(job) IN ('SALES', 'CLERK', 'MGR', 'PREZ'), true) AS ok,
                  staff_id IN (SELECT id FROM staff) AS stored FROM c),
     f AS (SELECT staff_id, MIN(seq) AS first_seq FROM j WHERE ok AND staff_id IS NOT NULL AND NOT stored
           GROUP BY staff_id)
SELECT j.seq, j.staff_id,
       CASE WHEN NOT ok THEN 'invalid_job' WHEN j.staff_id IS NULL THEN 'missing_id'
            WHEN stored OR j.seq <> f.first_seq THEN 'duplicate_id' ELSE 'applied' END AS status,
       CAST(CASE WHEN NOT ok THEN -20002 END AS INTEGER) AS error_code
FROM j LEFT JOIN f ON f.staff_id = j.staff_id
"""

STAFF_HIRING_SQL = """
WITH c AS (SELECT DISTINCT seq, name, job, salary, comm FROM call_log WHERE routine = 'staff_add'),
     j AS (SELECT *, coalesce(upper(job) IN ('SALES', 'CLERK', 'MGR', 'PREZ'), true) AS ok FROM c),
     n AS (SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) AS k FROM j WHERE ok)
SELECT j.seq, CASE WHEN ok THEN 'applied' ELSE 'invalid_job' END AS status,
       CAST(CASE WHEN ok THEN NULL ELSE -20001 END AS INTEGER) AS error_code,
       CAST((SELECT COALESCE(MAX(id), 0) FROM staff) + 10 * n.k AS BIGINT) AS new_id,
       CASE WHEN ok THEN upper(substr(job, 1, 1)) || lower(substr(job, 2)) END AS stored_job
FROM j LEFT JOIN n ON n.seq = j.seq
"""

ADD_ORDERS_BATCH_SQL = """
WITH c AS (SELECT DISTINCT seq, customer_id, requested_at FROM call_log WHERE routine = 'add_order'),
     j AS (SELECT *, CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)
                          THEN 'unknown_customer'
                          WHEN NOT EXISTS (SELECT 1 FROM employees WHERE employee_id = 56) THEN 'unknown_salesman'
                          ELSE 'applied' END AS status FROM c),
     n AS (SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) AS k FROM j WHERE status = 'applied')
SELECT j.seq, j.customer_id, j.status,
       CAST((SELECT COALESCE(MAX(order_id), 0) FROM customer_orders) + n.k AS BIGINT) AS new_order_id,
       CAST(timezone('UTC', j.requested_at) AS TIMESTAMP) AS order_date
FROM j LEFT JOIN n ON n.seq = j.seq
"""

STAFF_PACKAGE_SESSION_SQL = """
WITH c AS (SELECT DISTINCT seq, name, job, salary, comm FROM call_log WHERE routine = 'staff_add'),
     j AS (SELECT *, coalesce(upper(job) IN ('SALES', 'CLERK', 'MGR', 'PREZ'), true) AS ok FROM c),
     n AS (SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) AS k FROM j WHERE ok),
     h AS (SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM staff) + 10 * n.k AS BIGINT) AS id,
                  upper(substr(job, 1, 1)) || lower(substr(job, 2)) AS job, salary, comm
           FROM j JOIN n ON n.seq = j.seq),
     r AS (SELECT id, job, salary,
                  CAST(CASE WHEN upper(job) IN ('MGR', 'CLERK', 'SALES', 'PREZ')
                            THEN ROUND(salary * CASE upper(job) WHEN 'MGR' THEN 0.2 WHEN 'CLERK' THEN 0.1
                                                 WHEN 'SALES' THEN 0.3 WHEN 'PREZ' THEN 0.5 END, 2)
                            ELSE comm END AS DECIMAL(9,2)) AS comm
           FROM h)
SELECT id, job, salary, comm, CAST(salary + comm AS DECIMAL(10,2)) AS total FROM r
"""

COMM_CHANGE_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT seq, staff_id, comm AS newcomm FROM call_log WHERE routine = 'comm_update'),
     k AS (SELECT c.*, s.comm AS stored, s.id IS NOT NULL AS known FROM c LEFT JOIN staff s ON s.id = c.staff_id),
     o AS (SELECT seq, staff_id, CASE WHEN known THEN 'applied' ELSE 'not_found' END AS status,
                  CASE WHEN NOT known THEN NULL
                       WHEN COUNT(*) OVER w = 0 THEN stored
                       ELSE LAG(newcomm) OVER (PARTITION BY staff_id, known ORDER BY seq) END AS oldcomm,
                  newcomm
           FROM k WINDOW w AS (PARTITION BY staff_id, known ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, staff_id, status, CAST(oldcomm AS DECIMAL(9,2)) AS oldcomm, newcomm,
       coalesce(status = 'applied' AND oldcomm IS NOT NULL AND newcomm IS NOT NULL AND oldcomm <> newcomm, false)
         AS logged
FROM o
"""


def _write_read(spark: SparkSession, df: DataFrame, path: str, **opts) -> DataFrame:
    writer = df.write
    if "partition_by" in opts:
        writer = writer.partitionBy(*opts["partition_by"])
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def add_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn add_order calls into new shipped orders with the next free ids."""
    orders = read_table(spark, data_dir, "customer_orders")
    outcomes, _ = ch.add_orders(read_calls(spark, data_dir, "add_order"), orders,
                                read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "employees"))
    out = run_dir(spark, "add_orders_batch")
    written = _write_read(spark, outcomes, f"{out}/outcomes")
    new_rows = written.filter(F.col("status") == "applied").select(
        F.col("new_order_id").alias("order_id"), "customer_id", F.lit(ch.ORDER_STATUS).alias("status"),
        F.lit(ch.ORDER_SALESMAN).cast("long").alias("salesman_id"), "order_date")
    append_rows(orders, new_rows).write.parquet(f"{out}/customer_orders")
    return written


def _hire(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    staff = read_table(spark, data_dir, "staff")
    outcomes, new_rows = ch.hire_staff(read_calls(spark, data_dir, "staff_add"), staff)
    written = _write_read(spark, outcomes, f"{out}/outcomes")
    hired = _write_read(spark, new_rows, f"{out}/hired")
    return written, append_rows(staff, hired)


def staff_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire staff from staff_add calls with ids in steps of ten."""
    out = run_dir(spark, "staff_hiring")
    outcomes, staff = _hire(spark, data_dir, out)
    staff.write.parquet(f"{out}/staff")
    return outcomes


def staff_insert_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staff rows from staff_insert calls, refusing and auditing invalid jobs."""
    staff = read_table(spark, data_dir, "staff")
    outcomes, inserted, audit = ch.guard_staff_inserts(read_calls(spark, data_dir, "staff_insert"), staff)
    out = run_dir(spark, "staff_insert_guard")
    written = _write_read(spark, outcomes, f"{out}/outcomes")
    append_rows(staff, inserted).write.parquet(f"{out}/staff")
    audit.write.mode("append").parquet(f"{out}/staff_audit")
    return written


def commission_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set every commission from the job rate; audit real changes; count matched rows."""
    new_staff, audit, matched = ch.apply_commission_rule(read_table(spark, data_dir, "staff"))
    out = run_dir(spark, "commission_update_audit")
    new_staff.write.parquet(f"{out}/staff")
    matched.write.parquet(f"{out}/matched")
    return _write_read(spark, audit, f"{out}/staff_audit")


def comm_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply comm_update calls in order per member and audit real changes."""
    shared_dir(spark)
    outcomes, new_staff, _ = ch.apply_comm_updates(read_calls(spark, data_dir, "comm_update"),
                                                   read_table(spark, data_dir, "staff"))
    out = run_dir(spark, "comm_change_audit")
    written = _write_read(spark, outcomes, f"{out}/outcomes")
    new_staff.write.parquet(f"{out}/staff")
    ch.comm_change_audit_rows(written.filter("logged"), "staff_id").write.mode("append").parquet(
        f"{out}/staff_audit")
    return written


def staff_package_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire, then apply commission rates to everyone, then total the new hires' pay."""
    out = run_dir(spark, "staff_package_session")
    outcomes, staff = _hire(spark, data_dir, out)
    new_staff, audit, _ = ch.apply_commission_rule(staff)
    final = _write_read(spark, new_staff, f"{out}/staff")
    audit.write.mode("append").parquet(f"{out}/staff_audit")
    hires = outcomes.filter(F.col("status") == "applied").select(F.col("new_id").alias("id"))
    return (final.join(hires, "id", "left_semi")
            .select("id", "job", "salary", "comm", (F.col("salary") + F.col("comm")).cast("decimal(10,2)")
                    .alias("total")))


def payroll_keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pay_update calls by key, latest call winning, emitting old and new images."""
    changes, new_payroll = ch.keyed_pay_update(read_calls(spark, data_dir, "pay_update"),
                                               read_table(spark, data_dir, "payroll"))
    out = run_dir(spark, "payroll_keyed_update")
    new_payroll.write.parquet(f"{out}/payroll")
    return _write_read(spark, changes, f"{out}/changes")


def _pay_changes(spark: SparkSession, data_dir: str, calls: DataFrame | None = None):
    shared_dir(spark)
    if calls is None:
        calls = read_calls(spark, data_dir, PAY_ROUTINES)
    return ch.apply_pay_changes(calls, read_table(spark, data_dir, "payroll"))


def _run_pay_changes(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The written outcomes and the written audit rows."""
    outcomes, new_payroll, audit = _pay_changes(spark, data_dir)
    out = run_dir(spark, job)
    written = _write_read(spark, outcomes, f"{out}/outcomes", partition_by=["status"])
    new_payroll.write.parquet(f"{out}/payroll")
    return written, _write_read(spark, audit, f"{out}/app_audit", partition_by=["table_name"])


def payroll_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pay calls in order under the pay rule; audit accepted inserts and updates.

    Outcomes are written partitioned by status, so refused calls sit apart from
    applied ones; the audit is partitioned by table name.
    """
    written, _ = _run_pay_changes(spark, data_dir, "payroll_change_audit")
    return written.select("seq", "routine", "empno", "status", "error_code")


def pay_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows, with context and before/after images, of accepted payroll changes."""
    _, audit = _run_pay_changes(spark, data_dir, "pay_audit_log")
    return audit.select(*SPECS_AUDIT)


SPECS_AUDIT = ["seq", "table_name", "transaction_name", "a_current_user", "a_session_user",
               "transaction_date_time", "client_ip_address", "client_host_name", "exception_msg",
               "current_values", "supplied_values"]


def audit_log_filter(spark: SparkSession, data_dir: str, table_name: str = "A1_EMPLOYEE") -> DataFrame:
    """All application audit rows of one table; the filter prunes the audit's partitions."""
    _, audit = _run_pay_changes(spark, data_dir, "audit_log_filter")
    return audit.filter(F.col("table_name") == table_name).select(*SPECS_AUDIT)


def education_level_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise education levels from coded calls under the level and pay rules."""
    shared_dir(spark)
    outcomes, new_payroll, audit = ch.apply_education_updates(
        read_calls(spark, data_dir, "update_education_level"), read_table(spark, data_dir, "payroll"))
    out = run_dir(spark, "education_level_updates")
    written = _write_read(spark, outcomes, f"{out}/outcomes")
    new_payroll.write.parquet(f"{out}/payroll")
    audit.write.partitionBy("table_name").parquet(f"{out}/app_audit")
    return written


def rating_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rating raises in call order per employee under the pay rule."""
    payroll = read_table(spark, data_dir, "payroll")
    folded = apply_rating_raises(read_calls(spark, data_dir, "salary"), payroll)
    out = run_dir(spark, "rating_raises")
    written = _write_read(spark, folded, f"{out}/outcomes")
    payroll_after_raises(written, payroll).write.parquet(f"{out}/payroll")
    applied = written.filter(F.col("status") == "applied").select(
        "seq", "empno", F.col("new_salary").alias("salary"), F.col("new_bonus").alias("bonus"),
        F.col("new_comm").alias("comm"), "received_at", "user_name", "client_ip", "client_host",
        ch.pay_image(F.col("empno"), F.col("old_salary"), F.col("old_bonus"), F.col("old_comm")).alias("_before"))
    ch.app_audit_rows(applied, F.lit("UPDATE"), F.col("_before")).write.partitionBy("table_name").parquet(
        f"{out}/app_audit")
    return written.select("seq", "empno", "status", "old_salary", "old_bonus", "old_comm", "new_salary",
                          "new_bonus", "new_comm")


def payroll_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """Payroll as it stood at ``instant``: the starting table plus the accepted changes received before it."""
    calls = read_calls(spark, data_dir, PAY_ROUTINES).filter(F.col("received_at") < F.lit(instant))
    _, new_payroll, _ = _pay_changes(spark, data_dir, calls)
    out = run_dir(spark, "payroll_as_of")
    return _write_read(spark, new_payroll.select(*SPECS["payroll"].column_names), f"{out}/payroll")


def payroll_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned payroll history with validity intervals from the accepted changes.

    The history is stored so that later batches of calls can be merged into it
    without rewriting closed versions (``operators.history``).
    """
    path = run_dir(spark, "payroll_history_versions")
    start_history(read_table(spark, data_dir, "payroll"), path)
    merge_history(spark, path, read_calls(spark, data_dir, PAY_ROUTINES))
    return read_history(spark, path).drop("change")


def undo_user_changes(spark: SparkSession, data_dir: str, user: str = "clerk07") -> DataFrame:
    """Employees who would end up different without one user's calls; writes the payroll restored so."""
    shared_dir(spark)
    different, restored = undo_calls(read_calls(spark, data_dir, PAYROLL_ROUTINES), read_table(spark, data_dir, "payroll"),
                                     F.col("user_name") == user)
    out = run_dir(spark, "undo_user_changes")
    restored.write.parquet(f"{out}/payroll")
    return _write_read(spark, different, f"{out}/differences")


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count, salary total, median salary and movements for every month that the call feed covers."""
    shared_dir(spark)
    month = F.trunc("received_at", "month")
    first, last = read_table(spark, data_dir, "call_log").agg(F.min(month), F.add_months(F.max(month), 1)).first()
    calls, payroll = read_calls(spark, data_dir, PAYROLL_ROUTINES), read_table(spark, data_dir, "payroll")
    if first is None:
        return trend_between(calls, payroll, AS_OF_INSTANT.date(), AS_OF_INSTANT.date()).limit(0)
    return trend_between(calls, payroll, first, last)
