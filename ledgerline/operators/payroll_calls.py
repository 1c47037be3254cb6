"""All payroll-changing calls applied together, call by call per employee.

A rating raise depends on the pay left by earlier pay calls and an education
call is checked against it, so the mix is a sequential fold. As for raises
alone, calls are sorted by (empno, seq) with Spark's external sort and walked
in Arrow batches that carry only the current employee's row.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.pay import PAY_RULE_ERROR, pay_values_ok
from ledgerline.operators.changes import EDUCATION_LEVELS, app_audit_rows, pay_image
from ledgerline.operators.raises import raise_step, to_decimal
from ledgerline.operators.stats import median_of_counts
from ledgerline.session import ship_python_code

PAYROLL_ROUTINES = ("pay_insert", "pay_update", "pay_delete", "update_education_level", "salary")
ABSENT = (False, None, None, None, None)
CONTEXT = ["received_at", "user_name", "client_ip", "client_host"]
FOLDED = ("seq long, routine string, empno long, status string, transaction string, "
          "old_salary decimal(9,2), old_bonus decimal(9,2), old_comm decimal(9,2), present boolean, edlevel int, "
          "salary decimal(9,2), bonus decimal(9,2), comm decimal(9,2), "
          "received_at timestamp, user_name string, client_ip string, client_host string")
FOLDED_COLUMNS = ["seq", "routine", "empno", "status", "transaction", "old_salary", "old_bonus", "old_comm",
                  "present", "edlevel", "salary", "bonus", "comm", *CONTEXT]


def payroll_call_step(row: tuple, call) -> tuple[str, tuple, str | None]:
    """One call against the employee's row -> (status, row afterwards, audited transaction or None).

    ``row`` is (present, edlevel, salary, bonus, comm). Every change is
    checked by the pay rule, as a row trigger on the payroll table would.
    """
    present, level, *pay = row
    no_key = pd.isna(call.empno)
    new_pay = to_decimal(call.salary), to_decimal(call.bonus), to_decimal(call.comm)
    if call.routine == "pay_insert":
        if not pay_values_ok(*new_pay):
            return "pay_rule", row, None
        if no_key or present:
            return "missing_key" if no_key else "duplicate_key", row, None
        return "applied", (True, None, *new_pay), "INSERT"
    if no_key or not present:
        return "not_found", row, None
    if call.routine == "pay_delete":
        return "applied", ABSENT, None
    if call.routine == "salary":
        status, raised = raise_step(tuple(pay), call.rating)
        return (status, row, None) if raised is None else (status, (True, level, *raised), "UPDATE")
    if call.routine == "update_education_level":
        new_level = EDUCATION_LEVELS.get(call.edu_code)
        if new_level is None:
            return "invalid_code", row, None
        if level is not None and new_level < level:
            return "cannot_reduce", row, None
        level, new_pay = new_level, pay
    if not pay_values_ok(*new_pay):
        return "pay_rule", row, None
    return "applied", (True, level, *new_pay), "UPDATE"


def _fold(batches):
    employee, row = None, ABSENT
    for calls in batches:
        out = []
        for call in calls.itertuples(index=False):
            if pd.isna(call.empno):
                employee, row = None, ABSENT
            elif call.empno != employee:
                employee = call.empno
                row = (bool(call.p_known), None if pd.isna(call.p_edlevel) else int(call.p_edlevel),
                       to_decimal(call.p_salary), to_decimal(call.p_bonus), to_decimal(call.p_comm))
            before = row[2:]
            status, row, transaction = payroll_call_step(row, call)
            out.append((call.seq, call.routine, call.empno, status, transaction, *before, *row, call.received_at,
                        call.user_name, call.client_ip, call.client_host))
        folded = pd.DataFrame(out, columns=FOLDED_COLUMNS)
        yield folded.astype({"empno": "Int64", "edlevel": "Int32"})


def fold_payroll_calls(calls: DataFrame, payroll: DataFrame) -> DataFrame:
    """Calls of ``PAYROLL_ROUTINES``, each with its outcome and the employee's row before and after it."""
    ship_python_code()
    stored = payroll.select("empno", F.lit(True).alias("p_known"),
                            *[F.col(c).alias(f"p_{c}") for c in ("edlevel", "salary", "bonus", "comm")])
    keyed = (calls.select("seq", "routine", "empno", "salary", "bonus", "comm", "edu_code", "rating", *CONTEXT)
             .join(stored, "empno", "left").withColumn("p_known", F.coalesce("p_known", F.lit(False))))
    # Calls without an employee do not depend on each other: spread them by seq.
    spread = F.when(F.col("empno").isNull(), F.col("seq"))
    return (keyed.repartition("empno", spread).sortWithinPartitions("empno", "seq")
            .mapInPandas(_fold, FOLDED).checkpoint())


def apply_payroll_calls(calls: DataFrame, payroll: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Calls of ``PAYROLL_ROUTINES`` -> (outcomes, final rows of the employees known or called, audit rows)."""
    folded = fold_payroll_calls(calls, payroll)
    outcomes = folded.select("seq", "routine", "empno", "status",
                             F.when(F.col("status") == "pay_rule", F.lit(PAY_RULE_ERROR)).cast("int").alias("error_code"))
    before = pay_image(F.col("empno"), F.col("old_salary"), F.col("old_bonus"), F.col("old_comm"))
    audit = app_audit_rows(folded.where("transaction IS NOT NULL"), F.col("transaction"),
                           F.when(F.col("transaction") == "UPDATE", before))
    row = F.struct("present", "edlevel", "salary", "bonus", "comm")
    last = folded.where("empno IS NOT NULL").groupBy("empno").agg(F.max_by(row, "seq").alias("row"))
    called = last.where("row.present").select("empno", *[f"row.{c}" for c in ("edlevel", "salary", "bonus", "comm")])
    final = payroll.select("empno", "edlevel", "salary", "bonus", "comm").join(last, "empno", "left_anti")
    # Dealt out by employee again: a join right behind the union would take its parts for those of one side.
    return outcomes, final.unionByName(called).repartition("empno"), audit


def undo_calls(calls: DataFrame, payroll: DataFrame, undone: Column) -> tuple[DataFrame, DataFrame]:
    """What payroll would be without some of its calls -> (employees who end up different, the restored payroll).

    All other calls are judged anew, since one may have built on an undone
    change. Only employees with an undone call can differ, so the actual course
    of events is replayed for these alone. The first result has the actual
    (old_) and the restored (new_) row, ``difference`` ('removed', 'returned' or
    'changed') and ``rejudged``, the number of other calls whose outcome differs.
    """
    undone = F.coalesce(undone, F.lit(False))
    touched = calls.where(undone).where("empno IS NOT NULL").select("empno").distinct().checkpoint()
    was, actual, _ = apply_payroll_calls(calls.join(touched, "empno", "left_semi"), payroll.join(touched, "empno", "left_semi"))
    now, restored, _ = apply_payroll_calls(calls.where(~undone), payroll)
    rejudged = (now.join(was.select("seq", F.col("status").alias("_was")), "seq").where("status != _was")
                .groupBy("empno").agg(F.count("*").alias("rejudged")))
    row = F.struct("edlevel", "salary", "bonus", "comm")
    both = actual.select("empno", row.alias("old")).join(
        restored.join(touched, "empno", "left_semi").select("empno", row.alias("new")), "empno", "full")
    difference = (F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "returned")
                  .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    found = both.withColumn("difference", difference).where("difference IS NOT NULL").join(rejudged, "empno", "left")
    return found.select("empno", "difference", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new")
                                                 for c in ("edlevel", "salary", "bonus", "comm")],
                        F.coalesce("rejudged", F.lit(0)).cast("long").alias("rejudged")), restored


def salary_trend(calls: DataFrame, payroll: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Payroll at the start of each month from ``first`` to ``last``, and what changed since the month before.

    Only employees whose row changed in a month are looked at again. They leave
    the count of their old salary and enter that of the new one, and head
    counts, totals and exact medians are read off these counts.
    """
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    # A call counts from the first month that begins after it.
    since = F.add_months(F.trunc("received_at", "month"), 1)
    events = fold_payroll_calls(calls.where("empno IS NOT NULL"), payroll).where("status = 'applied'").groupBy("empno", since.alias("month_start")).agg(
        F.max("seq").alias("seq"), F.max_by(F.struct("present", "salary"), "seq").alias("now"))
    # One row a month for each employee, so these windows stay small. A call with a lower number than an earlier month's is overruled.
    earlier = Window.partitionBy("empno").orderBy("month_start")
    events = events.withColumn("_top", F.max("seq").over(earlier.rowsBetween(Window.unboundedPreceding, -1))).where("_top IS NULL OR seq > _top")
    start = payroll.select("empno", F.struct(F.lit(True).alias("present"), "salary").alias("start"))
    changed = events.withColumn("before", F.lag("now").over(earlier)).join(start, "empno", "left").withColumn(
        "before", F.coalesce("before", "start", F.struct(F.lit(False).alias("present"), F.lit(None).cast("decimal(9,2)").alias("salary"))))
    here, there = F.col("now.present"), F.col("before.present")
    moves = changed.groupBy("month_start").agg(
        F.count_if(here & there & (F.col("now.salary") > F.col("before.salary"))).alias("raised"),
        F.count_if(here & there & (F.col("now.salary") < F.col("before.salary"))).alias("lowered"),
        F.count_if(here & ~there).alias("joined"), F.count_if(~here & there).alias("departed"))
    steps = payroll.select(F.lit(first).alias("since"), "salary", F.lit(1).alias("n"))
    for side, n in (("before", -1), ("now", 1)):
        steps = steps.unionByName(changed.where(f"{side}.present").select(F.col("month_start").alias("since"), f"{side}.salary", F.lit(n).alias("n")))
    steps = steps.groupBy("since", "salary").agg(F.sum("n").alias("n"))
    lasting = steps.select("salary", "n", F.explode(F.filter(months, lambda m: m >= F.col("since"))).alias("month_start"))
    counts = lasting.groupBy("month_start", "salary").agg(F.sum("n").alias("_c")).where("_c > 0").checkpoint()
    totals = counts.groupBy("month_start").agg(F.sum("_c").alias("employees"), F.sum(F.col("salary") * F.col("_c")).alias("salary_total"))
    medians = median_of_counts(counts, "salary", ["month_start"]).withColumnRenamed("median", "median_salary")
    out = payroll.sparkSession.range(1).select(F.explode(months).alias("month_start")).join(totals, "month_start", "left").join(medians, "month_start", "left").join(moves, "month_start", "left")
    zero = F.lit(0)
    return out.select("month_start", F.coalesce("employees", zero).cast("long").alias("employees"),
                      F.coalesce("salary_total", zero).cast("decimal(19,2)").alias("salary_total"), "median_salary",
                      *[F.coalesce(c, zero).cast("long").alias(c) for c in ("raised", "lowered", "joined", "departed")])
