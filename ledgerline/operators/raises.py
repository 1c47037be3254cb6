"""Performance-rating raises: a sequential fold per employee.

Each call's outcome depends on the pay left by the previous applied call
(rounding happens at every step, and a refused step leaves pay unchanged), so
this fold is not associative. Calls are hash-partitioned by employee and
sorted by (empno, seq) with Spark's external sort; ``mapInPandas`` then walks
each partition's Arrow batches in order carrying only the current employee's
pay. Memory per task stays constant however many calls one employee has.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.pay import pay_values_ok
from ledgerline.session import ship_python_code

# Rating -> (salary increase, bonus increase, commission-rate factor).
RATING_RULES = {
    1: (Decimal("10000"), Decimal("300"), Decimal("1.05")),
    2: (Decimal("5000"), Decimal("200"), Decimal("1.02")),
    3: (Decimal("2000"), Decimal("0"), Decimal("1")),
}
CENT = Decimal("0.01")
MONEY_LIMIT = Decimal("10000000")
_CTX = Context(prec=60)

FOLD_SCHEMA = ("seq long, empno long, status string, old_salary decimal(9,2), old_bonus decimal(9,2), "
               "old_comm decimal(9,2), new_salary decimal(9,2), new_bonus decimal(9,2), new_comm decimal(9,2), "
               "received_at timestamp, user_name string, client_ip string, client_host string")


def to_decimal(v) -> Decimal | None:
    """A pandas cell as a decimal; any missing value as None."""
    if v is None or (not isinstance(v, Decimal) and pd.isna(v)):
        return None
    return v if isinstance(v, Decimal) else Decimal(str(v))


def raise_step(pay, rating):
    """One call against ``pay`` = (salary, bonus, comm) -> (status, new pay or None)."""
    s, b, c = pay
    if s is not None and s == 0:
        return "zero_salary", None
    if rating is None or pd.isna(rating) or int(rating) not in RATING_RULES:
        return "invalid_rating", None
    ds, db, f = RATING_RULES[int(rating)]
    ns = None if s is None else s + ds
    nb = None if b is None else b + db
    nc = None
    if c is not None and ns is not None and s is not None:
        nc = _CTX.divide(_CTX.multiply(_CTX.multiply(c, f), ns), s).quantize(CENT, rounding=ROUND_HALF_UP)
    if not pay_values_ok(ns, nb, nc):
        return "pay_rule", None
    if any(abs(v) >= MONEY_LIMIT for v in (ns, nb, nc)):
        return "overflow", None
    return "applied", (ns, nb, nc)


def _fold_batches(batches):
    current_emp, pay = None, None
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.empno != current_emp:
                current_emp = r.empno
                pay = (to_decimal(r.s0), to_decimal(r.b0), to_decimal(r.c0))
            status, new = raise_step(pay, r.rating)
            old = pay
            if new is not None:
                pay = new
            shown = new if new is not None else (None, None, None)
            out.append((r.seq, r.empno, status, *old, *shown, r.received_at, r.user_name, r.client_ip,
                        r.client_host))
        yield pd.DataFrame(out, columns=["seq", "empno", "status", "old_salary", "old_bonus", "old_comm",
                                         "new_salary", "new_bonus", "new_comm", "received_at", "user_name",
                                         "client_ip", "client_host"])


def apply_rating_raises(calls: DataFrame, payroll: DataFrame) -> DataFrame:
    """Outcome of every 'salary' call, in call order per employee.

    Returns the outcome columns plus the call context needed for auditing.
    """
    ship_python_code()
    stored = payroll.select("empno", F.col("salary").alias("s0"), F.col("bonus").alias("b0"),
                            F.col("comm").alias("c0"), F.lit(True).alias("_known"))
    base = calls.select("seq", "empno", "rating", "received_at", "user_name", "client_ip", "client_host")
    j = base.join(stored, "empno", "left")
    known = (j.filter(F.col("_known").isNotNull()).drop("_known")
             .repartition("empno").sortWithinPartitions("empno", "seq"))
    folded = known.mapInPandas(_fold_batches, FOLD_SCHEMA)
    missing = j.filter(F.col("_known").isNull()).select(
        "seq", "empno", F.lit("not_found").alias("status"),
        *[F.lit(None).cast("decimal(9,2)").alias(c) for c in
          ("old_salary", "old_bonus", "old_comm", "new_salary", "new_bonus", "new_comm")],
        "received_at", "user_name", "client_ip", "client_host")
    return folded.unionByName(missing)


def payroll_after_raises(outcomes: DataFrame, payroll: DataFrame) -> DataFrame:
    applied = outcomes.filter(F.col("status") == "applied")
    last = applied.groupBy("empno").agg(
        F.max_by(F.struct("new_salary", "new_bonus", "new_comm"), "seq").alias("w"))
    return payroll.join(last, "empno", "left").select(
        "empno", "edlevel",
        *[F.when(F.col("w").isNotNull(), F.col(f"w.new_{c}")).otherwise(F.col(c)).alias(c)
          for c in ("salary", "bonus", "comm")])
