"""Checking an audit trail against itself and the table it describes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changes import SEQ_BUCKET, pay_image
from ledgerline.operators.scan import Scan, ordered_scan, seq_bucket


def _images(payroll: DataFrame, name: str) -> DataFrame:
    return payroll.select("empno", pay_image(*map(F.col, ("empno", "salary", "bonus", "comm"))).alias(name))


def audit_gaps(trail: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Places where payroll changed without an entry in the trail.

    Each entry holds an employee's row before and after a change. The row
    before it must be the one that the employee's previous entry left, or that
    of ``before`` if there is none, and the last entry must leave the row of
    ``after``. Returns ``empno``, ``seq`` (NULL where the table itself differs
    from the last entry), ``expected`` and ``found``; a row that does not exist
    reads 'NULL'. Employees without entries are checked too.
    """
    entries = trail.select(F.regexp_extract("supplied_values", r"^EmpNO: (-?\d+)", 1).cast("long").alias("empno"), "seq",
                           F.col("current_values").alias("found"), F.col("supplied_values").alias("left_behind"))
    start, end = _images(before, "start"), _images(after, "found")
    linked = ordered_scan(entries, ["empno"], ["seq"], seq_bucket("seq", SEQ_BUCKET), [Scan("previous", "last", F.col("left_behind"))])
    inside = linked.join(start, "empno", "left").select("empno", "seq", F.coalesce("previous", "start", F.lit("NULL")).alias("expected"), "found")
    last = entries.groupBy("empno").agg(F.max_by("left_behind", "seq").alias("left_behind"))
    closing = last.join(start, "empno", "full").join(end, "empno", "full").select(
        "empno", F.lit(None).cast("long").alias("seq"), F.coalesce("left_behind", "start", F.lit("NULL")).alias("expected"),
        F.coalesce("found", F.lit("NULL")).alias("found"))
    return inside.unionByName(closing).where("expected != found")
