"""Staff routines: lookups, name formatting, vowel counts and the commission rule."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import alternating_case, count_vowels

# Valid job titles (compared upper-cased, blanks kept) and their commission rates.
COMMISSION_RATES = {"MGR": Decimal("0.2"), "CLERK": Decimal("0.1"), "SALES": Decimal("0.3"),
                    "PREZ": Decimal("0.5")}
VALID_JOBS = ("SALES", "CLERK", "MGR", "PREZ")

TOTAL_NOT_FOUND = -20003
NAME_NOT_FOUND = -20005
BAD_COLUMN = -20007
HIRE_BAD_JOB = -20001
INSERT_BAD_JOB = -20002


class InvalidColumnError(ValueError):
    """Raised for a column that the vowel count does not support (code -20007)."""

    code = BAD_COLUMN


def job_is_valid(job: Column) -> Column:
    """True for a listed job in any case (blanks kept) and for NULL; never NULL."""
    return F.coalesce(F.upper(job).isin(*VALID_JOBS), F.lit(True))


def commission_rate(job: Column) -> Column:
    """The job's commission rate, NULL for other or NULL jobs."""
    up = F.upper(job)
    rate = F.lit(None).cast("decimal(2,1)")
    for j, r in COMMISSION_RATES.items():
        rate = F.when(up == j, F.lit(r)).otherwise(rate)
    return rate


def commissioned(salary: Column, job: Column) -> Column:
    """salary x rate rounded half away from zero to cents; NULL salary gives NULL."""
    return F.round(salary * commission_rate(job), 2).cast("decimal(9,2)")


def _staff_hits(staff: DataFrame, cols: list[str]) -> DataFrame:
    return staff.select(F.col("id").alias("staff_id"), *cols, F.lit(True).alias("_hit")) \
        .dropDuplicates(["staff_id"])


def total_compensation(staff: DataFrame, calls: DataFrame) -> DataFrame:
    """total_cmp: salary + comm (NULL if either is), or not_found -20003."""
    j = calls.select("seq", "staff_id").join(_staff_hits(staff, ["salary", "comm"]), "staff_id", "left")
    known = F.col("_hit").isNotNull()
    return j.select("seq", "staff_id",
                    F.when(known, F.col("salary") + F.col("comm")).cast("decimal(10,2)").alias("total"),
                    F.when(known, "found").otherwise("not_found").alias("status"),
                    F.when(known, F.lit(None)).otherwise(F.lit(TOTAL_NOT_FOUND)).cast("int").alias("error_code"))


def alternating_case_names(staff: DataFrame, calls: DataFrame) -> DataFrame:
    """fun_name: the name in alternating case starting upper, or not_found -20005."""
    j = calls.select("seq", "staff_id").join(_staff_hits(staff, ["name"]), "staff_id", "left")
    known = F.col("_hit").isNotNull()
    return j.select("seq", "staff_id",
                    F.when(known, alternating_case(F.col("name"))).alias("formatted"),
                    F.when(known, "found").otherwise("not_found").alias("status"),
                    F.when(known, F.lit(None)).otherwise(F.lit(NAME_NOT_FOUND)).cast("int").alias("error_code"))


def vowel_count(staff: DataFrame, columns=("name", "job")) -> DataFrame:
    """Vowels over whole staff columns, one row per requested column.

    Only name and job (any case) may be asked for; anything else raises
    ``InvalidColumnError`` before any work runs.
    """
    chosen = []
    for c in columns:
        if c is None or c.lower() not in ("name", "job"):
            raise InvalidColumnError(f"{c!r}: vowel count supports name or job only (code {BAD_COLUMN})")
        chosen.append(c.lower())
    totals = staff.agg(*[F.coalesce(F.sum(count_vowels(F.col(c))), F.lit(0)).cast("long").alias(c)
                         for c in chosen])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("total")) for c in chosen])
    return totals.select(F.explode(stacked).alias("r")).select("r.column_name", "r.total")


def commission_row_count(staff: DataFrame) -> DataFrame:
    """Staff rows the commission rule matches, changed or not."""
    return staff.agg(F.count_if(commission_rate(F.col("job")).isNotNull()).alias("matched"))
