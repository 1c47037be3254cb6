"""Salary statistics: exact median, mean, mode(s), approximate quantiles.

The exact median never gathers a column into one task. Values are counted
per distinct value (a hash aggregate with a map-side pass), cumulative counts
come from ``ordered_scan`` over value-range buckets, and the middle ranks are
picked by filtering. Whole-table totals that feed a filter are small scalar
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import plain_number
from ledgerline.operators.scan import Scan, ordered_scan


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    if not keys:
        raise ValueError("keys required")
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, how)
    return joined.select(*[left[k] for k in keys],
                         *[left[c] for c in left.columns if c not in keys],
                         *[right[c] for c in right.columns if c not in keys])


def exact_median(df: DataFrame, value: str, keys: list[str] | None = None,
                 bucket_width: float = 100.0) -> DataFrame:
    """Exact median of the non-NULL ``value`` per group of ``keys`` (as a double).

    Even counts give the mean of the two middle values. Groups with no non-NULL
    value are absent from the result. ``bucket_width`` is the value range one
    scan bucket covers; it bounds the rows a single window task sees.
    """
    keys = list(keys or [])
    return median_of_counts(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")), value, keys, bucket_width)


def median_of_counts(counts: DataFrame, value: str, keys: list[str], bucket_width: float = 100.0) -> DataFrame:
    """``exact_median`` from a table of values that occur ``_c`` times each."""
    v = F.col(value)
    vc = counts.filter(v.isNotNull())
    bucket = F.floor(v / F.lit(bucket_width)).cast("long")
    scanned = ordered_scan(vc, keys, [value], bucket, [Scan("_cum", "sum", F.col("_c"))])
    if keys:
        totals = vc.groupBy(*keys).agg(F.sum("_c").alias("_n"))
        scanned = _null_safe_join(scanned, totals, keys)
        n = F.col("_n")
    else:
        total = vc.agg(F.sum("_c")).first()[0] or 0
        n = F.lit(total)
    k1 = F.floor((n + 1) / 2)
    k2 = F.floor(n / 2) + 1
    before = F.col("_cum") - F.col("_c")

    def covers(k: Column) -> Column:
        return (before < k) & (F.col("_cum") >= k)

    picked = scanned.filter(covers(k1) | covers(k2))
    agg = [((F.max(F.when(covers(k1), v)) + F.max(F.when(covers(k2), v))) / F.lit(2))
           .cast("double").alias("median")]
    if keys:
        return picked.groupBy(*keys).agg(*agg)
    return picked.agg(*agg)


def salary_median(payroll: DataFrame) -> DataFrame:
    """One row: the exact median salary, NULL when there is none."""
    med = exact_median(payroll, "salary")
    return med.select(F.col("median"))


def salary_mean(payroll: DataFrame) -> DataFrame:
    return payroll.agg(F.avg("salary").cast("decimal(13,6)").alias("mean"))


def _mode_order(count: Column, value: Column) -> Column:
    """Sort key: larger group first; on a tie a non-NULL value beats NULL, then smaller value."""
    return F.struct((-count).alias("a"), value.isNull().alias("b"), value.alias("c"))


def salary_mode(payroll: DataFrame) -> DataFrame:
    """Most frequent salary and its frequency; empty payroll gives no row."""
    vc = payroll.groupBy("salary").agg(F.count(F.lit(1)).alias("freq"))
    return (vc.orderBy(F.desc("freq"), F.asc_nulls_last("salary")).limit(1)
            .select(F.col("salary").cast("decimal(9,2)").alias("mode"), "freq"))


def salary_modes(payroll: DataFrame) -> DataFrame:
    """All salaries at the top frequency (if above 1), ascending, joined by ', '."""
    vc = payroll.groupBy("salary").agg(F.count(F.lit(1)).alias("freq"))
    top = vc.agg(F.max("freq").alias("top"))
    winners = vc.join(top, vc["freq"] == top["top"], "inner").filter(
        (F.col("top") > 1) & F.col("salary").isNotNull())
    listed = winners.agg(F.array_sort(F.collect_list("salary")).alias("vals"))
    text = F.array_join(F.transform("vals", lambda x: plain_number(x)), ", ")
    return listed.select(F.when(F.size("vals") > 0, text).otherwise(F.lit("No mode")).alias("modes"))


def salary_modes_by_edlevel(payroll: DataFrame) -> DataFrame:
    """``salary_modes`` within each education level, rows without a level being one of their own."""
    return modes_of_counts(payroll.groupBy("edlevel", "salary").agg(F.count(F.lit(1)).alias("freq")))


def modes_of_counts(counts: DataFrame) -> DataFrame:
    """``salary_modes_by_edlevel`` from a table of salaries that occur ``freq`` times each."""
    top = counts.groupBy(F.col("edlevel").alias("level")).agg(F.max("freq").alias("top"))
    mode = F.when((F.col("freq") == F.col("top")) & (F.col("top") > 1), F.col("salary"))
    joined = counts.join(top, F.col("edlevel").eqNullSafe(F.col("level")))
    listed = joined.groupBy("edlevel").agg(F.array_sort(F.collect_list(mode)).alias("vals"))
    text = F.array_join(F.transform("vals", lambda x: plain_number(x)), ", ")
    return listed.select("edlevel", F.when(F.size("vals") > 0, text).otherwise("No mode").alias("modes"))


def salary_summary(payroll: DataFrame) -> DataFrame:
    """Median, mode and mean in one row; status 'Empty list' for an empty table.

    Mode, mean and row count come from one pass over the value-count table;
    the median reuses it through ``exact_median``.
    """
    vc = payroll.groupBy("salary").agg(F.count(F.lit(1)).alias("_c"))
    s = F.col("salary")
    nonnull = F.when(s.isNotNull(), F.col("_c"))
    summary = vc.agg(
        F.sum("_c").alias("_rows"),
        F.min_by(s, _mode_order(F.col("_c"), s)).alias("mode"),
        (F.sum(s * F.col("_c")) / F.sum(nonnull)).cast("decimal(13,6)").alias("mean"),
    ).first()
    rows = summary["_rows"] or 0
    median = exact_median(payroll, "salary")
    status = "ok" if rows > 0 else "Empty list"
    return median.select(
        F.col("median").alias("median"),
        F.lit(summary["mode"]).cast("decimal(9,2)").alias("mode"),
        F.lit(summary["mean"]).cast("decimal(13,6)").alias("mean"),
        F.lit(status).alias("status"))


def grouped_pay_stats(df: DataFrame, group: Column, group_name: str, extra: list[Column]) -> DataFrame:
    """Per group: row count, mean and exact median salary, plus ``extra`` aggregates."""
    g = df.withColumn(group_name, group)
    base = g.groupBy(group_name).agg(F.count(F.lit(1)).alias("_rows"),
                                     F.avg("salary").cast("double").alias("mean_salary"), *extra)
    med = exact_median(g, "salary", [group_name])
    return _null_safe_join(base, med.withColumnRenamed("median", "median_salary"), [group_name], "left")


def payroll_stats_by_edlevel(payroll: DataFrame) -> DataFrame:
    out = grouped_pay_stats(payroll, F.col("edlevel"), "edlevel",
                            [F.avg("bonus").cast("double").alias("mean_bonus")])
    return out.select("edlevel", F.col("_rows").alias("employees"), "mean_salary", "median_salary",
                      "mean_bonus")


def staff_pay_by_job(staff: DataFrame) -> DataFrame:
    both = F.col("salary").isNotNull() & F.col("comm").isNotNull()
    out = grouped_pay_stats(staff, F.upper(F.trim(F.col("job"))), "job_group", [
        F.sum("comm").cast("decimal(19,2)").alias("comm_total"),
        F.sum(F.when(both, F.col("salary") + F.col("comm"))).cast("decimal(20,2)").alias("total_comp")])
    return out.select(F.col("job_group").alias("job"), F.col("_rows").alias("staff"), "mean_salary",
                      "median_salary", "comm_total", "total_comp")


SALARY_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_salary_quantiles(payroll: DataFrame, qs=SALARY_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Salary percentiles with rank error at most 1/accuracy of the count.

    ``percentile_approx`` merges fixed-size summaries from every task, so the
    memory per task does not grow with the table.
    """
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    est = payroll.agg(F.percentile_approx("salary", q_arr, accuracy).alias("v"))
    pairs = est.select(F.explode(F.transform(q_arr, lambda q, i: F.struct(q.alias("q"), F.col("v")[i].alias("s"))))
                       .alias("p"))
    return pairs.select(F.col("p.q").alias("q"), F.col("p.s").cast("decimal(9,2)").alias("salary"))


def pay_rule_breaches(payroll: DataFrame) -> DataFrame:
    from ledgerline.functions.pay import pay_rule_reason

    r = pay_rule_reason("salary", "bonus", "comm")
    return payroll.select("empno", "salary", "bonus", "comm", r.alias("reason")).filter(
        F.col("reason").isNotNull())
