"""Salary statistics, staff lookups and call-feed measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.pay import PAY_RULE_ERROR, pay_rule_reason
from ledgerline.operators import calls as call_ops
from ledgerline.operators import staff as staff_ops
from ledgerline.operators import stats
from ledgerline.session import run_dir
from ledgerline.sources.calls import read_calls
from ledgerline.sources.tables import read_table

# Reference SQL (DuckDB dialect) for the jobs below; tests compare against it.
SALARY_MEDIAN_SQL = "SELECT CAST(median(CAST(salary AS DOUBLE)) AS DOUBLE) AS median FROM payroll"
SALARY_MEAN_SQL = "SELECT CAST(ROUND(AVG(salary), 6) AS DECIMAL(13,6)) AS mean FROM payroll"
SALARY_MODE_SQL = """
SELECT salary AS mode, COUNT(*) AS freq FROM payroll GROUP BY salary
ORDER BY freq DESC, salary ASC NULLS LAST LIMIT 1
"""
SALARY_SUMMARY_SQL = """
SELECT CAST(median(CAST(salary AS DOUBLE)) AS DOUBLE) AS median,
       (SELECT salary FROM payroll GROUP BY salary ORDER BY COUNT(*) DESC, salary ASC NULLS LAST LIMIT 1)
         AS mode,
       CAST(ROUND(AVG(salary), 6) AS DECIMAL(13,6)) AS mean,
       CASE WHEN COUNT(*) = 0 THEN 'Empty list' ELSE 'ok' END AS status
FROM payroll
"""
SALARY_MODES_SQL = """
WITH vc AS (SELECT salary, COUNT(*) AS freq FROM payroll GROUP BY salary),
     top AS (SELECT MAX(freq) AS top FROM vc),
     winners AS (SELECT salary FROM vc, top WHERE freq = top AND top > 1 AND salary IS NOT NULL)
SELECT COALESCE((SELECT string_agg(regexp_replace(
          CASE WHEN CAST(salary AS VARCHAR) LIKE '%.%'
               THEN rtrim(rtrim(CAST(salary AS VARCHAR), '0'), '.') ELSE CAST(salary AS VARCHAR) END,
          '^(-?)0\\.', '\\1.'), ', ' ORDER BY salary) FROM winners), 'No mode') AS modes
"""
SALARY_MODES_BY_EDLEVEL_SQL = """
WITH vc AS (SELECT edlevel, salary, COUNT(*) AS freq FROM payroll GROUP BY edlevel, salary),
     t AS (SELECT *, MAX(freq) OVER (PARTITION BY edlevel) AS top FROM vc)
SELECT edlevel, COALESCE(string_agg(regexp_replace(
         CASE WHEN CAST(salary AS VARCHAR) LIKE '%.%'
              THEN rtrim(rtrim(CAST(salary AS VARCHAR), '0'), '.') ELSE CAST(salary AS VARCHAR) END,
         '^(-?)0\\.', '\\1.'), ', ' ORDER BY salary)
         FILTER (WHERE freq = top AND top > 1 AND salary IS NOT NULL), 'No mode') AS modes
FROM t GROUP BY edlevel
"""
PAYROLL_STATS_BY_EDLEVEL_SQL = """
SELECT edlevel, COUNT(*) AS employees, AVG(CAST(salary AS DOUBLE)) AS mean_salary,
       median(CAST(salary AS DOUBLE)) AS median_salary, AVG(CAST(bonus AS DOUBLE)) AS mean_bonus
FROM payroll GROUP BY edlevel
"""
STAFF_PAY_BY_JOB_SQL = """
SELECT upper(trim(job)) AS job, COUNT(*) AS staff, AVG(CAST(salary AS DOUBLE)) AS mean_salary,
       median(CAST(salary AS DOUBLE)) AS median_salary, CAST(SUM(comm) AS DECIMAL(19,2)) AS comm_total,
       CAST(SUM(salary + comm) AS DECIMAL(20,2)) AS total_comp
FROM staff GROUP BY upper(trim(job))
"""
PAY_RULE_BREACHES_CURRENT_SQL = """
SELECT * FROM (
  SELECT empno, salary, bonus, comm,
         CASE WHEN salary IS NULL OR bonus IS NULL OR comm IS NULL THEN 'null_value'
              WHEN NOT bonus < 0.2 * salary THEN 'bonus'
              WHEN NOT comm < 0.25 * salary THEN 'comm'
              WHEN NOT bonus + comm < 0.4 * salary THEN 'combined' END AS reason
  FROM payroll) WHERE reason IS NOT NULL
"""
PAY_RULE_CHECK_SQL = """
SELECT seq, empno, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'pay_rule' END AS status,
       CAST(CASE WHEN reason IS NULL THEN NULL ELSE -20001 END AS INTEGER) AS error_code, reason
FROM (SELECT DISTINCT seq, empno, salary, bonus, comm,
         CASE WHEN salary IS NULL OR bonus IS NULL OR comm IS NULL THEN 'null_value'
              WHEN NOT bonus < 0.2 * salary THEN 'bonus'
              WHEN NOT comm < 0.25 * salary THEN 'comm'
              WHEN NOT bonus + comm < 0.4 * salary THEN 'combined' END AS reason
      FROM call_log WHERE routine IN ('pay_insert', 'pay_update'))
"""
TOTAL_COMPENSATION_SQL = """
SELECT c.seq, c.staff_id, CAST(s.salary + s.comm AS DECIMAL(10,2)) AS total,
       CASE WHEN s.id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       CAST(CASE WHEN s.id IS NULL THEN -20003 END AS INTEGER) AS error_code
FROM (SELECT DISTINCT seq, staff_id FROM call_log WHERE routine = 'total_cmp') c
LEFT JOIN staff s ON s.id = c.staff_id
"""
VOWEL_COUNT_SQL = """
SELECT 'name' AS column_name, CAST(COALESCE(SUM(length(regexp_replace(name, '[^AEIOUaeiou]', '', 'g'))), 0)
       AS BIGINT) AS total FROM staff
UNION ALL
SELECT 'job', CAST(COALESCE(SUM(length(regexp_replace(job, '[^AEIOUaeiou]', '', 'g'))), 0) AS BIGINT) FROM staff
"""
COMMISSION_ROW_COUNT_SQL = """
SELECT COUNT(*) AS matched FROM staff WHERE upper(job) IN ('MGR', 'CLERK', 'SALES', 'PREZ')
"""
HIRES_BY_YEAR_AND_TITLE_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, job_title, COUNT(*) AS hires
FROM employees GROUP BY 1, 2
"""
CALL_LATENCY_BY_ROUTINE_SQL = """
WITH c AS (SELECT DISTINCT seq, routine, (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS delay
           FROM call_log)
SELECT routine, COUNT(*) AS calls, COUNT(*) FILTER (WHERE delay > 600) AS late_calls,
       MAX(delay) AS max_delay, median(delay) AS median_delay
FROM c GROUP BY routine
"""
DUPLICATE_CALL_REPORT_SQL = """
SELECT routine, COUNT(*) AS delivered, COUNT(DISTINCT seq) AS calls, COUNT(*) - COUNT(DISTINCT seq) AS replays
FROM call_log GROUP BY routine
"""


def salary_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of payroll salaries."""
    return stats.salary_median(read_table(spark, data_dir, "payroll"))


def salary_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payroll salary to six decimals."""
    return stats.salary_mean(read_table(spark, data_dir, "payroll"))


def salary_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent payroll salary, smallest on ties."""
    return stats.salary_mode(read_table(spark, data_dir, "payroll"))


def salary_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every salary at the top frequency as text, or 'No mode'."""
    return stats.salary_modes(read_table(spark, data_dir, "payroll"))


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mode and mean of payroll salaries in one row."""
    return stats.salary_summary(read_table(spark, data_dir, "payroll"))


def salary_modes_by_edlevel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent salaries of every education level."""
    return stats.salary_modes_by_edlevel(read_table(spark, data_dir, "payroll"))


def payroll_stats_by_edlevel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary and bonus statistics per education level."""
    return stats.payroll_stats_by_edlevel(read_table(spark, data_dir, "payroll"))


def staff_pay_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and pay statistics per normalized job title."""
    return stats.staff_pay_by_job(read_table(spark, data_dir, "staff"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary percentiles with a rank error well under 1% of the count."""
    return stats.approx_salary_quantiles(read_table(spark, data_dir, "payroll"))


def pay_rule_breaches_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll rows that already break the pay rule, with the first broken check."""
    return stats.pay_rule_breaches(read_table(spark, data_dir, "payroll"))


def judge_pay_calls(calls: DataFrame) -> DataFrame:
    """Each supplied pay change judged on its own against the pay rule."""
    reason = pay_rule_reason("salary", "bonus", "comm")
    return calls.select(
        "seq", "empno",
        F.when(reason.isNull(), "accepted").otherwise("pay_rule").alias("status"),
        F.when(reason.isNull(), F.lit(None)).otherwise(F.lit(PAY_RULE_ERROR)).cast("int").alias("error_code"),
        reason.alias("reason"))


def pay_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pay_insert and pay_update calls into accepted and rejected outputs."""
    judged = judge_pay_calls(read_calls(spark, data_dir, ["pay_insert", "pay_update"]))
    out = run_dir(spark, "pay_rule_check")
    # Accepted and rejected calls land in separate folders (status=accepted,
    # status=pay_rule); reading the run folder back gives both.
    judged.write.partitionBy("status").parquet(out)
    # A feed without pay calls leaves no file to take the schema from.
    return spark.read.schema(judged.schema).parquet(out).select("seq", "empno", "status", "error_code", "reason")


def total_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers total_cmp calls: salary plus commission, or -20003."""
    return staff_ops.total_compensation(read_table(spark, data_dir, "staff"),
                                        read_calls(spark, data_dir, "total_cmp"))


def alternating_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers fun_name calls: the name in alternating case, or -20005."""
    return staff_ops.alternating_case_names(read_table(spark, data_dir, "staff"),
                                            read_calls(spark, data_dir, "fun_name"))


def vowel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vowels over the whole staff name and job columns."""
    return staff_ops.vowel_count(read_table(spark, data_dir, "staff"))


def commission_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows the job commission rule matches."""
    return staff_ops.commission_row_count(read_table(spark, data_dir, "staff"))


def hires_by_year_and_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees hired per calendar year and job title."""
    e = read_table(spark, data_dir, "employees")
    return (e.groupBy(F.year("hire_date").cast("int").alias("hire_year"), "job_title")
            .agg(F.count(F.lit(1)).alias("hires")))


def call_latency_by_routine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routine: calls, late calls, max and median delivery delay."""
    return call_ops.call_latency_by_routine(read_table(spark, data_dir, "call_log"))


def duplicate_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed deliveries per routine."""
    return call_ops.duplicate_call_report(read_table(spark, data_dir, "call_log"))


STAFF_VIEW = "ledgerline_staff"
PAYROLL_VIEW = "ledgerline_payroll"


def sql_function_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the routines as SQL functions and call them from one SQL query.

    One row per staff row: total_cmp and fun_name of the member (NULL for a row
    without an id, which the functions refuse), with the table-wide median,
    modes and vowel counts alongside.
    """
    from ledgerline.functions.sql_registry import register_sql_functions

    read_table(spark, data_dir, "staff").createOrReplaceTempView(STAFF_VIEW)
    read_table(spark, data_dir, "payroll").createOrReplaceTempView(PAYROLL_VIEW)
    register_sql_functions(spark, STAFF_VIEW, PAYROLL_VIEW)
    return spark.sql(f"""
        SELECT id, CASE WHEN id IS NOT NULL THEN total_cmp(id) END AS total,
               CASE WHEN id IS NOT NULL THEN fun_name(id) END AS formatted,
               my_median() AS median_salary, my_mode() AS salary_modes,
               vowel_cnt('name') AS name_vowels, vowel_cnt('JOB') AS job_vowels
        FROM {STAFF_VIEW}""")
