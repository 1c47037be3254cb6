"""The staff and salary routines as Spark SQL functions.

``register_sql_functions`` defines temporary SQL functions over two views
(staff and payroll) so SQL users can call the routines inside queries:

    total_cmp(staff_id)  salary + comm of a staff member; an unknown id raises
                         error -20003
    fun_name(staff_id)   the member's name in alternating case; an unknown id
                         raises error -20005
    my_median()          exact median payroll salary
    my_mode()            salaries at the top frequency, or 'No mode'
    vowel_cnt(column)    vowels over the whole staff name or job column;
                         any other column raises error -20007

Parameters carry a ``p_`` prefix so they never shadow a column of the same
name inside the function body. The bodies are SQL expressions, so Catalyst
inlines them: a per-row call becomes a join, not a per-row query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_sql_functions(spark: SparkSession, staff_view: str = "staff", payroll_view: str = "payroll") -> None:
    flip = ("array_join(transform(regexp_extract_all(name, '(?s).', 0), (c, i) -> "
            "CASE WHEN i % 2 = 0 THEN (CASE WHEN char_length(upper(c)) = 1 THEN upper(c) ELSE c END) "
            "ELSE (CASE WHEN char_length(lower(c)) = 1 THEN lower(c) ELSE c END) END), '')")
    plain = ("regexp_replace(CASE WHEN CAST(v AS STRING) LIKE '%.%' THEN regexp_replace(regexp_replace("
             "CAST(v AS STRING), '0+$', ''), '\\\\.$', '') ELSE CAST(v AS STRING) END, '^(-?)0\\\\.', '$1.')")

    def of_member(value: str, error: int) -> str:
        # The value sits in a struct, so that a member's NULL differs from no member.
        return (f"coalesce((SELECT max(struct({value} AS v)) FROM {staff_view} WHERE id = p_staff_id), "
                f"raise_error(concat('{error}: no staff member ', coalesce(CAST(p_staff_id AS STRING), 'NULL')))).v")

    statements = [
        f"""CREATE OR REPLACE TEMPORARY FUNCTION total_cmp(p_staff_id BIGINT) RETURNS DECIMAL(10,2)
            RETURN {of_member("salary + comm", -20003)}""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION fun_name(p_staff_id BIGINT) RETURNS STRING
            RETURN {of_member(flip, -20005)}""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION my_median() RETURNS DOUBLE
            RETURN (
              WITH ranges AS (SELECT floor(salary / 100) AS r, count(1) AS n FROM {payroll_view}
                              WHERE salary IS NOT NULL GROUP BY 1),
                   placed AS (SELECT r, sum(n) OVER (ORDER BY r) - n AS before, n, sum(n) OVER () AS total FROM ranges),
                   middle AS (SELECT * FROM placed WHERE before < floor(total / 2) + 1
                                                     AND before + n >= floor((total + 1) / 2)),
                   ranked AS (SELECT salary, total, before + row_number() OVER (PARTITION BY r ORDER BY salary) AS k
                              FROM {payroll_view} JOIN middle ON floor(salary / 100) = r)
              SELECT CAST(avg(salary) AS DOUBLE) FROM ranked
              WHERE k BETWEEN floor((total + 1) / 2) AND floor(total / 2) + 1)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION my_mode() RETURNS STRING
            RETURN (SELECT coalesce(array_join(transform(array_sort(collect_list(salary)), v -> {plain}), ', '),
                                    'No mode')
                    FROM (SELECT salary, count(1) AS freq FROM {payroll_view} GROUP BY salary)
                    WHERE salary IS NOT NULL
                      AND freq = (SELECT max(n) FROM (SELECT count(1) AS n FROM {payroll_view} GROUP BY salary))
                      AND freq > 1)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION vowel_cnt(p_column STRING) RETURNS BIGINT
            RETURN CASE lower(p_column)
              WHEN 'name' THEN (SELECT coalesce(sum(regexp_count(name, '[AEIOUaeiou]')), 0) FROM {staff_view})
              WHEN 'job' THEN (SELECT coalesce(sum(regexp_count(job, '[AEIOUaeiou]')), 0) FROM {staff_view})
              ELSE raise_error(concat('-20007: no vowel count for column ', coalesce(p_column, 'NULL'))) END""",
    ]
    for stmt in statements:
        spark.sql(stmt)
