import pytest

from ledgerline.plans import workforce as plans


def test_sql_functions_equal_dataframe_jobs(spark, small_dir):
    got = plans.sql_function_registry(spark, small_dir)
    rows = got.collect()
    staff = spark.read.parquet(f"{small_dir}/staff.parquet")
    assert len(rows) == staff.count()
    median = plans.salary_median(spark, small_dir).first()["median"]
    modes = plans.salary_modes(spark, small_dir).first()["modes"]
    vowels = {r["column_name"]: r["total"] for r in plans.vowel_count(spark, small_dir).collect()}
    from ledgerline.functions.text import alternating_case
    from pyspark.sql import functions as F

    expected = {r["id"]: (r["total"], r["formatted"]) for r in staff.select(
        "id", (F.col("salary") + F.col("comm")).alias("total"),
        alternating_case(F.col("name")).alias("formatted")).collect()}
    for r in rows:
        assert (r["total"], r["formatted"]) == expected[r["id"]]
        assert abs(r["median_salary"] - median) < 1e-9
        assert r["salary_modes"] == modes
        assert r["name_vowels"] == vowels["name"] and r["job_vowels"] == vowels["job"]


def test_vowel_count_rejects_other_columns(spark, small_dir):
    plans.sql_function_registry(spark, small_dir)
    with pytest.raises(Exception, match="-20007"):
        spark.sql("SELECT vowel_cnt('salary')").collect()


@pytest.mark.parametrize("call,code", [("total_cmp", "-20003"), ("fun_name", "-20005")])
def test_unknown_staff_member_raises(spark, small_dir, call, code):
    plans.sql_function_registry(spark, small_dir)
    with pytest.raises(Exception, match=code):
        spark.sql(f"SELECT {call}(-1)").collect()
