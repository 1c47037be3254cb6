"""Median and modes of salaries kept current while payroll changes stream in.

Neither can be updated from its old value, but both follow from how often each
salary occurs. So a micro-batch takes the old salaries of the employees that it
changed out of those counts and puts the new ones in, whatever order the calls
come in, and the statistics are read off the counts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.stats import median_of_counts, modes_of_counts
from ledgerline.streaming.jobs import PAYROLL_CHANGES, start_keyed_changes

LEVEL = ["edlevel", "salary"]
#: The counts of the payroll that the stream starts from.
BEFORE_ALL = -1


def _differences(before: DataFrame, after: DataFrame) -> dict[str, DataFrame]:
    both = before.select(*LEVEL, F.lit(-1).alias("n")).unionByName(after.select(*LEVEL, F.lit(1).alias("n")))
    return {"differences": both.groupBy(*LEVEL).agg(F.sum("n").alias("n")).where("n != 0")}


SALARY_CHANGES = replace(PAYROLL_CHANGES, compare=_differences)


def statistics_of_counts(counts: DataFrame) -> DataFrame:
    """(edlevel, employees, median_salary, modes) from how often (``n``) each level and salary occurs."""
    levels = counts.groupBy("edlevel").agg(F.sum("n").alias("employees"))
    medians = median_of_counts(counts.withColumnRenamed("n", "_c"), "salary", ["edlevel"])
    modes = modes_of_counts(counts.withColumnRenamed("n", "freq"))
    joined = levels.join(medians.withColumnRenamed("edlevel", "_m"), F.col("edlevel").eqNullSafe(F.col("_m")), "left")
    return joined.join(modes.withColumnRenamed("edlevel", "_o"), F.col("edlevel").eqNullSafe(F.col("_o")), "left").select(
        "edlevel", "employees", F.col("median").alias("median_salary"), "modes")


def start_salary_stats(spark: SparkSession, source: str, payroll: DataFrame, sink: str, checkpoint: str) -> None:
    """Applies all payroll calls that have landed and publishes each level's statistics after every micro-batch."""
    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{sink}/counts/batch={batch_id}")
        stored = spark.read.schema(counts.schema).parquet(f"{sink}/counts/batch={batch_id}")
        statistics_of_counts(stored).write.mode("overwrite").parquet(f"{sink}/statistics/batch={batch_id}")

    def follow(batch_id: int) -> None:
        old, new = (spark.read.parquet(f"{sink}/{name}").select(*LEVEL, "n") for name in (
            f"counts/batch={batch_id - 1}", f"differences/batch={batch_id}"))
        publish(old.unionByName(new).groupBy(*LEVEL).agg(F.sum("n").alias("n")).where("n != 0"), batch_id)

    publish(payroll.groupBy(*LEVEL).agg(F.count("*").alias("n")), BEFORE_ALL)
    start_keyed_changes(spark, source, payroll, SALARY_CHANGES, sink, checkpoint, follow)


def current_salary_stats(spark: SparkSession, sink: str) -> DataFrame:
    """The statistics as last published."""
    stored = spark.read.parquet(f"{sink}/statistics").withColumn("batch", F.col("batch").cast("long"))
    return stored.where(F.col("batch") == stored.agg(F.max("batch")).first()[0]).drop("batch")
