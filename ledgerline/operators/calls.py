"""Measures of the call feed itself: delivery delay and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.stats import _null_safe_join, exact_median

LATE_SECONDS = 600


def delay_seconds(received: str = "received_at", requested: str = "requested_at"):
    return ((F.unix_micros(F.col(received)) - F.unix_micros(F.col(requested))) / F.lit(1e6))


def call_latency_by_routine(call_log: DataFrame) -> DataFrame:
    """Per routine: distinct calls, calls later than ten minutes, max and exact median delay.

    The median counts delays per second first and orders single values only
    within a second, so a window task sees at most a million distinct delays
    (of a second) or one row per second of the longest delay.
    """
    calls = (call_log.select("seq", "routine", "received_at", "requested_at").dropDuplicates(["seq"])
             .withColumn("delay", delay_seconds()))
    base = calls.groupBy("routine").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("delay") > LATE_SECONDS, 1)).alias("late_calls"),
        F.max("delay").alias("max_delay"))
    med = exact_median(calls, "delay", ["routine"], bucket_width=1.0)
    out = _null_safe_join(base, med.withColumnRenamed("median", "median_delay"), ["routine"], "left")
    return out.select("routine", "calls", "late_calls", "max_delay", "median_delay")


def duplicate_call_report(call_log: DataFrame) -> DataFrame:
    """Per routine: rows delivered, distinct calls and replays."""
    per_seq = call_log.groupBy("routine", "seq").agg(F.count(F.lit(1)).alias("copies"))
    return (per_seq.groupBy("routine")
            .agg(F.sum("copies").alias("delivered"), F.count(F.lit(1)).alias("calls"))
            .withColumn("replays", F.col("delivered") - F.col("calls"))
            .select("routine", "delivered", "calls", "replays"))
