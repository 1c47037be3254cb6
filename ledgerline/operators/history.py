"""A stored history of payroll versions that grows by batches of pay calls.

``<path>/versions/merge=N`` holds what merge N wrote: the versions it closed
(``is_current=false``) and every version then open (``is_current=true``).
Closed versions are never read into a later write; the open ones of an older
merge are simply no longer read. ``<path>/merged/merge=N`` holds the highest
call applied so far and is written last, so a merge that failed half way does
not count and is written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changes import SEQ_BUCKET, apply_pay_changes
from ledgerline.operators.scan import Scan, ordered_scan, seq_bucket

VERSION = ("empno long, version int, edlevel int, salary decimal(9,2), bonus decimal(9,2), comm decimal(9,2), "
           "seq long, valid_from timestamp, valid_to timestamp, change string")
PAY_COLUMNS = ["empno", "edlevel", "salary", "bonus", "comm"]


def _write(versions: DataFrame, path: str, merge: int, last_seq: int | None) -> None:
    (versions.withColumn("is_current", F.col("valid_to").isNull()).write.mode("overwrite")
     .partitionBy("is_current").parquet(f"{path}/versions/merge={merge}"))
    versions.sparkSession.createDataFrame([(last_seq,)], "last_seq long").write.mode("overwrite").parquet(
        f"{path}/merged/merge={merge}")


def start_history(payroll: DataFrame, path: str) -> None:
    """Begin a history in the new folder ``path``: every payroll row as its open version 1."""
    _write(payroll.select(
        "empno", F.lit(1).alias("version"), *PAY_COLUMNS[1:], F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit("added").alias("change")), path, 0, None)


def _last_merge(spark: SparkSession, path: str) -> tuple[int, int | None]:
    merged = spark.read.schema("last_seq long, merge int").parquet(f"{path}/merged")
    return tuple(merged.orderBy(F.desc("merge")).first()[c] for c in ("merge", "last_seq"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions; ``change`` tells what the last merge did: kept, closed or added."""
    merge, _ = _last_merge(spark, path)
    stored = spark.read.schema(f"{VERSION}, merge int, is_current boolean").parquet(f"{path}/versions")
    valid = stored.where((F.col("merge") <= merge) & (~F.col("is_current") | (F.col("merge") == merge)))
    return valid.withColumn("change", F.when(F.col("merge") < merge, "kept").otherwise(F.col("change"))).select(
        *[c for c in valid.columns if c not in ("merge", "change")], "change")


def merge_history(spark: SparkSession, path: str, calls: DataFrame, through: int | None = None) -> None:
    """Apply pay calls that come after all merged ones; calls merged before are ignored.

    ``through`` is the last ``seq`` of the feed that the batch covers. With it, a
    batch without pay calls is a merge too, one that leaves every version as it was.
    """
    merge, last_seq = _last_merge(spark, path)
    new = calls if last_seq is None else calls.where(F.col("seq") > last_seq)
    top = new.agg(F.max("seq")).first()[0] if through is None else through
    if top is not None and (last_seq is None or top > last_seq):
        _write(_next_versions(read_history(spark, path), new), path, merge + 1, top)


def _next_versions(history: DataFrame, calls: DataFrame) -> DataFrame:
    """The versions open so far, ended where a call ended them, and those the calls add."""
    current = history.where("is_current").drop("is_current", "change")
    outcomes, _, _ = apply_pay_changes(calls, current.select(*PAY_COLUMNS))
    applied = (outcomes.where("status = 'applied'").select("seq").join(calls, "seq")
               .select("seq", "routine", "empno", "salary", "bonus", "comm", "received_at"))
    # A removed employee who comes back goes on from the last closed version's number.
    numbers = history.groupBy("empno").agg(F.max("version").alias("_base"),
                                           F.max(F.when(F.col("is_current"), F.col("edlevel"))).alias("_level"))
    events = applied.join(numbers, "empno", "left").withColumn("_back", -F.col("seq"))
    inserts, writes = (F.col("routine") == "pay_insert").cast("int"), (F.col("routine") != "pay_delete").cast("int")
    counted = ordered_scan(events, ["empno"], ["seq"], seq_bucket("seq", SEQ_BUCKET),
                           [Scan("_writes", "sum", writes), Scan("_inserts", "sum", inserts)])
    followed = ordered_scan(counted, ["empno"], ["_back"], seq_bucket("_back", SEQ_BUCKET),
                            [Scan("_next", "prev", F.col("received_at"))])
    added = followed.where("routine <> 'pay_delete'").select(
        "empno", (F.coalesce("_base", F.lit(0)) + F.col("_writes")).cast("int").alias("version"),
        F.when(F.col("_inserts") == 0, F.col("_level")).cast("int").alias("edlevel"),
        "salary", "bonus", "comm", "seq", F.col("received_at").alias("valid_from"), F.col("_next.v").alias("valid_to"),
        F.lit("added").alias("change"))
    ends = applied.groupBy("empno").agg(F.min_by("received_at", "seq").alias("_end"))
    before = current.join(ends, "empno", "left").withColumn("valid_to", F.col("_end")).withColumn(
        "change", F.when(F.col("_end").isNull(), "kept").otherwise("closed")).drop("_end")
    return before.unionByName(added)
