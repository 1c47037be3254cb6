"""Merging batches of pay calls into a stored payroll history."""

import glob
import os

from pyspark.sql import functions as F

from ledgerline.operators.history import merge_history, read_history, start_history
from ledgerline.plans.changes import PAY_ROUTINES
from ledgerline.sources.calls import read_calls


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/versions/merge=*/is_current=false/*.parquet")}


def test_merge_leaves_closed_versions_alone_and_ignores_repeats(spark, tiny_dir, tmp_path):
    path = str(tmp_path / "history")
    calls = read_calls(spark, tiny_dir, PAY_ROUTINES)
    middle = calls.agg(F.avg("seq")).first()[0]
    start_history(spark.read.parquet(f"{tiny_dir}/payroll.parquet"), path)
    merge_history(spark, path, calls.where(F.col("seq") <= middle))
    closed = _files(path)
    assert closed
    merge_history(spark, path, calls.where(F.col("seq") > middle))
    once, written = sorted(map(str, read_history(spark, path).collect())), _files(path)
    assert closed.items() < written.items()
    merge_history(spark, path, calls.where(F.col("seq") > middle))
    assert sorted(map(str, read_history(spark, path).collect())) == once and _files(path) == written
