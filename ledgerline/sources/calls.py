"""The call feed: one row per routine call, delivered at least once.

A replayed delivery repeats an earlier row exactly (same ``seq``, same
content), so a call is identified by ``seq`` alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table


def distinct_calls(call_log: DataFrame, routines: str | Iterable[str]) -> DataFrame:
    """Calls of the given routines, each replayed delivery counted once.

    The routine filter reaches the Parquet scan; the de-duplication is a hash
    aggregate on ``seq`` whose map-side pass collapses copies before the shuffle.
    """
    if isinstance(routines, str):
        routines = [routines]
    routines = list(routines)
    cond = F.col("routine") == routines[0] if len(routines) == 1 else F.col("routine").isin(routines)
    return call_log.filter(cond).dropDuplicates(["seq"])


def read_calls(spark: SparkSession, data_dir: str, routines: str | Iterable[str]) -> DataFrame:
    return distinct_calls(read_table(spark, data_dir, "call_log"), routines)
