"""Reading the call feed as a stream, and replaying a stored feed into files.

Every landed call carries ``arrival``, its position in the feed, as a message
broker's offset would: files of one delivery can then be written and read in
parallel without losing the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import CALL_LOG_SCHEMA

FEED_SCHEMA = T.StructType([*CALL_LOG_SCHEMA.fields, T.StructField("arrival", T.LongType())])


def in_stored_order(calls: DataFrame) -> DataFrame:
    """Adds ``arrival``: the row's position over the table's files in name order, from 0.

    ``calls`` must be read straight from Parquet files. Only one count per file
    is ordered in one place, never the rows.
    """
    rows = calls.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = F.sum("count").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    files = rows.groupBy("_file").count().select("_file", F.coalesce(before, F.lit(0)).alias("_before"))
    return rows.join(files, "_file").withColumn("arrival", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


class FeedReplay:
    """Lands a stored feed into ``folder`` in ``slices`` deliveries, in stored order.

    A stream started between two deliveries sees the feed as it arrives.
    """

    def __init__(self, calls: DataFrame, folder: str, slices: int = 2):
        self.folder = folder
        self.slices = slices
        self._rows = in_stored_order(calls)
        self._total = calls.count()

    def land(self, number: int) -> None:
        """Write delivery ``number`` (from 0), in parallel."""
        first, end = (self._total * n // self.slices for n in (number, number + 1))
        part = self._rows.where((F.col("arrival") >= first) & (F.col("arrival") < end))
        part.write.parquet(f"{self.folder}/slice-{number:05d}")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed feed as a stream; a micro-batch takes all deliveries that have landed."""
    return spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
