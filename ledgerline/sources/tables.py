"""Reading the stored tables.

``read_table`` reads one Parquet table lazily, so Catalyst prunes columns and
pushes filters into the scan. ``typed_scan`` additionally enforces the declared
column order and types and maps the empty string to NULL, as the source
database stores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import SPECS, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table as it is.

    The tables mix UTC instants (call times) with zone-less wall-clock times
    (order and hire dates); every job reads and converts them in UTC, so the
    session time zone is pinned to UTC here.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(data_dir, name))


def empty_to_null(col: Column) -> Column:
    """The source database stores '' as NULL; any other string is kept byte for byte."""
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` to the declared columns, in order, with declared types.

    Decimals round half away from zero to their scale on the cast; strings map
    '' to NULL. A column missing from the input becomes a typed NULL.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in spec.columns:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        col = F.col(name)
        if isinstance(dtype, T.StringType):
            col = empty_to_null(col.cast(dtype))
        else:
            col = col.cast(dtype)
        cols.append(col.alias(name))
    return df.select(*cols)


def typed_scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a declared table in declared column order and types."""
    return conform(read_table(spark, data_dir, name), SPECS[name])
