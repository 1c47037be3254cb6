"""Ordered scans per key that stay parallel when one key is very hot.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a key holding a third of the data would serialize the job. Here each
key is split further into ranges of the ordering column ("buckets"):

1. the window runs per (key, bucket), which is bounded by the bucket width;
2. a small summary per (key, bucket) carries each bucket's contribution;
3. a window over the summaries (one row per bucket, not per data row) gives
   each bucket its carry-in from all earlier buckets of the key;
4. carry-ins are joined back on (key, bucket), whose partitioning the data side
   already has after step 1.

Every supported scan is associative, so the split result equals the plain
window. The bucket must not decrease along the order (for example ``seq``
divided by a width, or a day number of a timestamp).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEFORE = (Window.unboundedPreceding, -1)
THROUGH = (Window.unboundedPreceding, 0)


@dataclass(frozen=True)
class Scan:
    """One output column of an ordered scan.

    kind:
      ``sum``   running sum of ``value`` through this row (NULLs count as 0)
      ``count`` running count of rows through this row (``value`` unused)
      ``max``   maximum non-NULL ``value`` over strictly earlier rows
      ``last``  last non-NULL ``value`` over strictly earlier rows
      ``prev``  the immediately preceding row's ``value`` boxed as struct ``v``;
                NULL when there is no preceding row (a NULL value gives {v: NULL})
    """

    name: str
    kind: str
    value: Column | None = None


def seq_bucket(col: Column | str, width: int = 1 << 16) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("long")


def time_bucket(col: Column | str, seconds: int = 86400) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("long")


def _filler(kind: T.DataType) -> Column:
    """Some value of a type, to stand where a key is NULL."""
    if isinstance(kind, T.StringType):
        return F.lit("")
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01").cast(kind)
    return F.lit(0).cast(kind)


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                 scans: list[Scan]) -> DataFrame:
    """Add one column per ``Scan``, computed per key in ``order``.

    ``order`` must be a total order within a key. ``keys`` may be empty for a
    scan over the whole table; the summary window then runs over the bucket
    table only, never over the data rows.
    """
    b = "_scan_bucket"
    data = df.withColumn(b, bucket)
    # NULL is a key like any other. Each key becomes a value without NULL and a
    # flag, so that the carry-in join can use plain equality on the very columns
    # the window partitions by, and the data rows are exchanged only once.
    part = []
    for i, name in enumerate([*keys, b]):
        kind = data.schema[name].dataType
        data = data.withColumn(f"_key{i}", F.coalesce(F.col(name), _filler(kind))).withColumn(f"_null{i}", F.col(name).isNull())
        part += [f"_key{i}", f"_null{i}"]
    ordering = [F.col(c) for c in order]
    w_rows = Window.partitionBy(*part).orderBy(*ordering)
    order_struct = F.struct(*ordering)

    # Each bucket's summary is read off the windowed row that is last in the
    # bucket, so the summary aggregate sits on the window output: both branches
    # share one exchange, and the input is computed once.
    def at_last(expr: Column) -> Column:
        return F.max_by(expr, order_struct)

    within, summary, carry, combine = [], [], [], []
    for i, s in enumerate(scans):
        w_in, s_col, c_col = f"_in{i}", f"_sum{i}", f"_carry{i}"
        if s.kind == "sum":
            within.append(F.sum(s.value).over(w_rows.rowsBetween(*THROUGH)).alias(w_in))
            summary.append(at_last(F.col(w_in)).alias(s_col))
            carry.append((c_col, lambda col, w: F.sum(col).over(w.rowsBetween(*BEFORE))))
            combine.append((s.name, lambda a, c: F.coalesce(a, F.lit(0)) + F.coalesce(c, F.lit(0))))
        elif s.kind == "count":
            within.append(F.count(F.lit(1)).over(w_rows.rowsBetween(*THROUGH)).alias(w_in))
            summary.append(at_last(F.col(w_in)).alias(s_col))
            carry.append((c_col, lambda col, w: F.sum(col).over(w.rowsBetween(*BEFORE))))
            combine.append((s.name, lambda a, c: a + F.coalesce(c, F.lit(0))))
        elif s.kind == "max":
            within.append(F.max(s.value).over(w_rows.rowsBetween(*BEFORE)).alias(w_in))
            summary.append(F.greatest(at_last(F.col(w_in)), at_last(s.value)).alias(s_col))
            carry.append((c_col, lambda col, w: F.max(col).over(w.rowsBetween(*BEFORE))))
            combine.append((s.name, lambda a, c: F.greatest(a, c)))
        elif s.kind == "last":
            within.append(F.last(s.value, ignorenulls=True).over(w_rows.rowsBetween(*BEFORE)).alias(w_in))
            summary.append(F.coalesce(at_last(s.value), at_last(F.col(w_in))).alias(s_col))
            carry.append((c_col, lambda col, w: F.last(col, ignorenulls=True).over(w.rowsBetween(*BEFORE))))
            combine.append((s.name, lambda a, c: F.coalesce(a, c)))
        elif s.kind == "prev":
            boxed = F.struct(s.value.alias("v"))
            within.append(F.lag(boxed).over(w_rows).alias(w_in))
            summary.append(at_last(F.struct(boxed.alias("box"), F.col(w_in).alias("prev")))["box"].alias(s_col))
            carry.append((c_col, lambda col, w: F.lag(col).over(w)))
            combine.append((s.name, lambda a, c: F.coalesce(a, c)))
        else:
            raise ValueError(f"unknown scan kind {s.kind!r}")

    data = data.select("*", *within)
    buckets = data.groupBy(*part).agg(*summary) if summary else None
    by_bucket = [F.col(part[-1]).desc(), F.col(part[-2])]
    w_b = Window.partitionBy(*part[:-2]).orderBy(*by_bucket) if keys else Window.orderBy(*by_bucket)
    buckets = buckets.select(*part, *[fn(F.col(f"_sum{i}"), w_b).alias(name)
                                      for i, (name, fn) in enumerate(carry)])
    carry_cols = [c for c in buckets.columns if c not in part]
    renamed = buckets.select(*[F.col(c).alias(f"_bk{i}") for i, c in enumerate(part)], *carry_cols)
    cond = [F.col(c) == F.col(f"_bk{i}") for i, c in enumerate(part)]
    joined = data.join(renamed, cond, "left")
    out = joined.select(*df.columns, *[
        fn(F.col(f"_in{i}"), F.col(f"_carry{i}")).alias(name)
        for i, (name, fn) in enumerate(combine)])
    return out
