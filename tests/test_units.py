"""Operator-level checks on small rows built here, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.text import alternating_case, plain_number, two_decimals
from ledgerline.operators.scan import Scan, ordered_scan, seq_bucket


def test_plain_number_and_two_decimals(spark):
    vals = ["50000.00", "12.50", "0.50", "-0.25", "0.00", "100.10", "7"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "v decimal(9,2)")
    got = [tuple(r) for r in df.select(plain_number(F.col("v")), two_decimals(F.col("v"))).collect()]
    assert got == [("50000", "50000.00"), ("12.5", "12.50"), (".5", "0.50"), ("-.25", "-0.25"), ("0", "0.00"),
                   ("100.1", "100.10"), ("7", "7.00")]


def test_alternating_case_counts_code_points(spark):
    # Names made up for the test: ASCII, a blank-led name, CJK, a sharp s and an astral character.
    names = ["Ada Byrne", " ada", "naïve ünïcode", "東京 タワー", "straße", "a\U0001F600b", "", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(alternating_case(F.col("name"))).collect()]
    assert got[0] == "AdA ByRnE"
    assert got[1] == " aDa"
    assert got[2] == "NaÏvE ÜnÏcOdE"
    assert got[3] == "東京 タワー"
    assert got[4] == "StRaße"
    assert got[5] == "A\U0001F600B"
    assert got[6] == "" and got[7] is None
    for n, g in zip(names, got):
        if n is not None:
            assert len(g) == len(n)


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_ordered_scan_equals_plain_window(spark, width):
    # A hot key (k=1) holding most rows, a NULL key, NULL values and gaps in seq.
    rows = [(1 if i % 5 else (None if i % 7 == 0 else 2), i * 3, None if i % 4 == 0 else Decimal(i % 9))
            for i in range(200)]
    df = spark.createDataFrame(rows, "k int, seq long, v decimal(9,2)")
    scans = [Scan("s", "sum", F.col("v")), Scan("n", "count"), Scan("m", "max", F.col("v")),
             Scan("l", "last", F.col("v")), Scan("p", "prev", F.col("v"))]
    got = ordered_scan(df, ["k"], ["seq"], seq_bucket("seq", width), scans)
    w = Window.partitionBy("k").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ref = df.select("k", "seq", "v",
                    F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("s"),
                    F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
                    F.max("v").over(before).alias("m"),
                    F.last("v", ignorenulls=True).over(before).alias("l"),
                    F.lag(F.struct(F.col("v").alias("v"))).over(w).alias("p"))
    a = sorted((tuple(r) for r in got.collect()), key=lambda r: r[1])
    b = sorted((tuple(r) for r in ref.collect()), key=lambda r: r[1])
    assert a == b


def test_numbering_is_gap_free_and_partition_independent(spark):
    from ledgerline.operators.tables import number_in_seq_order

    df = spark.createDataFrame([(s,) for s in range(5, 100000, 7)], "seq long")
    for parts in (1, 13):
        got = number_in_seq_order(df.repartition(parts)).orderBy("seq").collect()
        assert [r["ordinal"] for r in got] == list(range(1, len(got) + 1))


def test_clean_load_is_published(spark, tmp_path):
    import datetime as dt2
    import glob
    import os

    from ledgerline.plans.integrity import load_validate_publish
    from ledgerline.schema import SPECS

    # One consistent row per table, made up for the test: every key, required value and reference holds.
    rows = {
        "regions": [(1, "Europe")],
        "countries": [("DE", "Germany", 1)],
        "warehouses": [(7, "North", "1 Main St", "01067", "Dresden", None, "DE")],
        "products": [(5, "Widget (large)", None, Decimal("1.00"), Decimal("2.00"), 1)],
        "inventories": [(5, 7, 10)],
        "customers": [(3, "Acme, Inc.", None, None, Decimal("100.00"))],
        "employees": [(56, "Ann", "Lee", "ann@example.invalid", "555", dt2.datetime(2020, 1, 1), None, "Boss")],
        "customer_orders": [(9, 3, "Shipped", 56, dt2.datetime(2024, 5, 1))],
        "order_items": [(9, 1, 5, Decimal("2.00"), Decimal("2.00"))],
        "payroll": [(10, 16, Decimal("1000.00"), Decimal("10.00"), Decimal("10.00"))],
        "staff": [(10, "Bo", "Clerk", Decimal("900.00"), None, 90, 1)],
    }
    d = str(tmp_path / "tables")
    for name, data in rows.items():
        spark.createDataFrame(data, SPECS[name].schema()).write.parquet(f"{d}/{name}.parquet")
    report = load_validate_publish(spark, d).collect()
    assert report and all(r["violations"] == 0 and r["published"] for r in report)
    base = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    published = glob.glob(os.path.join(base, "ledgerline", "load_validate_publish", "run-*", "published", "*"))
    assert {os.path.basename(p) for p in published} >= set(rows)
