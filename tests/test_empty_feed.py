"""Jobs over the call feed return an empty result where no call concerns them."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.scan import Scan, ordered_scan
from ledgerline.plans import changes, workforce


@pytest.fixture(scope="module")
def quiet_dir(spark, tiny_dir, tmp_path_factory):
    """The payroll table beside a feed whose only calls are customer lookups."""
    folder = str(tmp_path_factory.mktemp("quiet"))
    for name in ("payroll", "call_log"):
        table = spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet"))
        if name == "call_log":
            table = table.where("routine = 'find_customer'")
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [workforce.pay_rule_check, changes.payroll_change_audit, changes.pay_audit_log,
                                 changes.audit_log_filter], ids=lambda job: job.__name__)
def test_no_pay_calls(spark, quiet_dir, job):
    assert job(spark, quiet_dir).count() == 0


def test_scan_exchanges_the_data_rows_once(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = ordered_scan(rows, ["k"], ["id"], F.floor(F.col("id") / 100), [Scan("total", "sum", F.col("id"))])
        plan = out._jdf.queryExecution().executedPlan().toString()
        final = {r.id: r.total for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert final == {i: sum(range(i % 7, i + 1, 7)) for i in range(1000)}
    # The rows once, the same exchange again for their bucket summaries, and the small bucket table twice.
    assert plan.count("Exchange hashpartitioning") == 4
