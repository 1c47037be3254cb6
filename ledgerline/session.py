"""Session defaults and the shared work folder that jobs write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone must be UTC: call times are UTC instants and order
    dates are wall-clock times without a zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their outputs and cut lineage there; it must be on storage every
    executor can reach. Only a session on one machine, whose executors share
    its disk, gets a temporary folder where none is set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        base = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{shared_dir(spark)}/ledgerline/{job}/run-{uuid.uuid4().hex[:12]}"


def ship_python_code() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions used inside tasks (the pandas folds and stream state handlers)
    are pickled by value together with their module globals, so executors
    need only PySpark, pandas and pyarrow.
    """
    import ledgerline
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(ledgerline)
