"""Python code inside tasks must reach workers without the package installed.

The jobs below run pandas code in tasks. They run here in a separate process
whose working folder does not hold the package, so workers cannot import it
and must receive the functions by value.
"""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "4").getOrCreate()
if not spark.conf.get("spark.checkpoint.dir", None):
    spark.conf.set("spark.checkpoint.dir", {ckpt!r})
from ledgerline.plans import changes, streams
print("raises", changes.rating_raises(spark, {data!r}).count())
print("stream", streams.stream_payroll_changes(spark, {data!r}).count())
"""


def test_task_code_runs_without_installed_package(test_data_root):
    work = tempfile.mkdtemp(prefix="ledgerline-workers-")
    code = SCRIPT.format(repo=REPO, ckpt=os.path.join(work, "ckpt"), data=os.path.join(test_data_root, "sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=work, env=env, capture_output=True, text=True,
                         timeout=900)
    assert out.returncode == 0, out.stderr[-3000:]
    assert "raises" in out.stdout and "stream" in out.stdout
