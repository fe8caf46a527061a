"""The encryption key must not reach Spark's event log."""

import subprocess
import sys

from .conftest import data_dir

# The key is made up for the test.
KEY = "00112233445566778899aabbccddeeff"
JOB = """
import sys
from pyspark.sql import SparkSession
from feedflow.plans import people
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", sys.argv[1])
    .config("spark.eventLog.compress", "false").getOrCreate())
spark.conf.set(people.ENCRYPTION_KEY_CONF, sys.argv[3])
assert people.encrypted_individuals(spark, sys.argv[2]).collect()
spark.stop()
"""


def test_key_is_not_logged(tmp_path):
    # The job comes by standard input, so that the key stands in no command that Spark records.
    job = f"import sys; sys.argv = ['-', {str(tmp_path)!r}, {data_dir('sf0.001')!r}, {KEY!r}]\n{JOB}"
    subprocess.run([sys.executable, "-"], input=job, text=True, check=True, timeout=300)
    logs = [p.read_bytes() for p in tmp_path.rglob("*") if p.is_file() and not p.name.endswith(".crc")]
    assert any(b"feedflow.pii.secret" in log for log in logs)
    assert not any(KEY.encode() in log for log in logs)
