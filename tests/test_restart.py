"""Streams that go on in another process, after their input files have moved."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F
from starmart.sources import TableStore
from tests.compare import diff

RUN = """
import sys
from starmart import jobs
from starmart.session import build_session
data_dir, warehouse, out = sys.argv[1:]
spark = build_session(master="local[4]", warehouse_dir=warehouse)
for name in ("stream_sales_exports", "stream_daily_revenue", "stream_export_file_counts", "late_row_watermark_revenue"):
    getattr(jobs, name)(spark, data_dir).write.parquet(f"{out}/{name}")
"""


def run(data_dir: str, warehouse: str, out: str) -> None:
    subprocess.run([sys.executable, "-c", RUN, data_dir, warehouse, out], check=True, cwd=os.path.dirname(os.path.dirname(__file__)))


def test_a_failed_write_leaves_the_old_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    store.replace(spark.range(3), "kept")
    broken = spark.range(8).select(F.when(F.col("id") > 6, F.raise_error(F.lit("stop"))).otherwise(F.col("id").cast("string")).alias("id"))
    try:
        store.replace(broken, "kept")
    except Exception as error:
        assert "stop" in str(error)
    else:
        raise AssertionError("the write should fail")
    assert store.read("kept").count() == spark.table("default.kept").count() == 3
    store.replace(store.read("kept").union(spark.range(2)), "kept")  # computed from itself
    assert store.read("kept").count() == spark.table("default.kept").count() == 5
