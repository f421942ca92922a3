"""The command-line runner lists every job and writes a result as a new Parquet table."""

from __future__ import annotations

import os
import tempfile

from orderlens import __main__ as cli
from orderlens import jobs


def test_every_job_is_available():
    names = set(cli.available())
    assert {"executive_kpi", "upsert_order_items", "customer_order_ranks", "scan_table"} <= names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_writes_result_table(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="orderlens-cli-"), "status_revenue")
    cli.main(["revenue_by_status", sf_small, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["delivery_status", "revenue"]
    assert written.count() == jobs.revenue_by_status(spark, sf_small).count()
