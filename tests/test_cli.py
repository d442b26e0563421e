"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from larder.__main__ import available_jobs, main


def test_cli_lists_jobs_and_writes_a_result(spark, sf001):
    runnable = available_jobs()
    assert {"gold_sales_summary", "sales_kpis", "customer_cdc_stream"} <= set(runnable)
    assert "stored" not in runnable and "publish" not in runnable
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "kpis")
    main(["sales_kpis", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 1
