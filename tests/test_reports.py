"""Dashboards with filters, run-log queries, cross-feed dedup and topic reports on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
from larder.plans.runlog import flow_latest_status, run_log_planning
from larder.schemas import RUN_LOG
from tests.helpers import  rows


def _log(spark, entries):
    return spark.createDataFrame(entries, RUN_LOG)


def test_run_log_skips_bad_details_and_breaks_ties(spark):
    # log events made up for the test, including truncated and missing details
    t = dt.datetime(2025, 7, 1, 12, 0, 0)
    plan = json.dumps({"planning_information": {"technique": "FULL"},
                       "flow_definition": {"output_dataset": "sales_summary"}})
    log = _log(spark, [
        ("b", t, "planning_information", "INFO", "", plan),
        ("a", t, "planning_information", "INFO", "", plan),
        ("c", t + dt.timedelta(seconds=1), "planning_information", "INFO", "", '{"planning_information": {"tech'),
        ("d", t + dt.timedelta(seconds=2), "planning_information", "INFO", "", None),
        ("e", t + dt.timedelta(seconds=3), "planning_information", "INFO", "", '{"planning_information": null}'),
    ])
    got = run_log_planning(log, k=1).collect()
    assert [r.id for r in got] == ["a"] and got[0].output_dataset == "sales_summary" and got[0].status is None
    assert json.loads(got[0].planning_information) == {"technique": "FULL"}

    progress = [("x1", t, "flow_progress", "INFO", "", json.dumps(
                    {"flow_progress": {"status": "RUNNING"}, "flow_definition": {"output_dataset": "fact_orders"}})),
                ("x2", t, "flow_progress", "INFO", "", json.dumps(
                    {"flow_progress": {"status": "COMPLETED", "metrics": {"num_output_rows": 42}},
                     "flow_definition": {"output_dataset": "fact_orders"}}))]
    latest = flow_latest_status(_log(spark, progress)).collect()
    assert [(r.output_dataset, r.status, r.num_output_rows, r.id) for r in latest] == \
        [("fact_orders", "COMPLETED", 42, "x2")]
