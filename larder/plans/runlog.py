"""Queries over the pipeline run log (timestamped events with JSON details).

Details are parsed once with ``try_parse_json``: malformed or truncated JSON
gives NULL, so such events are never chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.functions.parsing import starts_json


def _details(run_log: DataFrame) -> DataFrame:
    v = F.expr("try_parse_json(details)")
    is_object = starts_json("details", "{")
    return run_log.withColumn("_d", F.when(is_object, v))


def _get(path: str, type_: str):
    return F.expr(f"try_variant_get(_d, '{path}', '{type_}')")


def run_log_planning(run_log: DataFrame, k: int = 10) -> DataFrame:
    """The latest k events carrying planning information (ties to the smaller id)."""
    planning = F.expr("variant_get(_d, '$.planning_information')")
    events = _details(run_log).withColumn("_p", planning).filter(
        F.col("_p").isNotNull() & ~F.expr("is_variant_null(_p)"))
    top = events.orderBy(F.desc("timestamp"), F.asc("id")).limit(k)
    return top.select(
        "id", "timestamp",
        _get("$.flow_definition.output_dataset", "string").alias("output_dataset"),
        _get("$.flow_progress.status", "string").alias("status"),
        F.get_json_object("details", "$.planning_information").alias("planning_information"),
    )


def flow_latest_status(run_log: DataFrame) -> DataFrame:
    """Per output dataset, the status and output row count of its latest report
    (ties to the larger id)."""
    events = _details(run_log).select(
        "id", "timestamp",
        _get("$.flow_definition.output_dataset", "string").alias("output_dataset"),
        _get("$.flow_progress.status", "string").alias("status"),
        _get("$.flow_progress.metrics.num_output_rows", "bigint").alias("num_output_rows"),
    ).filter(F.col("output_dataset").isNotNull() & F.col("status").isNotNull())
    latest = events.groupBy("output_dataset").agg(
        F.max(F.struct("timestamp", "id", "status", "num_output_rows")).alias("r"))
    return latest.select("output_dataset", "r.status", "r.num_output_rows", "r.id", "r.timestamp")
