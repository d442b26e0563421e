"""Streams of rule-checked rows: each micro-batch stores its rows and its rule counts together.

Both are written before the micro-batch is committed, each as the batch's own
partition.  A batch that runs again after a failure replaces what it had
written, so rows and counts are complete and counted once whatever happens to
the process, and counts are current while the stream runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators.quality import all_pass, rule_counts
from larder.plans.silver import with_ingestion_timestamp
from larder.streaming.sinks import foreach_batch, table_exists, write_batch_partition

BATCH = "_batch"
ADAPTIVE = "spark.sql.adaptive.enabled"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _prepare(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Give a table without rows its columns, so that it can be read and followed from the start."""
    spark = rows.sparkSession
    if not table_exists(spark, path):
        parts = "/".join(f"{name}={NO_VALUE}" for name in [BATCH, *partition_by])
        schema = with_ingestion_timestamp(spark.createDataFrame([], rows.schema)).drop(*partition_by)
        schema.write.mode("append").parquet(f"{path}/{parts}")


def rule_counts_path(path: str) -> str:
    """Where the rule counts of the table at ``path`` are stored."""
    return f"{path}_rule_counts"


def append_checked(stream: DataFrame, rules: Mapping[str, Column], path: str, checkpoint: str,
                   partition_by: Sequence[str] = (), processing_time: str | None = None) -> StreamingQuery:
    """Append the rows passing all ``rules`` to the table at ``path``, with an ingestion time.

    How many rows were checked and how many failed each rule is stored beside it.  A
    partition that gets most of a batch is written by as many tasks as its size calls
    for.  Each stream needs a table of its own.
    """
    _prepare(stream, path, partition_by)

    def handle(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        adaptive = conf.get(ADAPTIVE)
        batch = batch.persist()  # decoded once for both tables
        try:
            conf.set(ADAPTIVE, "true")  # off within streams, but these are plain writes
            write_batch_partition(rule_counts(batch, rules), rule_counts_path(path), batch_id, BATCH)
            rows = with_ingestion_timestamp(batch.filter(all_pass(rules)))
            rows = rows.hint("rebalance", *partition_by) if partition_by else rows
            write_batch_partition(rows, path, batch_id, BATCH, partition_by)
        finally:
            conf.set(ADAPTIVE, adaptive)
            batch.unpersist()

    return foreach_batch(stream, handle, checkpoint, processing_time)


def stored_rule_counts(spark: SparkSession, datasets: Mapping[str, tuple[Mapping[str, Column], str]]) -> DataFrame:
    """(dataset, rule, checked, failed) so far, from each dataset's rules and table path; zeros before the first batch."""
    parts = []
    for dataset, (rules, path) in datasets.items():
        path = rule_counts_path(path)
        names = spark.range(1).select(F.explode(F.array(*[F.lit(name) for name in rules])).alias("rule"))
        counts = names.select("rule", F.lit(0).cast("long").alias("checked"), F.lit(0).cast("long").alias("failed"))
        if table_exists(spark, path):
            counts = counts.unionByName(spark.read.parquet(path).select("rule", "checked", "failed"))
        parts.append(counts.select(F.lit(dataset).alias("dataset"), "*"))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts.groupBy("dataset", "rule").agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
