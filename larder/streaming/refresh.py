"""Incremental refresh of date-partitioned aggregates.

Gold aggregates hold exact distinct counts, which cannot be maintained as a
streaming aggregate: they neither add up across batches nor are they
supported on streams.  Instead, each micro-batch of new fact rows names the
dates it touches; those dates are recomputed in full from the stored facts
(a partition-pruned read) and written back with dynamic partition
overwrite.  Every other date is left untouched, a batch without rows
rewrites nothing, and a retried batch recomputes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.streaming.sinks import foreach_batch, overwrite_partitions

Aggregate = Callable[[DataFrame], DataFrame]


def refresh_partitions(spark: SparkSession, facts: DataFrame, new_rows: DataFrame, aggregate: Aggregate,
                       out_path: str, partition_col: str, prune_col: str | None = None) -> None:
    """Recompute ``aggregate`` for the partitions ``new_rows`` touch and overwrite only those.

    ``prune_col`` names a coarser storage partition of ``facts`` (such as the
    order month) that determines ``partition_col``; filtering on it lets Spark
    skip every fact partition the new rows do not touch.
    """
    scoped = touched_facts(facts, new_rows, partition_col, prune_col)
    overwrite_partitions(aggregate(scoped), out_path, [partition_col])


def touched_facts(facts: DataFrame, new_rows: DataFrame, partition_col: str,
                  prune_col: str | None = None) -> DataFrame:
    """The stored facts of the partitions ``new_rows`` touch.

    The range of touched keys, and the storage partitions (``prune_col``, such as
    months) they lie in, reach the scan as literals; a semi join keeps exactly
    the touched keys.
    """
    low, high = new_rows.agg(F.min(partition_col), F.max(partition_col)).first()
    facts = facts.filter(F.col(partition_col).between(F.lit(low), F.lit(high)))
    if prune_col:
        facts = facts.filter(F.col(prune_col).isin([r[0] for r in new_rows.select(prune_col).distinct().collect()]))
    return facts.join(new_rows.select(partition_col).distinct(), partition_col, "left_semi").select(facts.columns)


def stream_refresh(spark: SparkSession, new_fact_stream: DataFrame, read_facts: Callable[[], DataFrame],
                   aggregate: Aggregate, out_path: str, partition_col: str, checkpoint: str,
                   prune_col: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Per micro-batch of newly stored facts, refresh the partitions they touch."""
    keys = [partition_col] + ([prune_col] if prune_col else [])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*keys).distinct().persist()
        try:
            if batch.limit(1).count() > 0:
                refresh_partitions(batch.sparkSession, read_facts(), batch, aggregate, out_path, partition_col,
                                   prune_col)
        finally:
            batch.unpersist()

    return foreach_batch(new_fact_stream, handle, checkpoint, processing_time)


def hourly_revenue(facts: DataFrame) -> DataFrame:
    """Distinct orders and revenue per restaurant and UTC hour of order time, keyed by window date."""
    w = F.window("order_timestamp", "1 hour")
    agg = facts.groupBy("restaurant_id", w.alias("w")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
    return agg.select("restaurant_id", F.col("w.start").alias("window_start"), "orders", "revenue",
                      F.to_date(F.col("w.start")).alias("order_date"))
