"""Nest flat rows into arrays per key and number rows in a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def nest_sorted(df: DataFrame, keys: Sequence[str], sort_fields: Sequence[Column],
                out_fields: Sequence[str], name: str) -> DataFrame:
    """Per key, an array of structs ``out_fields`` sorted by ``sort_fields`` (repeats kept)."""
    collected = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.struct(*sort_fields).alias("k"),
                                              F.struct(*out_fields).alias("v")))).alias("_l"))
    return collected.select(*keys, F.transform("_l", lambda e: e["v"]).alias(name))


def dense_index(df: DataFrame, order: Sequence[Column], name: str = "n") -> DataFrame:
    """Number rows 0, 1, 2, ... in the given total order without a single-partition window.

    The rows are range-partitioned and sorted; each partition numbers its own
    rows, and a table of per-partition row counts (one row per partition, so
    bounded by the partition count) turns them into global positions.  Needs
    a checkpoint folder (``SparkContext.setCheckpointDir``).
    """
    # Checkpointed so that both uses below see the same partition ids.
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    return local.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.coalesce("_off", F.lit(0)) + F.col("_local")).cast("long").alias(name))
