"""Change-feed apply, in batches and as a stream of micro-batches.

A dimension's state lives under one folder, and nothing in it is ever rewritten:

- ``base``: the snapshot it began with;
- ``changes``: the changes of every batch given to ``apply_changes``;
- ``log``: written by ``stream_changes``.  The deciding change per key is kept
  in the stream's state store (keyed lookups, so work per micro-batch follows
  the batch), and each batch appends the keys whose deciding change it saw,
  as its own partition, so a retried batch replaces only its own rows.

Every row carries its (source, lsn, seq, is_delete) order; the current
dimension is the highest row per key over all three with tombstones dropped.
So a change that is stored twice counts once, and an older change arriving in
a later batch can never revive a deleted key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators.cdc import DELETE
from larder.streaming.keyed import pick_per_key
from larder.streaming.sinks import foreach_batch, table_exists, write_batch_partition

BATCH = "_batch"

ORDER = ["_src", "_lsn", "_seq", "_del"]


def change_rows(changes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """Change-log rows in state form: order columns, keys and the values present in the log."""
    present = [c for c in value_columns if c in changes.columns and c not in keys]
    return changes.select(
        F.lit(1).alias("_src"), F.col("lsn").alias("_lsn"), F.col("seq").alias("_seq"),
        (F.col("op") == DELETE).cast("int").alias("_del"), *keys, *present)


def snapshot_rows(snapshot: DataFrame, keys: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """Snapshot rows in state form; they lose to any change of the same key."""
    present = [c for c in value_columns if c in snapshot.columns and c not in keys]
    return snapshot.select(
        F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_lsn"), F.lit(None).cast("long").alias("_seq"),
        F.lit(0).alias("_del"), *keys, *present)


def initialize_state(spark: SparkSession, state_path: str, snapshot: DataFrame, keys: Sequence[str],
                     value_columns: Sequence[str]) -> None:
    """Seed the state with the snapshot once; a state that already exists is left alone."""
    base = f"{state_path}/base"
    if not table_exists(spark, base):
        snapshot_rows(snapshot, keys, value_columns).write.mode("append").parquet(base)


def apply_changes(spark: SparkSession, state_path: str, changes: DataFrame, keys: Sequence[str],
                  value_columns: Sequence[str]) -> None:
    """Add one batch of changes to the state (a retry changes nothing more).

    New columns in the changes widen the state; rows they do not touch read NULL there.
    """
    change_rows(changes, keys, value_columns).write.mode("append").parquet(f"{state_path}/changes")


def state_rows(spark: SparkSession, state_path: str, keys: Sequence[str]) -> DataFrame:
    """The deciding row per key, tombstones included."""
    state = spark.read.parquet(f"{state_path}/base")
    for part in ("changes", "log"):
        if table_exists(spark, f"{state_path}/{part}"):
            rows = spark.read.option("mergeSchema", "true").parquet(f"{state_path}/{part}").drop(BATCH)
            state = state.unionByName(rows, allowMissingColumns=True)
    return pick_per_key(state, keys, ORDER, "max")


def current_dimension(spark: SparkSession, state_path: str, keys: Sequence[str],
                      value_columns: Sequence[str] | None = None) -> DataFrame:
    """The live rows: the deciding row per key unless it is a delete."""
    state = state_rows(spark, state_path, keys)
    values = [c for c in (value_columns or state.columns) if c in state.columns and c not in ORDER
              and c not in keys]
    return state.filter(F.col("_del") == 0).select(*keys, *values)


def stream_changes(spark: SparkSession, change_stream: DataFrame, state_path: str, checkpoint: str,
                   keys: Sequence[str], value_columns: Sequence[str], processing_time: str | None = None
                   ) -> StreamingQuery:
    """Apply a change-log stream: deciding change per key in the state store, changed keys
    appended to the log once per micro-batch."""
    rows = change_rows(change_stream, keys, value_columns)
    payload = [c for c in rows.columns if c not in keys and c not in ORDER]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*ORDER, *payload)).alias("_best"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.select(*keys, "_best.*"), f"{state_path}/log", batch_id, BATCH)

    return foreach_batch(best, handle, checkpoint, processing_time, output_mode="update")


def compact_state(spark: SparkSession, state_path: str, new_state_path: str, keys: Sequence[str]) -> None:
    """Fold a state into the base of a new state folder, tombstones kept.

    Reads then need only the new base until the stream (restarted with
    ``new_state_path``) logs again; the stream's own state store is unaffected.
    The old folder is left in place for the caller to retire.
    """
    state_rows(spark, state_path, keys).write.parquet(f"{new_state_path}/base")
