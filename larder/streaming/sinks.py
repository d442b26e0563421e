"""Stream and batch sinks of the layered tables.

Appends use the file sink, whose commit log makes each micro-batch land
exactly once across retries and restarts.  Materialized views are replaced
as a whole, or per partition when only some partitions change.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery


def append_stream(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to the Parquet table at ``path`` (exactly once, via the checkpoint)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start(path)


def foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  processing_time: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch; the handler must be idempotent per id."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=True)
    return writer.start()


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and read it back.

    Readers that are still at an older version keep its files; retiring them is
    left to the operator.
    """
    version = f"{path}/version={time.time_ns():020d}"
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version at ``path``."""
    files = spark.read.parquet(path).inputFiles()
    return spark.read.parquet(f"{path}/version={max(f.split('/version=')[-1].split('/')[0] for f in files)}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    Rows are clustered by the partition columns first, so each rewritten
    partition gets one file instead of one per upstream task.
    """
    (df.repartition(*partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_batch_partition(df: DataFrame, path: str, batch_id: int, column: str = "_batch",
                          partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as partition ``column=batch_id`` of the table at ``path``,
    further partitioned by ``partition_by``.

    A retried batch replaces its own partition and nothing else, so the write
    is idempotent per batch id.
    """
    (df.withColumn(column, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column, *partition_by).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files with a schema lie at ``path``; other read errors are raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
