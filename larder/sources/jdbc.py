"""Partitioned JDBC snapshot reads from the source database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a source table over JDBC, split into ``num_partitions`` range queries on a
    numeric, date or timestamp column so executors read in parallel.  Credentials come
    from ``properties`` (for example filled from the job's configuration), never code."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
