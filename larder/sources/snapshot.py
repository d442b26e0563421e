"""Initial snapshots of source tables, read in parallel partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# Source tables copied by an initial snapshot.
SNAPSHOT_TABLES = ["order_history", "reviews", "customers", "menu_items", "restaurants"]


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table under ``root/<name>`` and return (table, rows, files) read back.

    Each table is copied by as many tasks as its source has read splits (file
    splits, or the range queries of a partitioned JDBC read), with no shuffle.
    """
    reports = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        reports.append(stored.select(F.input_file_name().alias("f"))
                       .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("f").alias("files"))
                       .select(F.lit(name).alias("table"), "rows", "files"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
