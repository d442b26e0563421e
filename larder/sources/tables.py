"""Source tables stored as Parquet, one folder or file per table, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import SOURCE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` under ``root`` with its declared schema.

    Columns are matched by name, so the file may hold them in any order; the
    scan reads only the columns and row groups the query needs.
    """
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(root, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored layer table (bronze, silver or gold) by path."""
    return spark.read.parquet(path)
