"""Intermediate tables on the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.session import run_folder


class Workspace:
    """Tables of one run, below ``spark.checkpoint.dir``.

    ``keep`` writes a table once and returns it as read back, so that later
    steps neither recompute it nor depend on the executors that made it.
    """

    def __init__(self, spark, name: str):
        self.spark, self.root, self._count = spark, run_folder(spark, name), 0

    def folder(self, name: str) -> str:
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        path = self.folder(name)
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
