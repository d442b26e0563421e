"""Searches of a stated set of query vectors against all rows, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from larder.llm.storage import Workspace


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vec) of rows whose vector is there and has only finite components."""
    rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vec"))
    bad = F.exists("vec", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col("id").isNotNull() & (F.size("vec") > 0) & ~F.coalesce(bad, F.lit(True)))


def search_blocks(vectors: DataFrame, queries: DataFrame, nearest: Callable, k: int, score_type: str,
                  block_rows: int, query_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` best of the other ``vectors``.

    Both are (id, vec).  Rows are dealt by a hash into blocks of about
    ``block_rows`` and the queries into blocks of ``query_rows``; each pair of
    blocks is one group, searched by ``nearest(vectors, queries, k)`` with
    matrices in and (query row, vector row, score) arrays out.  Equal scores go
    to the smaller id.

    Equal vectors have equal scores, so of each distinct vector only the k + 1
    smallest ids are searched, and equal queries are searched once.  Vectors are
    only compared with vectors of the same length.
    """
    work = Workspace(vectors.sparkSession, "vector-search")
    same = Window.partitionBy("vec").orderBy("id")
    kept = work.keep(vectors.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).select("id", "vec"), "vectors")
    asked = queries.groupBy("vec").agg(F.min("id").alias("asker"))
    askers = work.keep(queries.join(asked, "vec").select("id", "asker"), "askers")
    asked = work.keep(asked.select("asker", "vec"), "queries")
    blocks, turns = max(1, -(-kept.count() // block_rows)), max(1, -(-asked.count() // query_rows))

    def every(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = kept.select("id", "vec", F.size("vec").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(turns).alias("turn"))
    right = asked.select("asker", "vec", F.size("vec").alias("width"), every(blocks).alias("block"), F.pmod(F.xxhash64("asker"), F.lit(turns)).cast("int").alias("turn"))

    def search(rows, wanted):
        if not len(rows) or not len(wanted):
            return pd.DataFrame({"asker": [], "vec_id": [], "score": []})
        rows = rows.sort_values("id")  # equal scores are kept in this order
        asker, row, score = nearest(np.array(rows["vec"].tolist()), np.array(wanted["vec"].tolist()), k + 1)
        return pd.DataFrame({"asker": wanted["asker"].to_numpy()[asker], "vec_id": rows["id"].to_numpy()[row], "score": score})

    keys = ["width", "block", "turn"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, f"asker long, vec_id long, score {score_type}")
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1).drop("place")
    best = Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    return (
        askers.join(found, "asker").filter("id <> vec_id").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
    )
