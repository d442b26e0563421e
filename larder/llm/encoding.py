"""Byte-level BPE of large texts, and the piece cache that the token operators share."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import re
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

#: Pre-token pattern of the vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The code points that count as white space in that pattern.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No pre-token spans a change from other characters to white space, so a text's
#: ids are those of these parts, one after the other.
PARTS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


class PartCache(dict):
    """Ids (little-endian 32-bit, as bytes) of text parts; emptied when ``limit`` parts are held.

    Python workers keep it between tasks, so its size counts for every one of them.
    """

    def __init__(self, encode, limit: int = 300_000):
        super().__init__()
        self._encode, self._limit = encode, limit

    def __missing__(self, part: str) -> bytes:
        ids = np.asarray(self._encode(part), "<u4").tobytes()
        if len(part) <= 40:
            if len(self) >= self._limit:
                self.clear()
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PARTS.findall(text)))


def rank_encoder(ranks: dict[bytes, int]):
    """A function from text to ids; names of special tokens are ordinary text to it."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def plain(value: bytes | None) -> str:
    return (value or b"").decode("utf-8", "replace")


class Vocabulary:
    """Encoder and decoder for one file of ranks (base64 token and rank per line)."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.cache = PartCache(rank_encoder(table))
        self.tokens = [b""] * (max(table.values(), default=-1) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def _boundaries(text: str, start: int, low: int, high: int) -> list[int]:
    """Where pre-tokens of ``text`` (which begins at ``start``) end after a visible character, within [low, high]."""
    return [
        start + m.end() for m in _pattern().finditer(text)
        if low <= start + m.end() <= high and not text[m.end() - 1].isspace()
    ]


@lru_cache(maxsize=1)
def _pattern():
    return regex.compile(SPLIT)


def _map_arrow(function, names: list[str]):
    """An Arrow batch function that applies ``function`` to the values of the last column."""
    def run(batches):
        for batch in batches:
            for rows in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
                made = pa.array([function(v) for v in rows.column(rows.num_columns - 1).cast(pa.binary()).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], made], names)
    return run


def encode_texts(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text",
                 chunk: int = 50_000, overlap: int = 1_000) -> DataFrame:
    """(doc_id, ids) per row of ``docs``: the text's token ids, each as four little-endian bytes.

    Texts of up to ``chunk`` characters are encoded where they are read.  Longer
    ones are cut into chunks that overlap.  Every chunk is split into pre-tokens
    on its own, and two neighbours are stitched at the first place in their
    overlap where both have a boundary; from there on they agree.  The pieces
    between these places are encoded in parallel and joined in order.  Where
    neighbours share no boundary, their text stays one piece, so the ids are
    always those of the whole text.

    Null texts count as empty and have no ids.  Rows that share an id each keep
    their own ids.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())  # one vocabulary, about 1 MB

    def encode(value):
        return vocabulary(ranks.value).cache.ids(plain(value))

    texts = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["doc"].dataType.simpleString()
    short = texts.filter(F.octet_length("text") <= chunk).mapInArrow(_map_arrow(encode, ["doc", "ids"]), f"doc {id_type}, ids binary")

    def cut(batches):
        for batch in batches:
            for row, doc, value in batch.itertuples(index=False):
                for part, start in enumerate(range(0, max(len(value), 1), chunk)):
                    yield pd.DataFrame({"row": [row], "doc": [doc], "part": part, "start": start, "text": value[start : start + chunk + overlap]})

    def split(batches):
        for batch in batches:
            for at in batch.itertuples(index=False):
                head = _boundaries(at.text, at.start, at.start + 1, at.start + overlap) if at.start else []
                tail = _boundaries(at.text, at.start, at.start + chunk + 1, at.start + chunk + overlap)
                yield pd.DataFrame({"row": [at.row], "doc": [at.doc], "part": at.part, "start": at.start, "text": at.text, "head": [head], "tail": [tail]})

    chunks = (
        texts.filter(F.octet_length("text") > chunk).select(F.monotonically_increasing_id().alias("row"), "doc", "text")
        .mapInPandas(cut, f"row long, doc {id_type}, part int, start long, text string")
        .repartition("row", "part")
        .mapInPandas(split, f"row long, doc {id_type}, part int, start long, text string, head array<long>, tail array<long>")
    )
    order = Window.partitionBy("row").orderBy("part")
    joined = chunks.withColumn("enter", F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
    joined = joined.withColumn("leave", F.lead("enter").over(order)).withColumn("last", F.lead("part").over(order).isNull())
    begin = F.coalesce("enter", "start") - F.col("start")
    end = F.when(F.col("last"), F.length("text")).otherwise(F.coalesce("leave", F.col("start") + chunk) - F.col("start"))
    segments = joined.select(
        "row", "doc", "part", F.count("enter").over(order).alias("piece"),
        F.substring("text", (begin + 1).cast("int"), (end - begin).cast("int")).alias("text"),
    )
    pieces = segments.groupBy("row", "doc", "piece").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts")).select(
        "row", "doc", "piece", F.array_join("parts.text", "").alias("text")
    )
    encoded = pieces.repartition("row", "piece").mapInArrow(
        _map_arrow(encode, ["row", "doc", "piece", "ids"]), f"row long, doc {id_type}, piece long, ids binary"
    )

    def join(rows):
        rows = rows.sort_values("piece")
        return pd.DataFrame({"doc": rows["doc"].iloc[:1], "ids": [b"".join(rows["ids"])]})

    long = encoded.groupBy("row").applyInPandas(join, f"doc {id_type}, ids binary")
    return short.unionByName(long).withColumnRenamed("doc", doc_id)


def decode_ids(encoded: DataFrame, ranks_file: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(doc_id, ids, decoded): the tokens' bytes one after the other, for ids as ``encode_texts`` returns them."""
    with open(ranks_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        for batch in batches:
            for rows in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
                made = [vocabulary(ranks.value).decode(v or b"") for v in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(made, pa.binary())], [doc_id, ids, "decoded"])

    table = encoded.select(doc_id, ids)
    return table.mapInArrow(run, f"`{doc_id}` {table.schema[0].dataType.simpleString()}, `{ids}` binary, decoded binary")
