"""Packing of tokenised documents into fixed windows, planned on the histogram of piece lengths."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from larder.llm.encoding import PartCache, plain, rank_encoder
from larder.llm.storage import Workspace

END_ID = 1


def token_ranks(vocabulary: str) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level BPE tokenizer file whose ids follow its merge order.

    With such ids, a token's id is also its merge rank.
    """
    model = json.loads(vocabulary)["model"]
    # Printable bytes stand for themselves, all others for the characters from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merged = [model["vocab"][a + b] for a, b in pairs]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow its merge order")
    made = set(merged)
    return {
        bytes(map(byte.__getitem__, token)): rank for token, rank in model["vocab"].items()
        if rank in made or len(token) == 1 and token in byte
    }


@lru_cache(maxsize=2)
def _part_cache(vocabulary: str) -> PartCache:
    return PartCache(rank_encoder(token_ranks(vocabulary)))


def _pieces(vocabulary, window: int, step: int):
    """Tokenise texts and cut them into full windows and a rest, numbered by length class within the task."""
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches):
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        cache = _part_cache(vocabulary.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                ids = cache.ids(plain(text)) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    size = -(-length // step)
                    rows.append((doc, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), total, task, size, seen[size]))
                    seen[size] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECE.names)
    return run


PIECE = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "size", "place")])


def combinations(slots: int) -> list[tuple[int, ...]]:
    """All ways to fill a window of ``slots`` with one, two or three sizes."""
    pairs = [(a, slots - a) for a in range(1, slots // 2 + 1)]
    triples = [(a, b, slots - a - b) for a in range(1, slots // 3 + 1) for b in range(a, (slots - a) // 2 + 1)]
    return [(slots,), *pairs, *triples]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |matrix x - target|, by the active-set method."""
    squares, product = matrix.T @ matrix, matrix.T @ target
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    close = 1e-9 * max(1.0, float(np.abs(product).max(initial=0)))
    for _ in range(3 * matrix.shape[0]):
        slope = product - squares @ x
        slope[active] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= close:
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            trial = np.linalg.lstsq(squares[np.ix_(chosen, chosen)], product[chosen], rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[chosen] = trial
                break
            bad = trial <= 0
            old = x[chosen]
            move = np.min(old[bad] / np.maximum(old[bad] - trial[bad], 1e-300))
            x[chosen] = old + move * (trial - old)
            active[chosen[bad & (x[chosen] <= 1e-12 * max(1.0, x.max()))]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(sizes of one sequence, repeats) that use every piece of a histogram (``counts[s - 1]`` pieces of size s).

    Repeat counts of the filling combinations come from non-negative least
    squares and are rounded to what is there.  What remains is packed greedily:
    the largest size first, then the largest that still fits.  Each such step
    uses up a size, so the work depends on the number of sizes only.
    """
    slots, left, plan = len(counts), counts.astype(np.int64).copy(), []
    shapes = [c for c in combinations(slots) if all(counts[s - 1] for s in c)]
    if shapes:
        matrix = np.zeros((slots, len(shapes)))
        for column, shape in enumerate(shapes):
            for size in shape:
                matrix[size - 1, column] += 1
        wanted = np.rint(non_negative_least_squares(matrix, counts.astype(float))).astype(np.int64)
        for column in np.argsort(-wanted, kind="stable"):
            uses = matrix[:, column].astype(np.int64)
            repeats = int(min(wanted[column], (left[uses > 0] // uses[uses > 0]).min()))
            if repeats > 0:
                left -= repeats * uses
                plan.append((shapes[column], repeats))
    while left.any():
        shape, room, free = [], slots, left.copy()
        while len(fits := np.flatnonzero(free[:room])):
            size = int(fits[-1]) + 1
            times = min(room // size, int(free[size - 1]))
            shape += [size] * times
            free[size - 1] -= times
            room -= size * times
        used = np.bincount(shape, minlength=slots + 1)[1:]
        repeats = int((left[used > 0] // used[used > 0]).min())
        left -= repeats * used
        plan.append((tuple(shape), repeats))
    return plan


def _places(plan, slots: int) -> dict[int, np.ndarray]:
    """Per size the rows (first place, first sequence, uses in a sequence, first slot) that share out its pieces."""
    found, taken, sequence = defaultdict(list), defaultdict(int), 0
    for shape, repeats in plan:
        for size in sorted(set(shape)):
            found[size].append((taken[size], sequence, shape.count(size), shape.index(size)))
            taken[size] += shape.count(size) * repeats
        sequence += repeats
    return {size: np.array(rows, np.int64) for size, rows in found.items()}


def pack_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                   window: int = 2048, step: int = 8) -> DataFrame:
    """Pack all texts into sequences of at most ``window`` tokens; one row per piece of a document.

    A document's ids are those of its text and an end id.  It is cut into full
    windows and a rest.  Pieces are counted by length, in steps of ``step``
    tokens; the plan for this histogram says which lengths share a sequence, and
    each piece finds its sequence from its number within its length class.  Only
    the histogram (``window / step`` counts) reaches the driver.

    Null and empty texts hold the end id alone.  Rows that share an id, or have
    none, are packed as documents of their own.  Other columns are ignored.
    """
    spark, slots = docs.sparkSession, -(-window // step)
    if window % step:
        raise ValueError("window must be a multiple of step")
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())  # one vocabulary, a few MB
    work = Workspace(spark, "packing")
    texts = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    schema = ", ".join(f"{n} long" for n in PIECE.names)
    pieces = work.keep(texts.mapInArrow(_pieces(vocabulary, window, step), schema), "pieces")

    by_task = pieces.groupBy("size", "task").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("size", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(slots, np.int64)
    for row in by_task.groupBy("size").agg(F.sum("pieces").alias("pieces")).collect():  # at most ``slots`` rows
        counts[row["size"] - 1] = row["pieces"]
    places = _places(packing_plan(counts), slots)

    def assign(batches):
        for batch in batches:
            size, number = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("size", "number"))
            sequence, slot = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for value in np.unique(size):
                rows, table = np.flatnonzero(size == value), places[int(value)]
                at = table[np.searchsorted(table[:, 0], number[rows], "right") - 1]
                turn, within = np.divmod(number[rows] - at[:, 0], at[:, 2])
                sequence[rows], slot[rows] = at[:, 1] + turn, at[:, 3] + within
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in PIECE.names[:5]), pa.array(sequence), pa.array(slot)],
                [*PIECE.names[:5], "sequence_id", "slot"],
            )

    numbered = pieces.join(first, ["size", "task"]).withColumn("number", F.col("first") + F.col("place"))
    placed = numbered.mapInArrow(assign, ", ".join(f"{n} long" for n in (*PIECE.names[:5], "sequence_id", "slot")))
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("slot").withColumnRenamed("doc_id", doc_id)
