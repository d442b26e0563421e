"""Shards of near-equal bytes that keep like documents together, cut by a k-d tree over their metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.llm.storage import Workspace

#: A place on an axis is 24 bits of the column's value followed by 24 bits of a hash of the
#: document, which orders equal values.  Cuts are found ``DIGIT`` bits at a time.
VALUE = TIE = 24
DIGIT = 16
#: What a stored document takes besides its text.
ROW_BYTES = 8


def document_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _numbers(values: Sequence[int]) -> str:
    return f"array({','.join(f'{value}L' for value in values)})"


@dataclass
class ShardTree:
    """Cuts of a k-d tree with ``shards`` leaves, level by level.

    A node is known by its first shard.  ``levels`` hold, by node, the axis, the last
    place of the left side, and the number of shards there (0 where nothing is left to cut).
    """

    shards: int
    levels: list[tuple[list[int], list[int], list[int]]] = field(default_factory=list)

    def shard(self, places: str) -> Column:
        """The leaf of a document with these places, walked down from the root."""
        if not self.levels:
            return F.lit(0)
        parts = ("axis", "cut", "left")
        levels = F.expr(f"array({','.join('named_struct(' + ','.join(f'{p!r},{_numbers(v)}' for p, v in zip(parts, level)) + ')' for level in self.levels)})")
        right = lambda node, level: F.get(F.col(places), F.get(level.axis, node).cast("int")) > F.get(level.cut, node)
        return F.aggregate(levels, F.lit(0), lambda node, level: node + F.when(right(node, level), F.get(level.left, node).cast("int")).otherwise(0))


def _places(docs: DataFrame, axes: Sequence[str], tie: Column) -> Column:
    """The document's place on each axis: text columns by a hash, numbers on a logarithmic scale."""
    kinds = dict(docs.dtypes)
    signed = {a: F.signum(F.col(a).cast("double")) * F.log1p(F.abs(F.col(a).cast("double"))) for a in axes if kinds[a] != "string"}
    finite = {a: F.when(F.abs(v) < float("inf"), v) for a, v in signed.items()}
    ends = docs.agg(F.count("*"), *[end(v) for v in finite.values() for end in (F.min, F.max)]).first()[1:]
    most, places = (1 << VALUE) - 1, []
    for axis in axes:
        if axis in finite:
            k = 2 * list(finite).index(axis)
            low, high = ends[k] or 0.0, ends[k + 1] or 0.0
            value = F.floor((finite[axis] - low) / ((high - low) or 1.0) * most)
        else:
            value = F.crc32(F.col(axis).cast("binary")).bitwiseAND(F.lit(most))
        places.append(F.shiftleft(F.coalesce(value.cast("long"), F.lit(0).cast("long")), TIE).bitwiseOR(tie))
    return F.array(*places)


def fit_shards(points: DataFrame, shards: int) -> ShardTree:
    """A tree whose leaves hold near-equal sums of ``size``, from (size, places) of every document.

    Each node is cut across the axis on which its documents lie widest apart, where the
    share of the bytes to the left is that of the shards there.  All nodes of a level are
    cut at once from histograms, so the driver sees a few numbers per shard.
    """
    tree, nodes = ShardTree(shards), {0: shards}
    axes = range(len(points.first().places) if points.limit(1).count() else 0)
    while axes and max(nodes.values()) > 1:
        at = points.withColumn("node", tree.shard("places"))
        value = lambda k: F.shiftright(F.get("places", F.lit(k)), TIE)
        widths = [(F.max(value(k)) - F.min(value(k))).alias(f"w{k}") for k in axes]
        spread = {r.node: r for r in at.groupBy("node").agg(F.sum("size").alias("bytes"), *widths).collect()}
        axis, goal, left = [0] * shards, [0] * shards, [0] * shards
        for node, count in nodes.items():
            left[node] = count // 2
            if node in spread:
                axis[node] = max(axes, key=lambda k: spread[node][f"w{k}"])
                goal[node] = spread[node].bytes * left[node] // count
        look = lambda values: F.get(F.expr(_numbers(values)), F.col("node"))
        at = at.filter(look(left) > 0).select("node", "size", F.get("places", look(axis).cast("int")).alias("place"))
        cut, below, weight = [0] * shards, [0] * shards, [0] * shards
        for shift in range(VALUE + TIE - DIGIT, -1, -DIGIT):
            inside = at.filter(F.shiftright("place", shift + DIGIT) == look(cut))
            bins = inside.groupBy("node", F.shiftright("place", shift).alias("bin")).agg(F.sum("size").alias("bytes"))
            running = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")) + look(below)
            first = bins.withColumn("upto", running).filter(F.col("upto") >= look(goal)).groupBy("node").agg(F.min(F.struct("bin", "upto", "bytes")).alias("b"))
            for r in first.collect():
                cut[r.node], below[r.node], weight[r.node] = r.b.bin, r.b.upto - r.b.bytes, r.b.bytes
        for node in nodes:
            if 2 * (goal[node] - below[node]) < weight[node]:
                cut[node] -= 1  # the last document is nearer to the goal on the right
        tree.levels.append((axis, cut, left))
        nodes = {start: count for node, n in nodes.items() for start, count in ((node, n // 2), (node + n // 2, n - n // 2)) if count}
    return tree


def write_shards(docs: DataFrame, folder: str, shards: int | None = None, target_bytes: int = 1 << 30,
                 axes: Sequence[str] = ("lang", "source", "n_chars"), doc_id: str = "doc_id", text: str = "text",
                 file_bytes: int = 128 << 20) -> DataFrame:
    """Store ``docs`` below ``folder``, one sub-folder per shard, and return them with ``shard`` and ``slot``.

    Without ``shards``, there are as many as it takes for ``target_bytes`` each.  A document
    counts with the UTF-8 bytes of its text (a null text has none) plus eight.  ``slot``
    numbers the documents of a shard from 0 in their order there.

    Documents are told apart by id and text: exactly repeated rows lie side by side.  A null
    in an axis column counts as its least value.  Columns named ``shard`` or ``slot`` are replaced.
    An empty table gives an empty result, and shards may be empty if there are few documents.
    """
    work = Workspace(docs.sparkSession, "shards")
    docs = docs.drop("shard", "slot")
    mark = F.xxhash64(doc_id, text)
    places = _places(docs, axes, F.shiftrightunsigned(mark, 64 - TIE))
    size = document_bytes(F.col(text))
    points = work.keep(docs.select(size.alias("size"), places.alias("places"), mark.alias("mark")), "points")
    total = points.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    tree = fit_shards(points, shards)

    files = max(1, -(-total // (shards * file_bytes)))
    part = lambda mark: F.pmod(mark, F.lit(files))
    counts = points.groupBy(tree.shard("places").alias("shard"), part(F.col("mark")).alias("_part")).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))

    placed = docs.withColumn("_places", places).withColumn("shard", tree.shard("_places")).withColumn("_part", part(mark)).drop("_places")
    order = Window.partitionBy("shard", "_part").orderBy(doc_id, mark)
    numbered = placed.withColumn("_row", F.row_number().over(order)).join(starts, ["shard", "_part"])
    stored = numbered.withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long")).drop("_part", "_row", "_start")
    stored.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(stored.schema).parquet(folder)
