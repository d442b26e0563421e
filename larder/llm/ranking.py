"""Ranked lexical search: the best documents for each of a stated set of query texts.

A term's weight is ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` for N documents with terms,
df of which hold it.  A document of n terms, among L in all, scores
``w * (10^9 * tf div (1000 * tf + 8 * m))`` for each query term it holds tf times, where
``m = 10 + 90 * n * N div L``.  All but the logarithm is in whole numbers, so results don't
depend on how the documents are spread.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from larder.llm.storage import Workspace

#: Terms are runs of letters, digits and all characters beyond ASCII, with A-Z in lower case.
_TERM_BYTES = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Longer texts are cut into terms piece by piece.
_PIECE = 1 << 20
#: Query terms searched in one pass over the documents.
BLOCK_TERMS = 200_000


def term_counts(text: str | None) -> Counter:
    """How often each term stands in a text, as UTF-8 bytes."""
    text, counts, at = (text or "").encode().translate(_TERM_BYTES), Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split(b" "))
        at = end
    del counts[b""]
    return counts


def _postings(docs: DataFrame, doc_id: str, text: str, terms: dict[bytes, int]) -> DataFrame:
    """(doc, n, terms, counts) of every document with a term; the arrays hold the query terms among them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(*[column.to_pylist() for column in batch.columns]):
                counts = term_counts(text)
                held = counts.keys() & terms.keys()
                rows.append((doc, counts.total(), [terms[t] for t in held], [counts[t] for t in held]))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc", "n", "terms", "counts"])

    texts = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return texts.mapInArrow(read, "doc long, n long, terms array<int>, counts array<long>").filter("n > 0")


class _Items:
    """The query texts with their terms' weights, and the ``k`` best documents found for each so far."""

    def __init__(self, items: list[tuple[object, np.ndarray]], weights: np.ndarray, k: int):
        self.items, self.weights, self.k = items, weights, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)

    def search(self, docs: np.ndarray, length: np.ndarray, row: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Take in a batch: ``docs`` with their ``length`` addend, and postings (row, term, tf) in row order."""
        order = np.argsort(term, kind="stable")
        row, term, tf = row[order], term[order], tf[order]
        score = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + length[row]))
        start = np.searchsorted(term, np.arange(len(self.weights) + 1))
        most, held = np.zeros(len(self.weights), np.int64), start[:-1] < start[1:]
        if len(score):
            most[held] = np.maximum.reduceat(score, start[:-1][held])
        for number, (_, terms) in enumerate(self.items):
            terms = terms[most[terms] > 0]
            if len(terms):
                found, scores = self._accumulate(number, terms, most, start, row, score, len(docs))
                self._keep(number, docs[found], scores)

    def _accumulate(self, number, terms, most, start, row, score, rows):
        """Rows that may be among the best, with their whole scores.

        Terms come rarest first.  ``rest`` is what the terms from here on can add at
        most: once it is below the k-th best partial score, a row without an
        accumulator can't get among the best any more and gets none.
        """
        known = self.best[number][1]
        floor = int(known[-1]) if len(known) == self.k else 1
        rest = np.cumsum(most[terms][::-1])[::-1]
        total, at = np.zeros(rows, np.int64), 0
        while at < len(terms) and rest[at] >= floor:
            here = slice(start[terms[at]], start[terms[at] + 1])
            total[row[here]] += score[here]
            at += 1
            if at < len(terms) and rows > self.k and total.max() > rest[at]:
                floor = max(floor, int(np.partition(total, rows - self.k)[rows - self.k]))
        rest = int(rest[at]) if at < len(terms) else 0
        alive = np.flatnonzero((total > 0) & (total + rest >= floor))
        for term in terms[at:]:
            here = slice(start[term], start[term + 1])
            place = np.minimum(np.searchsorted(row[here], alive), here.stop - here.start - 1)
            met = row[here][place] == alive
            total[alive[met]] += score[here][place[met]]
        return alive, total[alive]

    def _keep(self, number, docs, scores):
        docs, scores = np.concatenate((self.best[number][0], docs)), np.concatenate((self.best[number][1], scores))
        order = np.lexsort((docs, -scores))[: self.k]
        self.best[number] = docs[order], scores[order]


def _search(postings: DataFrame, items: list, weights: np.ndarray, documents: int, terms: int, k: int, item_type: str) -> DataFrame:
    """(item, doc, score) of the best documents in each part of the postings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Items(items, weights, k)
        for batch in batches:
            doc, n, held, counts = batch.columns
            row = np.repeat(np.arange(len(doc)), held.value_lengths().to_numpy(zero_copy_only=False))
            length = 8 * (10 + 90 * n.to_numpy() * documents // terms)
            found.search(doc.to_numpy(), length, row, held.flatten().to_numpy(), counts.flatten().to_numpy())
        for (item, _), (docs, scores) in zip(items, found.best):
            yield pa.RecordBatch.from_pydict({"item": pa.array([item] * len(docs), item_arrow), "doc": docs, "score": scores})

    item_arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]
    return postings.filter("doc is not null").mapInArrow(run, f"item {item_type}, doc long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, rank, doc, score): for each query text the ``k`` documents that score highest, if above 0.

    Every part of the documents is searched term by term, rarest first, with
    accumulators only for documents that can still get among the best; the parts'
    best are then ranked, equal scores by ascending document id.  The queries are
    taken in blocks of about ``BLOCK_TERMS`` terms, each one pass over the texts.

    Rows are documents of their own even where they share an id.  Rows without an id
    count in the statistics, but aren't returned.  Null and empty texts have no
    terms; queries without terms, or without an id, find nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "ranking")
    item_type = dict(items.dtypes)[item_id]

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [sorted(term_counts(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.binary()))], ["item", "terms"])

    asked = items.filter(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item"), F.col(item_text).cast("string").alias("text"))
    asked = work.keep(asked.mapInArrow(terms_of, f"item {item_type}, terms array<binary>").filter(F.size("terms") > 0), "queries")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    best = spark.createDataFrame([], f"item {item_type}, doc long, score long")
    for block in range(blocks):
        queries = [(r.item, [bytes(t) for t in r.terms]) for r in asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()]
        terms = {term: number for number, term in enumerate(sorted({t for _, held in queries for t in held}))}
        postings = work.keep(_postings(docs, doc_id, text, terms), "postings")
        documents, length = postings.agg(F.count("*"), F.sum("n")).first()
        df = np.zeros(len(terms), np.int64)
        for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most a block's terms
            df[r.term] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in df], np.int64)
        rarest = [(item, np.array(sorted((terms[t] for t in held), key=lambda t: (df[t], t)))) for item, held in queries]
        if documents:
            best = best.unionByName(_search(postings, rarest, weights, documents, length, k, item_type))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")
