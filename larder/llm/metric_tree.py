"""Exact top-k search by inner product, with M-trees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from larder.llm.vectors import search_blocks, usable_vectors


class Page:
    """A node of an M-tree: a pivot and a covering radius, and for each entry its distance from the pivot.

    Entries are rows in a leaf and pages elsewhere.
    """

    def __init__(self, points: np.ndarray, members: np.ndarray, page_rows: int, fan_out: int):
        self.pivot = points[members].mean(axis=0)
        apart = np.linalg.norm(points[members] - self.pivot, axis=1)
        self.radius, self.pages = float(apart.max()), []
        if len(members) > page_rows:
            centres = points[members[np.linspace(0, len(members) - 1, fan_out).astype(int)]]
            near = np.argmin((centres**2).sum(axis=1) - 2 * points[members] @ centres.T, axis=1)
            parts = [members[near == c] for c in range(fan_out) if (near == c).any()]
            if len(parts) == 1:  # points that no centre tells apart
                parts = np.array_split(members, fan_out)
            self.pages = [Page(points, part, page_rows, fan_out) for part in parts]
            self.pivots = np.array([p.pivot for p in self.pages])
            self.radii = np.array([p.radius for p in self.pages])
            self.apart = np.linalg.norm(self.pivots - self.pivot, axis=1)
        else:
            order = np.argsort(apart, kind="stable")
            self.rows, self.apart = members[order], apart[order]


NO_SCORE = -(2**63 - 1)


class Search:
    """The ``k`` largest inner products of each query with the rows it has met so far, best first.

    ``asked`` and ``scored`` hold whole numbers; ``points`` are the queries as points of the tree.
    """

    def __init__(self, scored: np.ndarray, longest: float, asked: np.ndarray, k: int):
        self.scored, self.asked, self.k = scored, asked, k
        self.points = np.column_stack((asked.astype(float), np.zeros(len(asked))))
        self.squares = (self.points**2).sum(axis=1) + longest
        self.slack = 1e-6 * (1 + np.linalg.norm(self.points, axis=1) + np.sqrt(longest))  # rounding of distances
        self.reach = np.full(len(asked), np.inf)  # the k best rows are no farther away than this
        self.rows = np.full((len(asked), k), -1)
        self.scores = np.full((len(asked), k), NO_SCORE, scored.dtype)

    def visit(self, page: Page, who: np.ndarray, away: np.ndarray) -> None:
        """Search a page for the queries ``who``, which are ``away`` from its pivot."""
        if not page.pages:
            low = np.searchsorted(page.apart, (away - self.reach[who]).min())
            high = np.searchsorted(page.apart, (away + self.reach[who]).max(), side="right")
            self.score(page.rows[low:high], who)
            return
        apart = np.full((len(page.pages), len(who)), np.inf)
        for entry, child in enumerate(page.pages):
            near = np.abs(away - page.apart[entry]) - child.radius <= self.reach[who]
            apart[entry, near] = np.linalg.norm(self.points[who[near]] - child.pivot, axis=1)
        least = apart - page.radii[:, None]
        nearest = least.argmin(axis=0)
        for first in (True, False):
            for entry, child in enumerate(page.pages):
                ready = ((nearest == entry) == first) & (least[entry] <= self.reach[who])
                if ready.any():
                    self.visit(child, who[ready], apart[entry, ready])

    def score(self, rows: np.ndarray, who: np.ndarray) -> None:
        """Score rows for the queries ``who`` and keep the k best of each; equal scores go to the smaller row."""
        scores = self.asked[who] @ self.scored[rows].T
        better = (scores >= self.scores[who, -1:]).any(axis=1)
        who, scores = who[better], np.hstack((self.scores[who[better]], scores[better]))
        rows = np.hstack((self.rows[who], np.tile(rows, (len(who), 1))))
        best = np.lexsort((rows, -scores))[:, : self.k]
        self.rows[who], self.scores[who] = np.take_along_axis(rows, best, 1), np.take_along_axis(scores, best, 1)
        who = who[self.rows[who, -1] >= 0]
        last = self.scores[who, -1].astype(float)
        self.reach[who] = np.sqrt(np.maximum(0.0, self.squares[who] - 2 * last)) + self.slack[who]


def metric_search(page_rows: int, fan_out: int, query_rows: int = 1024):
    """A search function that builds an M-tree over a block and asks it for the largest inner products.

    One more coordinate gives all rows the same length, so the largest inner
    product is the smallest distance.  Up to ``query_rows`` queries go down the
    tree together, each first into the page that can hold the nearest rows.  A
    stored distance from the parent's pivot bounds an entry's distance by the
    triangle inequality; only queries whose k-th best so far that bound can beat
    go on to the entry, and a leaf scores all of its queries in one product.
    """
    def nearest(rows: np.ndarray, queries: np.ndarray, k: int):
        rows, queries = rows.astype(np.int64), queries.astype(np.int64)
        numbers = rows.astype(float)
        squares = (numbers**2).sum(axis=1)
        longest = squares.max()
        exact = np.float64 if max(longest, (queries.astype(float) ** 2).sum(axis=1).max()) < 2**52 else np.int64
        scored, asked = rows.astype(exact), queries.astype(exact)
        tree = Page(np.column_stack((numbers, np.sqrt(longest - squares))), np.arange(len(rows)), page_rows, fan_out)
        found = []
        for start in range(0, len(asked), query_rows):
            search = Search(scored, longest, asked[start : start + query_rows], k)
            search.visit(tree, np.arange(len(search.asked)), np.linalg.norm(search.points - tree.pivot, axis=1))
            query, place = np.nonzero(search.rows >= 0)
            found.append((start + query, search.rows[query, place], search.scores[query, place].astype(np.int64)))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    return nearest


def top_inner_products(vectors: DataFrame, is_query, vec_id: str = "vec_id", vector: str = "embedding", k: int = 5,
                       scale: int = 256, page_rows: int = 256, fan_out: int = 16, block_rows: int = 16_384) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest inner products for each row where ``is_query`` holds.

    Components x count as floor(scale * x), so scores are whole numbers and the
    result is exact.  Ties go to the smaller id.  Vectors that are null or hold a
    null or non-finite component neither ask nor answer, nor do rows without an id.
    """
    rows = usable_vectors(vectors, vec_id, vector).withColumn("vec", F.transform("vec", lambda x: F.floor(x * F.lit(float(scale)))))
    return search_blocks(rows, rows.filter(is_query(F.col("id"))), metric_search(page_rows, fan_out), k, "long", block_rows)
