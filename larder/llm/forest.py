"""Approximate nearest neighbours by cosine, with forests of random-projection trees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from larder.llm.vectors import search_blocks, usable_vectors


def grow_tree(rows: np.ndarray, leaf_rows: int, rng: np.random.Generator):
    """Split rows by random projections at the median, until a leaf holds at most ``leaf_rows``.

    Returns the planes (normal and threshold) and the leaves, each with its rows
    and the signed planes on its path.
    """
    planes, leaves, open_nodes = [], [], [(np.arange(len(rows)), ())]
    while open_nodes:
        members, path = open_nodes.pop()
        if len(members) <= leaf_rows:
            leaves.append((members, path))
            continue
        normal = rng.normal(size=rows.shape[1])
        normal /= np.linalg.norm(normal)
        along = rows[members] @ normal
        order, middle = np.argsort(along, kind="stable"), len(members) // 2
        threshold = (along[order[middle - 1]] + along[order[middle]]) / 2
        planes.append((normal, threshold))
        open_nodes.append((members[order[:middle]], (*path, (len(planes) - 1, -1))))
        open_nodes.append((members[order[middle:]], (*path, (len(planes) - 1, 1))))
    return planes, leaves


def forest_search(trees: int, leaf_rows: int, share: float):
    """A search function that grows a forest over a block and reranks ``share`` of its rows for each query.

    A leaf's priority is the smallest margin by which the query lies on its side
    of the planes above it.  All trees share one queue: leaves are opened from
    the highest priority down, whichever tree they are in, until enough
    different rows are found.
    """
    def nearest(rows: np.ndarray, queries: np.ndarray, k: int):
        lengths = np.linalg.norm(rows, axis=1)
        unit, rng = rows / lengths[:, None], np.random.default_rng(len(rows))
        priority, members = [], []
        for _ in range(trees):
            planes, leaves = grow_tree(unit, leaf_rows, rng)
            if planes:
                margins = queries @ np.array([p[0] for p in planes]).T / np.linalg.norm(queries, axis=1)[:, None] - np.array([p[1] for p in planes])
            for inside, path in leaves:
                members.append(inside)
                priority.append(np.min([side * margins[:, plane] for plane, side in path], axis=0) if path else np.zeros(len(queries)))
        queue = np.argsort(-np.array(priority).T, axis=1, kind="stable")
        enough, found = max(k, int(np.ceil(share * len(rows)))), []
        for number, query in enumerate(queries):
            seen, opened = np.zeros(len(rows), bool), 0
            while opened < len(members) and np.count_nonzero(seen) < enough:
                for leaf in queue[number, opened : opened + 8]:
                    seen[members[leaf]] = True
                opened += 8
            near = np.flatnonzero(seen)
            score = (rows[near] @ query) / (lengths[near] * np.sqrt(query @ query))
            best = np.argsort(-score, kind="stable")[:k]
            found.append((np.full(len(best), number), near[best], score[best]))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    return nearest


def nearest_by_cosine(vectors: DataFrame, is_query, vec_id: str = "vec_id", vector: str = "embedding", k: int = 5,
                      trees: int = 16, leaf_rows: int = 64, share: float = 0.5, block_rows: int = 16_384) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest rows found for each row where ``is_query`` holds.

    Every block of rows has its own forest, so an index fits a task at any table
    size and recall doesn't depend on it.  ``share`` trades time for recall: on
    vectors without any structure, half of the rows give about 0.95 of the true
    neighbours; clustered vectors need far less.

    Scores are cosines of the original vectors in double precision; ties go to
    the smaller id.  Vectors that are null, zero, or hold a null or non-finite
    component neither ask nor answer, nor do rows without an id.
    """
    rows = usable_vectors(vectors, vec_id, vector).filter(F.exists("vec", lambda x: x != 0))
    return search_blocks(rows, rows.filter(is_query(F.col("id"))), forest_search(trees, leaf_rows, share), k, "double", block_rows)
