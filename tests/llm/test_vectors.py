"""Vector searches against a comparison with all rows."""

from __future__ import annotations

import numpy as np
import pytest

from larder.llm.forest import nearest_by_cosine
from larder.llm.metric_tree import Search, metric_search, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, vec string, id int"


def vectors(count, width=12):
    """Invented vectors: clusters, exact copies, scaled copies and rows that take no part."""
    rng = np.random.default_rng(11)
    rows = rng.normal(size=(count, width)) + 3 * rng.normal(size=(6, width))[rng.integers(0, 6, count)]
    rows[: count // 3] = rows[0]
    rows[count // 3 : count // 3 + 5] = 2 * rows[count // 3]
    rows = [[float(np.float32(x)) for x in row] for row in rows]
    rows[6] = None
    rows[10] = [None, *rows[10][1:]]
    rows[11] = [float("nan"), *rows[11][1:]]
    rows[12] = [float("inf"), *rows[12][1:]]
    return rows


def usable(rows):
    return {k: np.array(r, float) for k, r in enumerate(rows) if r is not None and None not in r and np.isfinite(r).all()}


def ask_tenth(vec_id):
    return vec_id % 10 == 0


def collect(table):
    found = {}
    for r in sorted(table.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


@pytest.mark.parametrize("block_rows", [64, 10_000])
def test_inner_products_are_exact(spark, block_rows):
    rows = [*vectors(400), [0.0] * 12, [0.0] * 12]
    table = spark.createDataFrame([(k, r, "x", 0) for k, r in enumerate(rows)], SCHEMA)
    found = collect(top_inner_products(table, ask_tenth, block_rows=block_rows, page_rows=16, fan_out=4))
    whole = {k: np.floor(256 * r).astype(np.int64) for k, r in usable(rows).items()}
    expected = {
        q: sorted(((k, int(whole[q] @ r)) for k, r in whole.items() if k != q), key=lambda x: (-x[1], x[0]))[:5]
        for q in whole if q % 10 == 0
    }
    assert found == expected


@pytest.mark.parametrize("count, width, size", [(900, 3, 4), (900, 12, 2**28), (4, 3, 4), (300, 5, 1)])
def test_queries_go_down_the_tree_together(monkeypatch, count, width, size):
    """Few products with leaves serve all queries; ties, equal rows, large numbers and fewer than k rows stay exact."""
    rows, products, score = np.random.default_rng(5).integers(1 - size, size, (count, width)), [], Search.score
    monkeypatch.setattr(Search, "score", lambda search, found, who: products.append(len(who)) or score(search, found, who))
    queries = np.vstack((rows, 2 * rows[:50], np.zeros((1, width), int)))
    query, row, found = metric_search(page_rows=64, fan_out=4, query_rows=500)(rows, queries, 6)
    expected = [(q, int(r), int(scores[r])) for q, scores in enumerate(queries @ rows.T) for r in np.lexsort((np.arange(count), -scores))[:6]]
    assert sorted(zip(query.tolist(), row.tolist(), found.tolist())) == sorted(expected)
    assert len(products) < len(queries)


@pytest.mark.parametrize("share, least", [(1.0, 1.0), (0.3, 0.9)])
def test_cosines_and_recall(spark, share, least):
    rows = [*vectors(600), [0.0] * 12]
    table = spark.createDataFrame([(k, r, "x", 0) for k, r in enumerate(rows)], SCHEMA)
    found = collect(nearest_by_cosine(table, ask_tenth, share=share, leaf_rows=8, block_rows=200))
    part = {k: r for k, r in usable(rows).items() if r.any()}
    cosine = lambda a, b: float(a @ b / np.sqrt((a @ a) * (b @ b)))
    hits = total = 0
    assert set(found) == {q for q in part if q % 10 == 0}
    for q, rows in found.items():
        true = sorted((-cosine(part[q], r) for k, r in part.items() if k != q))[:5]
        assert len(rows) == 5 and q not in dict(rows)
        assert all(abs(score - cosine(part[q], part[k])) < 1e-12 for k, score in rows)
        assert [s for _, s in rows] == sorted((s for _, s in rows), reverse=True)
        hits += sum(score >= -true[-1] - 1e-12 for _, score in rows)
        total += 5
    assert hits >= least * total


def test_few_or_no_rows(spark):
    for rows in ([], [(10, [1.0, 2.0], "", 0)], [(10, [1.0, 2.0], "", 0), (11, [1.0, 0.5], "", 0)]):
        table = spark.createDataFrame(rows, SCHEMA)
        for search in (nearest_by_cosine, top_inner_products):
            assert len(search(table, ask_tenth).collect()) == max(0, len(rows) - 1)
