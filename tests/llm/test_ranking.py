"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from larder.llm.ranking import rank_documents, term_counts

SCHEMA = "doc_id long, text string, score string, rank int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    held = [(doc, Counter(terms(text))) for doc, text in docs]
    held = [(doc, counts) for doc, counts in held if counts]
    count, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, counts in held for t in counts)
    best = set()
    for item, text in items:
        found = []
        for doc, counts in held:
            m = 10 + 90 * counts.total() * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in set(terms(text)) if counts[t])
            if score and doc is not None:
                found.append((-score, doc))
        best |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)}
    return best


@pytest.mark.parametrize("batch", ["10000", "30"])
def test_ranking_equals_scoring_everything(spark, batch):
    rng = random.Random(5)
    common, rare = ["the", "Of", "un", "é"], [f"w{k}" for k in range(300)]  # invented words
    text = lambda n: rng.choice(" .,-\n").join(rng.choices(common, k=n) + rng.choices(rare, k=n // 2))
    docs = [(k, text(rng.randint(0, 60))) for k in range(500)]
    docs += [(1000 + k, docs[7][1]) for k in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "the w1"), (2003, "w1 " * 5000), (3, "the w2 w3"), (3, "the w2 w3")]
    items = [(k, text(rng.randint(1, 30))) for k in range(40)] + [(90, None), (91, "..."), (92, "the"), (93, "unseen"), (94, docs[7][1])]
    table = spark.createDataFrame([(d, t, "clash", 1) for d, t in docs], SCHEMA).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=10).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = plain_ranking(docs, items, 10)
    assert len(found) == len(expected) > 300
    assert {(r.item_id, r.rank, r.doc_id, r.score) for r in found} == expected


def test_nothing_to_search(spark):
    empty, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "the", "", 1)], SCHEMA)
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert rank_documents(empty, items).count() == 0
    assert rank_documents(some, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(some, items).collect()] == [(1, 1, 1)]


def test_long_texts_are_counted_whole():
    text = "Ab cé-" * 400_000
    assert term_counts(text) == {b"ab": 400_000, "cé".encode(): 400_000}
