"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from larder.llm.jaccard import block_keys, near_duplicate_groups
from larder.llm.shingles import word_hashes


def brute_force(rows, words, percent):
    def shingles(text):
        found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            found = found.replace(c, " ")
        found = [w for w in found.split(" ") if w]
        width = min(words, len(found))
        return {tuple(found[k : k + width]) for k in range(len(found) - width + 1)} if width else set()

    sets = {doc: shingles(text) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in ids}


def made_up_rows():
    """Invented texts: chains of edited copies, a passage many share, equal texts and odd ones."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(400)}"
    passage, rows = [word() for _ in range(25)], []
    for base in range(30):
        text = [word() for _ in range(rng.choice([3, 9, 12, 40, 150]))] + passage * (base % 3 == 0)
        for _ in range(rng.choice([1, 2, 6, 12])):
            rows.append(" ".join(text))
            for _ in range(rng.choice([0, 1, 1, 2])):
                text = [*text]
                text[rng.randrange(len(text))] = word()
    rows += [None, "", " \n\t", "one", "ONE", "one two", "One  two\n", "ÀB c", "àB c", "x " * 3000]
    rng.shuffle(rows)
    return [(3 * k + 1, text) for k, text in enumerate(rows)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 60)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "clash", 1) for d, t in rows], "doc_id long, text string, tokens string, component int")
    found = near_duplicate_groups(docs, words=words, percent=percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, words, percent)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(5)
    for size in [*range(1, 60), 300, 2000]:
        for _ in range(20):
            pool = rng.integers(0, 2**64, 3 * size + 3, dtype=np.uint64)
            drop = rng.integers(0, size)
            one, two = np.unique(pool[:size]), np.unique(pool[drop : drop + rng.integers(1, size + 2)])
            shared = len(np.intersect1d(one, two))
            if shared * 100 >= percent * (len(one) + len(two) - shared):
                assert len(np.intersect1d(block_keys(one, percent), block_keys(two, percent)))


def test_long_text_is_cut_without_changing_words():
    text = b"Alpha beta " * 60_000
    hashes = word_hashes(text)
    assert len(hashes) == 120_000 and len(np.unique(hashes)) == 2
    assert (hashes[:2] == word_hashes(b"alpha\tBETA")).all()


def test_frequent_tokens_alone_bring_few_sets_together():
    """Unrelated sets, a tenth of each from a few frequent tokens."""
    rng = np.random.default_rng(3)
    frequent = rng.integers(0, 2**64, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate((rng.choice(frequent, 20, replace=False), rng.integers(0, 2**64, 180, dtype=np.uint64)))) for _ in range(200)]
    keys = np.concatenate([np.unique(block_keys(tokens, 80)) for tokens in sets])
    meeting = np.unique(keys, return_counts=True)[1]
    assert np.sum(meeting * (meeting - 1) // 2) < 200


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_sets_that_are_just_similar_enough_share_a_key(percent):
    rng = np.random.default_rng(11)
    for size in [16, 17, 20, 21, 33, 50, 90, 200, 700]:
        for _ in range(200):
            only = size * (100 - percent) // (100 + percent)
            pool = rng.integers(0, 2**64, size + only, dtype=np.uint64)
            assert len(np.intersect1d(block_keys(np.sort(pool[:size]), percent), block_keys(np.sort(pool[only:]), percent)))
