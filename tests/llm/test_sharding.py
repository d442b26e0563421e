"""Shards of near-equal bytes: whole, gapless, balanced, and cut where a plain median lies."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.llm.sharding import fit_shards, write_shards
from larder.llm.storage import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def made_up_docs():
    """Invented texts: a third are copies in one source; also nulls, an empty, a long and a repeated one."""
    rng = random.Random(3)
    docs = [(k, "x" * rng.randint(1, 400), rng.choice(["en", "de", None]), f"s{rng.randint(0, 9)}", k, "old") for k in range(400)]
    docs += [(1000 + k, "copy " * 30, "en", "hot", 7, None) for k in range(200)]
    return [*docs, (2000, None, None, None, None, None), (2001, "", "en", "s1", 0, ""), (None, "no id", "en", "s2", 5, ""),
            (2002, "y" * 3000, "en", "s1", 3000, ""), docs[5], docs[5]]


def write(spark, docs, **options):
    return write_shards(spark.createDataFrame(docs, SCHEMA), Workspace(spark, "shard-test").folder("docs"), **options)


def test_shards_hold_every_row_once_and_near_equal_bytes(spark):
    docs = made_up_docs()
    for options in ({"shards": 7}, {"shards": 1}, {"target_bytes": 20_000}, {"shards": 5, "file_bytes": 4_000}):
        rows = write(spark, docs, **options).collect()
        assert sorted((r.doc_id, r.text, r.lang) for r in rows if r.doc_id is not None) == sorted(d[:3] for d in docs if d[0] is not None)
        assert len(rows) == len(docs)
        shards = {}
        for r in rows:
            shards.setdefault(r.shard, []).append(r)
        sizes = [sum(len(r.text or "") + 8 for r in held) for held in shards.values()]
        total, count = sum(sizes), options.get("shards") or -(-sum(sizes) // 20_000)
        assert sorted(shards) == list(range(count))
        assert all(abs(size - total / count) <= 3008 for size in sizes)  # the longest document
        assert all(sorted(r.slot for r in held) == list(range(len(held))) for held in shards.values())


def test_cut_is_the_weighted_median_of_the_widest_axis(spark):
    rng = random.Random(4)
    points = [(rng.randint(1, 50), [rng.randint(0, 1000) << 24 | k, rng.randint(0, 4000) << 24 | k]) for k in range(300)]
    axis, cut, left = fit_shards(spark.createDataFrame(points, "size long, places array<long>"), 3).levels[0]
    assert (axis[0], left[0]) == (1, 1)
    share = lambda place: abs(sum(size for size, at in points if at[1] <= place) - sum(size for size, _ in points) / 3)
    assert share(cut[0]) <= min(share(at[1]) for _, at in points) + 1


def test_empty_and_tiny_tables(spark):
    assert write(spark, [], shards=3).count() == 0
    rows = write(spark, made_up_docs()[:2], shards=4).collect()
    assert len({r.shard for r in rows}) == 2 and {r.slot for r in rows} == {0}


def test_like_documents_stay_together(spark):
    docs = [(k, "z" * 92, "en", "ab"[k % 2], 92, None) for k in range(200)]
    found = write(spark, docs, shards=2).groupBy("shard").agg(F.countDistinct("source").alias("n")).collect()
    assert [r.n for r in found] == [1, 1]
