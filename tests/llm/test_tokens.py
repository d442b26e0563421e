"""Token operators against the tokenizer libraries on whole texts."""

from __future__ import annotations

import base64
import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from larder.llm.encoding import SPLIT, PartCache, decode_ids, encode_texts
from larder.llm.packing import non_negative_least_squares, pack_documents, packing_plan

# Invented texts with awkward white space, scripts and long runs.
TEXTS = [
    None, "", " ", "a", "a  b\n\n c\t\td  ", "it's  we'll 'tis  x y", "\x1c\x1d a\x1f b", "日本語 テキスト ééé 👩‍👩‍👧 1234567",
    "<|endoftext|> is text", "word " * 900, "x" * 700, " " * 500 + "y" + "\n" * 333 + "z", "ab  cd\n\n\n" * 200, "don't　stop " * 100,
    "!?" * 400 + " end", "line one\nline two\n" * 150,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, row int, ids string").repartition(3)


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for sizes in ({}, {"chunk": 100, "overlap": 30}, {"chunk": 64, "overlap": 3}):
        found = {r.doc_id: r for r in decode_ids(encode_texts(docs, path, **sizes), path).collect()}
        assert len(found) == len(TEXTS)
        for k, text in enumerate(TEXTS):
            assert np.frombuffer(found[k].ids, "<u4").tolist() == plain.encode_ordinary(text or ""), (sizes, k)
            assert bytes(found[k].decoded) == (text or "").encode()


def test_the_part_cache_stays_small():
    cache = PartCache(lambda part: [len(part)])
    tracemalloc.start()
    try:
        for k in range(600_000):
            cache.ids(f" {k}")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 48 << 20, peak


def check_packing(rows, expected, window):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(expected)
    for doc, ids in expected.items():
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= window
    return sequences


def test_every_id_is_packed_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(TEXTS)}
    for window, step in ((2048, 8), (64, 4)):
        check_packing(pack_documents(docs, path, window=window, step=step).collect(), expected, window)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, path + ".json").count() == 0
    assert encode_texts(docs, path + ".tiktoken").count() == 0


@pytest.mark.parametrize("scale, most", [(3, 0.03), (3000, 0.002)])
def test_plan_uses_every_piece_and_wastes_little(scale, most):
    rng = np.random.default_rng(3)
    counts = rng.poisson(scale * np.linspace(2, 0.5, 256))
    plan = packing_plan(counts)
    used = np.zeros(257, np.int64)
    for shape, repeats in plan:
        assert sum(shape) <= 256 and repeats > 0
        np.add.at(used, list(shape), repeats)
    assert (used[1:] == counts).all()
    sequences = sum(repeats for _, repeats in plan)
    assert 1 - (counts * np.arange(1, 257)).sum() / (256 * sequences) <= most


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(4)
    matrix, target = rng.random((12, 30)), rng.random(12) * 5
    x = non_negative_least_squares(matrix, target)
    slope = matrix.T @ (target - matrix @ x)
    assert (x >= 0).all() and slope.max() < 1e-6 and abs(slope[x > 0]).max() < 1e-6
