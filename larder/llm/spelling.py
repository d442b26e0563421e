"""Spelling variants: words one edit apart, grouped under the form that is used most.

Letters are hashed to a few symbols.  Two words one edit apart have reduced words that are
equal or one edit apart, so every word meets the vocabulary through the one-edit
neighbourhood of its reduced word, and the original strings decide.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.shingles import mix
from larder.llm.storage import Workspace

#: More symbols mean larger neighbourhoods, but fewer unrelated words that meet in one.
SYMBOLS = 8
#: Letters are A-Z and U+00C0 to U+00FF; in Latin-1 each is one byte.
_LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_SYMBOL = np.array([zlib.crc32(bytes([b])) % SYMBOLS + 1 for b in range(256)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
#: Words counted in a task before they are handed on.
_HELD_WORDS = 1 << 20

Respell = Callable[[int | None, bytes], bytes]


def word_runs(text: str | None) -> Counter:
    """How often each run of letters stands in a text, A-Z in lower case, as Latin-1 bytes."""
    return Counter((text or "").encode("latin-1", "replace").translate(_LETTER_BYTES).split())


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 5, least: int = 3,
                respell: Respell | None = None) -> DataFrame:
    """(word, n) of words with at least ``shortest`` letters that stand ``least`` times or more in all texts.

    ``respell(doc_id, word)`` may change a word (Latin-1 bytes) before it is counted, for
    instance by a source's known faults; it must not make words longer.  Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()

        def told():
            rows = [(word.decode("latin-1"), n) for word, n in total.items() if len(word) >= shortest]
            total.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], ["word", "n"])

        for batch in batches:
            for doc, text in zip(*[column.to_pylist() for column in batch.columns]):
                for word, n in word_runs(text).items():
                    if len(word) >= shortest:
                        total[respell(doc, word) if respell else word] += n
                if len(total) > _HELD_WORDS:
                    yield told()
        yield told()

    counted = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _reduced_keys(words: np.ndarray, neighbours: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, same) for a matrix of equally long words: hashes of their reduced words, then of what lies around these.

    A pair is met from one side only: from the longer word by leaving a symbol out, or from
    that with the smaller symbol by putting a larger one in its place.  So insertions need no keys.
    """
    count, length = words.shape
    symbols = _SYMBOL[words]
    power = np.full(length, _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    value = symbols * power
    whole = value.sum(1, dtype=np.uint64)
    rows, keys = [np.arange(count)], [mix(whole + np.uint64(length))]
    if neighbours:
        before = np.cumsum(value, 1, dtype=np.uint64)
        for k in range(length):
            new = np.flatnonzero(symbols[:, k] != symbols[:, k - 1]) if k else np.arange(count)  # once for equal neighbours
            left = before[new, k] - value[new, k] + (whole[new] - before[new, k]) * _BACK
            rows.append(new)
            keys.append(mix(left + np.uint64(length - 1)))
            for symbol in range(2, SYMBOLS + 1):
                new = np.flatnonzero(symbols[:, k] < symbol)
                rows.append(new)
                keys.append(mix(whole[new] + (np.uint64(symbol) - symbols[new, k]) * power[k] + np.uint64(length)))
    row, key = np.concatenate(rows), np.concatenate(keys).view(np.int64)
    return row, key, np.arange(len(row)) < count


def _keyed(words: DataFrame, neighbours: bool) -> DataFrame:
    """(key, same, word, n) for each word by its reduced word (``same``), and by the keys around it if asked for."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
            lengths = np.array([len(w) for w in letters], np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                matrix = np.frombuffer(b"".join(letters[r] for r in rows), np.uint8).reshape(len(rows), length)
                step = max(1, (1 << 18) // (int(length) * SYMBOLS))
                for at in range(0, len(rows), step):
                    row, key, same = _reduced_keys(matrix[at : at + step], neighbours)
                    taken = batch.take(pa.array(rows[at : at + step][row]))
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(same), *taken.columns], ["key", "same", "word", "n"])

    return words.select("word", "n").mapInArrow(make, "key long, same boolean, word string, n long")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    Words are near if one inserted, deleted or replaced letter makes them equal.  A
    word's form is its near word with the largest n (the smallest word of equal ones), if
    that is at least ``times`` the word's own n, or else null.  Following forms leads to the
    root, which is the word itself where it has no form.  ``n_near`` counts near words.

    Words must be distinct and consist of letters up to U+00FF.
    """
    work = Workspace(words.sparkSession, "spelling")
    words = work.keep(words, "words")
    other = _keyed(words, neighbours=False).select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    once = ~F.col("same") | (F.col("word") < F.col("other"))  # equal reduced words meet from both sides
    met = _keyed(words, neighbours=True).join(other, "key").filter(once & (F.levenshtein("word", "other", 1) == 1))
    both = F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                   F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    near = met.select(F.explode(both).alias("p")).select("p.*")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    told = words.join(best, "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))
    strong = -F.col("best.less") >= times * F.col("n")
    told = work.keep(told.select("word", "n", "n_near", F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.less")).alias("form_n")), "forms")

    # Each step doubles the distance covered; n at least doubles along a chain, so chains are short.
    roots, more = told.filter("form is not null").select("word", F.col("form").alias("root")), True
    while more:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work.keep(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        more = roots.filter("moved").limit(1).count() > 0
        roots = roots.drop("moved")
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
