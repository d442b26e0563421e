"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from larder.llm.spelling import count_words, group_variants

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def plain_groups(words, times=2):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= times * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(6)
    words = {}
    for _ in range(60):  # invented words and edits of edits, with doubled letters and letters beyond ASCII
        word = "".join(rng.choices("aabcé÷ß", k=rng.randint(5, 9)))
        for _ in range(6):
            words[word] = rng.choice([3, 4, 8, 8, 20, 50, 200])
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abxÿ") + word[k:], word[:k] + rng.choice("abxÿ") + word[k + 1 :]])
    words |= {"x" * 300: 3, "x" * 299: 9, "x" * 301: 30}
    found = group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    expected = plain_groups(words)
    assert len(found) == len(words) and sum(form is not None for _, form, *_ in expected) > 50
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected


def test_words_of_texts(spark):
    docs = [(1, "Hello hello HELLO, été Étéé-étéé Étéé étéé"), (2, None), (3, ""), (4, "中文hello中 many×many x1hello"), (None, "hello"), (4, "ŽHello")]
    table = spark.createDataFrame([(d, t, "clash", 1) for d, t in docs], SCHEMA)
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t in docs for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expected = {(w, n) for w, n in counts.items() if len(w) >= 4 and n >= 2}
    assert {tuple(r) for r in count_words(table, shortest=4, least=2).collect()} == expected
    shorter = count_words(table, least=1, respell=lambda doc, word: word[1:] if doc == 1 else word).collect()
    assert {(r.word, r.n) for r in shorter} == {("hello", 4), ("many×many", 1)}


def test_no_words(spark):
    assert group_variants(count_words(spark.createDataFrame([], SCHEMA))).count() == 0
