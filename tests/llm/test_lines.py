"""Repeated lines against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

from larder.llm import lines as search
from larder.llm.lines import differing_part, drop_repeated_lines, repeated_lines, strip_repeated_lines

SCHEMA = "doc_id long, text string, line string, kept int"


def form(line):
    return re.sub(r"[\W_]+", " ", line.lower()).strip()


def within(a, b, most):
    """Whether at most ``most`` edits make ``a`` equal to ``b``."""
    far = most + 1
    row = {j: j for j in range(min(len(b), most) + 1)}
    for i, x in enumerate(a, 1):
        last, row = row, {}
        for j in range(max(0, i - most), min(len(b), i + most) + 1):
            row[j] = min(last.get(j, far) + 1, row.get(j - 1, far) + 1, last.get(j - 1, far) + (x != b[j - 1])) if j else i
        if not row or min(row.values()) > most:
            return False
    return row.get(len(b), far) <= most


def made_up_docs():
    """Invented lines: shared, edited by a letter or a word, blank, and unique ones."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    shared = [" ".join(word() for _ in range(n)) for n in (3, 8, 30, 60, 90)]
    docs = []
    for doc in range(60):
        lines = [" ".join(word() for _ in range(12)), "", "---"]
        for line in rng.sample(shared, 2):
            words = line.split(" ")
            if rng.random() < 0.6:
                words[rng.randrange(len(words))] += rng.choice("xyz")
            lines.append(rng.choice([" ".join(words), " ".join(words).upper() + "!"]))
        rng.shuffle(lines)
        docs.append((doc, "\n".join(lines)))
    return [*docs, (100, None), (101, ""), (102, docs[0][1]), (None, docs[0][1]), (103, "unique only")]


def test_repeats_equal_brute_force(spark):
    docs = made_up_docs()
    table = spark.createDataFrame([(d, t, "clash", 1) for d, t in docs], SCHEMA)
    lines = [(d, k, form(line)) for d, t in docs if t is not None and d is not None for k, line in enumerate(t.split("\n")) if form(line)]
    forms = sorted({f for _, _, f in lines})
    root = {f: f for f in forms}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    near = 0
    for i, a in enumerate(forms):
        for b in forms[i + 1 :]:
            most = max(len(a), len(b)) * 10 // 100
            if within(a, b, most):
                root[find(a)] = find(b)
                near += 1
    first = {}
    for d, k, f in sorted(lines):
        first.setdefault(find(f), (d, k))
    expected = {(d, k): first[find(f)] for d, k, f in lines if first[find(f)] != (d, k)}
    found = repeated_lines(table).collect()
    assert near > 20 and len(found) == len(expected)
    assert {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line) for r in found} == expected

    left = {r.doc_id: r.text for r in drop_repeated_lines(table).collect()}
    gone = {doc for doc, text in docs if doc is not None and text and all(not form(x) or (doc, k) in expected for k, x in enumerate(text.split("\n")))}
    assert 102 in gone and set(left) == {d for d, _ in docs} - gone
    for doc, text in docs:
        if doc in left:
            whole = text is None or doc is None
            assert left[doc] == (text if whole else "\n".join(x for k, x in enumerate(text.split("\n")) if (doc, k) not in expected))


def test_nine_tenths_of_one_letter_edits_are_found_at_every_length(spark, sf001):
    """Each line of the documents that may lose a letter, and the same with one letter changed, inserted or left out."""
    rng = random.Random(7)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").select("text").collect() if r.text]
    lines = sorted({form(line) for text in texts for line in text.split("\n") if len(form(line)) >= 11})
    edited = []
    for line in lines:
        k = rng.choice([k for k, x in enumerate(line) if x != " "])
        edited.append(line[:k] + rng.choice(["\u0394", "", line[k] + "\u0394"]) + line[k + 1 :])
    rows = [(k, line, "", 1) for k, line in enumerate(lines)] + [(k + 1_000_000, line, "", 1) for k, line in enumerate(edited)]
    gone = {r.doc_id for r in repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    classes = {}
    for k, line in enumerate(lines):
        words = line.count(" ") + 1
        classes.setdefault(sum(words >= least for least in (5, 10, 20, 50)), []).append(k + 1_000_000 in gone)
    shares = {name: sum(found) / len(found) for name, found in sorted(classes.items())}
    assert len(shares) == 5 and min(shares.values()) >= 0.9, shares


def test_edits_spread_over_the_whole_limit_are_found(spark):
    """Invented lines, each with a copy that has as many edits as are allowed, at even distances or anywhere."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    rows = []
    for number, length in enumerate([*range(10, 130), *range(130, 1500, 23)] * 2):
        line = form(" ".join(word() for _ in range(length // 3 + 1))[:length])
        most, edited = len(line) * 10 // 100, list(line)
        places = [k * len(line) // most + rng.randrange(2) for k in range(most)] if number % 2 else rng.sample(range(len(line)), most)
        for k in places:
            if k < len(line) and line[k] != " ":
                edited[k] = rng.choice(["z", "", line[k] + "z"] if number % 3 else ["z"])
        edited = "".join(edited)
        if within(line, form(edited), max(len(line), len(form(edited))) * 10 // 100):
            rows += [(number, line, "", 1), (number + 1_000_000, edited, "", 1)]
    found = {r.doc_id for r in repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(rows) > 600 and {doc for doc, *_ in rows if doc >= 1_000_000} <= found


def test_a_search_in_turns_finds_the_same_pairs(spark, monkeypatch):
    forms = sorted({form(line) for _, text in made_up_docs() if text for line in text.split("\n") if form(line)})
    table = spark.createDataFrame([(x.encode(), x) for x in forms], "print binary, form string").localCheckpoint()
    whole = search.candidate_pairs(table, 90)
    monkeypatch.setattr(search, "TURN", 20)
    turns = search.candidate_pairs(table, 90)
    found = [{(bytes(r.print), bytes(r.other)) for r in turn.distinct().collect()} for turn in turns]
    assert len(whole) == 1 and len(turns) == search.TURNS and sum(map(bool, found)) > 1
    assert set().union(*found) == {(bytes(r.print), bytes(r.other)) for r in whole[0].distinct().collect()}


def test_only_the_differing_part_of_two_lines_is_compared(spark):
    pairs = [("a b c d", "a x c d"), ("a b", "a b b"), ("a b a b", "a b"), ("one", "two three"), ("same", "same"), ("a bc d", "a b c d")]
    rng = random.Random(3)
    some = lambda: " ".join(rng.choices(["a", "b", "ab", "ba"], k=rng.randint(1, 7)))
    pairs += [(some(), some()) for _ in range(300)]
    table = spark.createDataFrame(pairs, "a string, b string").withColumn("part", differing_part("a", "b"))
    found = table.selectExpr("part.a", "part.b", "levenshtein(a, b) as whole", "levenshtein(part.a, part.b) as cut").collect()
    assert [(r.a, r.b) for r in found[:6]] == [("b ", "x "), ("", "b "), ("a b ", ""), ("one ", "two three "), ("", ""), ("bc ", "b c ")]
    assert all(r.whole == r.cut for r in found)


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rows = [(1, "a line that is here twice\nfirst", "", 1), (2, "a line that is here twice\nsecond", "", 1), (2, "unique beginning\nthird", "", 1),
            (3, "the same row again", "", 1), (3, "the same row again", "", 1)]
    found = strip_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.text for r in found.collect()) == ["a line that is here twice\nfirst", "second", "the same row again", "unique beginning\nthird"]
    assert [[tuple(x) for x in r.removed] for r in found.filter("removed is not null").collect()] == [[(0, 1, 0)]]


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
