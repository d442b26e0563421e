"""Language and licence classifiers on texts that they have not seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.languages import fit_languages, held_out, identify_languages
from larder.llm.licences import UNLISTED, LicenceClassifier, find_licences

# Syllables of two made-up languages.
SYLLABLES = {"xa": "ka to mi re so lu".split(), "xb": "brim schol treng wusk flant grop".split()}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(k, text(rng, lang, rng.randint(3, 60)), lang, "clash") for k, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    odd = [(1000, None, "xa", ""), (1001, "", None, ""), (1002, "12 !? 34", None, ""), (1003, text(rng, "xb", 90_000), None, ""), (1004, "A", None, ""), (1005, "1 a 2", None, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = identify_languages(docs.withColumn("held", held_out()), fit_languages(docs.filter(~held_out()))).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if r.held and r.doc_id < 1000]
    assert np.mean([r.lang_pred == r.lang for r in unseen]) > 0.98
    assert {r.lang_pred for r in found if r.doc_id >= 1004} <= {"xa", "xb"}
    assert {r.doc_id: r.lang_pred for r in found if 1000 <= r.doc_id < 1004} == {1000: "und", 1001: "und", 1002: "und", 1003: "xb"}
    untaught = identify_languages(docs, fit_languages(docs.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_few_texts_at_once_are_sent_to_python(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    docs = spark.range(3000).selectExpr("id as doc_id", "'kato mire' as text", "'xa' as lang").coalesce(1)
    told = identify_languages(docs, fit_languages(docs))
    sizes = told.select("score").mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows]}) for b in batches), "rows long")
    assert max(r.rows for r in sizes.collect()) <= 1000
    spark.conf.set(name, before)


def test_licence_lines_are_found_among_ordinary_ones(spark):
    rng = random.Random(2)
    classifier = LicenceClassifier().fit([text(rng, lang, rng.randint(3, 60)) for lang in SYLLABLES for _ in range(300)])
    plain = [text(rng, "xa", 12) for _ in range(200)]
    # Statements as they could stand in a text; the names are made up.
    lines = {
        "MIT": "released under the MIT license", "GPL": "This work is licensed under the GNU General Public License, version 2.",
        "all rights reserved": "Copyright 1999 Some Body. All rights reserved.", "Apache": "Licensed under the Apache License, Version 2.0",
    }
    rows = [(k, f"{plain[k]}\n{line}\n\n{plain[k + 1]}", 0) for k, line in enumerate(lines.values())]
    rows += [(10, None, 0), (11, "", 0), (12, "\n".join(plain), 0)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string, line int"), classifier).collect()
    assert {(r.doc_id, r.line, r.licence) for r in found} == {(k, 1, family) for k, family in enumerate(lines)}


def test_licence_statement_inside_a_long_line():
    rng = random.Random(2)
    classifier = LicenceClassifier().fit([text(rng, lang, rng.randint(3, 60)) for lang in SYLLABLES for _ in range(300)])
    line = f"{text(rng, 'xa', 12)} Licensed under the Apache License, Version 2.0. {text(rng, 'xa', 12)}"
    assert [found[1] for found in classifier.scan(line)] == ["Apache"]


UNSEEN = ("ISC", "Unlicense", "zlib")


@pytest.fixture(scope="module")
def without_unseen():
    rng = random.Random(2)
    plain = [text(rng, lang, rng.randint(3, 60)) for lang in SYLLABLES for _ in range(300)]
    return LicenceClassifier().fit(plain, unlisted={k: v for k, v in UNLISTED.items() if k not in UNSEEN})


missed = pytest.mark.xfail(reason="shares too few words with the statements of other licences", strict=False)


@pytest.mark.parametrize("family, number", [("ISC", 0), ("Unlicense", 0), pytest.param("Unlicense", 1, marks=missed), ("zlib", 0)])
def test_statements_of_licences_never_seen_are_unknown(without_unseen, family, number):
    assert [found[1] for found in without_unseen.scan(UNLISTED[family][number])] == ["unknown"]
