"""Licence statements in texts: a trained paragraph classifier, confirmed by templates."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from larder.llm.shingles import mix, word_hashes

#: Usual statements of each licence family.
STATEMENTS = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Licensed under the GNU Affero General Public License, version 3.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC0": ["This work is dedicated to the public domain under CC0 1.0 Universal.", "Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC-ND 4.0.",
    ],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License v2.0 or later.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GPL, version 3.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "all rights reserved": ["All rights reserved.", "Copyright 2020 by the authors. All rights reserved.", "No part of this publication may be reproduced without prior written permission of the publisher."],
}
#: Statements of other licences, from which the classifier learns what an unknown one looks like.
UNLISTED = {
    "Artistic": ["This package is free software; you may redistribute it under the terms of the Artistic License 2.0."],
    "Boost": ["Distributed under the Boost Software License, Version 1.0.", "Permission is hereby granted to any person or organization obtaining a copy of the software to use, reproduce, display and distribute it"],
    "CDDL": ["The contents of this file are subject to the terms of the Common Development and Distribution License."],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "EUPL": ["Licensed under the European Union Public Licence, version 1.2."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "OFL": ["This font software is licensed under the SIL Open Font License, Version 1.1."],
    "PostgreSQL": ["Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"],
    "public domain": ["The authors have placed this software in the public domain.", "This file was released into the public domain by its author."],
    "WTFPL": ["Everyone is permitted to copy and distribute verbatim or modified copies of this license document"],
    "zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
}
#: Sentences that share words with licences but grant nothing.
OTHERS = [
    "She lost her driving license on the way to work.", "The public was free to use the library.", "All rooms are reserved for the guests.",
    "He studied at MIT and later at Berkeley.", "The new version was released under pressure.", "The general gave his permission in writing.",
    "Apache is also the name of a helicopter.", "This work is the result of many years.", "All people have rights.", "Copies of the documentation are on the table.",
]
NOTHING = "none"
UNKNOWN = "unknown"
_BITS = 18
_BREAK = word_hashes(b"\x00")[0]


def _paragraphs(text: str, *widths: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Word hashes of a text, letters and digits only, and its windows (line, first word, end).

    For each of ``widths``, a line of up to so many words is one window; a longer
    one has several that overlap by half.
    """
    plain = text.replace("\x00", " ").replace("\n", " \x00 ").translate(_MARKS)
    words = word_hashes(plain.encode("utf-8", "replace"))
    breaks = np.flatnonzero(words == _BREAK)
    windows = []
    for line, (start, end) in enumerate(zip([0, *(breaks + 1)], [*breaks, len(words)], strict=True)):
        for width in widths:
            for first in range(start, max(end - width // 2, start + 1), width // 2):
                if first < end:
                    windows.append((line, first, min(first + width, end)))
    return words, list(dict.fromkeys(windows))


_MARKS = str.maketrans({c: " " for c in "\"'()[]{}<>,;:.!?*#/|_"})


def _features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - _BITS)
    return (mix(words) >> shift).astype(np.int64), (mix(words[:-1] * np.uint64(3) + words[1:]) >> shift).astype(np.int64)


class LicenceClassifier:
    """Logistic regression over the words and word pairs of a paragraph.

    ``temperature`` makes its probabilities fit held-out paragraphs.  Half of what
    it learns from are licences; of real windows, at most about ``rate`` are.  What is
    likely a licence, but less than ``sure`` of any one family or only partly like
    its statements, is ``unknown``.  Long lines are judged in windows of each of
    ``widths`` words, so that neither short nor long statements drown in others.
    """

    def __init__(self, widths: tuple[int, ...] = (8, 20, 60), sure: float = 0.5, alike: float = 0.6, rate: float = 0.1):
        self.families, self.widths, self.sure, self.alike, self.temperature = [NOTHING, *sorted(STATEMENTS), UNKNOWN], widths, sure, alike, 1.0
        self.prior = np.array([np.log((1 - rate) / rate)] + [0.0] * (len(self.families) - 1))
        self.weights = np.zeros((1 << _BITS, len(self.families)), np.float32)
        self.bias = np.zeros(len(self.families))
        self.templates = {f: [np.unique(_features(_paragraphs(t, 10**6)[0])[1]) for t in texts] for f, texts in STATEMENTS.items()}

    def _scores(self, words: np.ndarray, windows) -> np.ndarray:
        one, two = _features(words)
        total = np.zeros((len(words) + 1, len(self.families)))
        np.cumsum(self.weights[one], axis=0, out=total[1:], dtype=float)
        pairs = np.zeros((len(words) + 1, len(self.families)))
        np.cumsum(self.weights[two], axis=0, out=pairs[1 : len(words)], dtype=float)
        start, end = np.array([w[1] for w in windows]), np.array([w[2] for w in windows])
        return self.bias + total[end] - total[start] + pairs[end - 1] - pairs[start]

    def fit(self, plain_lines: list[str], copies: int = 20, rounds: int = 100, seed: int = 3, unlisted: dict[str, list[str]] = UNLISTED) -> LicenceClassifier:
        """Learn from the statements, varied and put between ordinary words, against ``plain_lines`` and ``OTHERS``."""
        draw = random.Random(seed)
        pool = " ".join(plain_lines).split()[:100_000] or ["word"]
        some = lambda most: draw.choices(pool, k=draw.choice([0, 0, draw.randint(1, most)]))
        texts, labels = [], []
        known = [(family, statement) for family, statements in STATEMENTS.items() for statement in statements]
        for family, statement in known + [(UNKNOWN, statement) for statements in unlisted.values() for statement in statements]:
            for _ in range(copies):
                words, before = [w for w in statement.split() if draw.random() > 0.05], some(15)
                line, width = [*before, *words, *some(15)], draw.choice(self.widths)
                if len(words) <= 1.5 * width:  # a window that holds most of the statement
                    most = min(width, len(words)) * 3 // 4
                    first = max(0, draw.randint(len(before) + most - width, len(before) + len(words) - most))
                    line = line[first : first + width]
                texts.append(" ".join(line))
                labels.append(self.families.index(family))
        clean = [line for line in plain_lines if line.strip() and not self._template(word_hashes(line.translate(_MARKS).encode("utf-8", "replace")))[1] >= self.alike]
        pieces = [line.split() for line in clean]
        pieces = [p[k : k + width] for p in pieces for width in self.widths[:-1] if len(p) > width for k in [draw.randrange(len(p) - width)]]
        ordinary = [*clean, *map(" ".join, pieces), *(" ".join([*some(15), *o.split(), *some(15)]) for o in OTHERS for _ in range(copies))]
        texts, labels = texts + ordinary, np.array(labels + [0] * len(ordinary))
        rows = [np.unique(np.concatenate(_features(word_hashes(t.replace("\n", " ").translate(_MARKS).encode("utf-8", "replace"))))) for t in texts]
        columns, place = np.unique(np.concatenate(rows), return_inverse=True)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        held = np.arange(len(rows)) % 5 == 0
        weights, speed = np.zeros((len(columns), len(self.families))), np.full((len(columns), 1), 1e-8)
        share = np.where(held, 0.0, np.where(labels == 0, 0.5 / max(1, (labels == 0).sum()), 0.5 / max(1, (labels > 0).sum())))
        truth = np.eye(len(self.families))[labels]
        order = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[order], np.arange(len(columns)))
        starts = np.cumsum([0, *map(len, rows[:-1])])
        full = np.array([len(r) > 0 for r in rows])
        bias = np.zeros(len(self.families))
        for _ in range(rounds):
            scores = bias + np.where(full[:, None], np.add.reduceat(np.vstack((weights[place], np.zeros(len(self.families)))), starts, axis=0), 0)
            error = (truth - _softmax(scores)) * share[:, None]
            slope = np.add.reduceat(error[row[order]], ends, axis=0) - 1e-6 * weights
            speed += (slope**2).sum(axis=1, keepdims=True)
            weights += 0.3 * slope / np.sqrt(speed)
            bias += 2.0 * error.sum(axis=0)
        self.weights[columns], self.bias = weights, bias
        loss = lambda t: -np.log(_softmax(scores[held] / t)[np.arange(held.sum()), labels[held]] + 1e-12).mean()
        self.temperature = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 4.0), key=loss)
        return self

    def _template(self, words: np.ndarray, family: str | None = None) -> tuple[str, float]:
        """The family whose statement has the largest share of its word pairs here, and that share."""
        here = _features(words)[1] if len(words) > 1 else np.zeros(0, np.int64)
        names = [family] if family else self.templates
        return max(((f, float(np.isin(t, here).mean())) for f in names for t in self.templates[f]), key=lambda x: x[1])

    def scan(self, text: str) -> list[tuple[int, str, float, float]]:
        """(line, family, probability, template share) of each line that states a licence."""
        words, windows = _paragraphs(text, *self.widths)
        if not windows:
            return []
        chance = _softmax(self._scores(words, windows) / self.temperature + self.prior)
        found: dict[int, tuple[str, float, float]] = {}
        for number in np.flatnonzero(chance[:, 0] < 1 - self.sure):
            line, start, end = windows[number]
            best = int(chance[number, 1:-1].argmax()) + 1
            family, probability = self.families[best], float(chance[number, best])
            alike = self._template(words[start:end], family)[1]
            if probability < self.sure or alike < self.alike:
                family, probability = UNKNOWN, float(1 - chance[number, 0])
            if line not in found or (family != UNKNOWN, alike) > (found[line][0] != UNKNOWN, found[line][2]):
                found[line] = (family, probability, alike)
        return [(line, *rest) for line, rest in sorted(found.items())]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 200) -> LicenceClassifier:
    """Train with about ``sample_rows`` texts, chosen by a hash of their id, as examples of ordinary paragraphs."""
    texts = docs.filter(F.length(text) < 20_000).select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    share = min(1.0, sample_rows / max(1, texts.count()))
    drawn = texts.filter(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) < int(share * (1 << 30))).select("text").toPandas()["text"]
    return LicenceClassifier().fit(sorted({line for text in drawn for line in text.split("\n")}))


def find_licences(docs: DataFrame, classifier: LicenceClassifier, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, line, licence, probability, similarity) of every line of a text that states a licence.

    ``line`` counts from 0.  ``licence`` is a family, or ``unknown`` where no
    family is likely enough or no known statement of it is there.  Null and
    empty texts state nothing; repeated rows are each scanned.
    """
    classifier = docs.sparkSession.sparkContext.broadcast(classifier)  # a fixed number of weights, 14 MB

    @F.pandas_udf("array<struct<line:int,licence:string,probability:double,similarity:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("line", "licence", "probability", "similarity")
        return pd.Series([[dict(zip(names, row, strict=True)) for row in classifier.value.scan(text)] for text in texts])

    found = docs.select(F.col(doc_id), scan(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("_found"))
    return found.select(doc_id, F.inline("_found"))
