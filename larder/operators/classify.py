"""Review classification: the default lexicon, or a caller's model as a pandas UDF.

A model is any Python callable that maps a pandas Series of prompts to a
Series of JSON answers (for example a client for a hosted language model).  It
runs as an iterator pandas UDF, so prompts travel to Python in Arrow batches,
and the UDF is marked nondeterministic so the optimizer never evaluates it
twice for one row (for instance once under a pushed-down filter and once in
the projection).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from larder.functions.reviews import lexicon_answer, lexicon_matches, review_prompt
from larder.functions.evaluation import parse_once

Model = Callable[[pd.Series], pd.Series]


def model_udf(model: Model):
    """Wrap a batch model as a nondeterministic iterator pandas UDF over prompts."""

    @pandas_udf("string")
    def ask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for prompts in batches:
            answers = pd.Series([None] * len(prompts), index=prompts.index, dtype=object)
            present = prompts.notna()
            if present.any():
                answers[present] = list(model(prompts[present]))
            yield answers

    return ask.asNondeterministic()


def classify_reviews(reviews: DataFrame, model: Model | None = None) -> DataFrame:
    """Add ``analysis_json``: one answer per non-NULL review text, NULL otherwise.

    The answer is produced through a one-row generator, so later filters on
    fields read from it cannot be pushed below it and re-run the classifier.
    """
    if model is None:
        text = F.col("review_text")
        matched = reviews.select("*", parse_once(F.when(text.isNotNull(), lexicon_matches(text)).alias("_m")))
        return matched.select(*reviews.columns, lexicon_answer("_m").alias("analysis_json"))
    answer = model_udf(model)(review_prompt("review_text"))
    return reviews.select("*", parse_once(answer.alias("analysis_json")))
