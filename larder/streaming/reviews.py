"""Reviews into the silver review fact as an append-only stream.

Each review is classified in the micro-batch that first reads it and the
answer is stored with the row, so the classifier (possibly a paid model
call) never runs again for a stored review, and a restart resumes after the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.operators.classify import Model
from larder.plans.reviews import review_fact_columns, review_rules
from larder.streaming.checked import append_checked


def stream_reviews_to_silver(reviews: DataFrame, fact_path: str, checkpoint: str, model: Model | None = None,
                             processing_time: str | None = None) -> StreamingQuery:
    """Append classified, rule-checked reviews to the review fact, with each micro-batch's rule counts."""
    return append_checked(review_fact_columns(reviews, model), review_rules(), fact_path, checkpoint,
                          processing_time=processing_time)
