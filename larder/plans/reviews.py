"""Silver review fact and the review-side gold table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F

from larder.functions.money import mean_of_ints_half_up
from larder.functions.reviews import SENTIMENTS, analysis_fields
from larder.operators.classify import Model, classify_reviews
from larder.operators.quality import expect_all_or_drop
from larder.functions.evaluation import parse_once

REVIEW_COLUMNS = ["review_id", "order_id", "customer_id", "restaurant_id", "rating", "review_text"]
FACT_REVIEW_COLUMNS = REVIEW_COLUMNS + [
    "analysis_json", "sentiment",
    "issue_delivery", "issue_delivery_reason", "issue_food_quality", "issue_food_quality_reason",
    "issue_pricing", "issue_pricing_reason", "issue_portion_size", "issue_portion_size_reason",
    "review_timestamp",
]


def review_rules() -> dict[str, Column]:
    """The two review rules: a valid sentiment (exact lower case) and a non-negative rating."""
    return {
        "valid_sentiment": F.col("sentiment").isin(*SENTIMENTS),
        "non_negative_rating": F.col("rating") >= 0,
    }


def review_fact_columns(reviews: DataFrame, model: Model | None = None) -> DataFrame:
    """Every review with the classifier's answer and its nine fields, before any rule is applied."""
    analysed = classify_reviews(reviews.select(*REVIEW_COLUMNS, "review_timestamp"), model)
    parsed = analysed.select("*", parse_once(F.struct(*analysis_fields("analysis_json")).alias("_a")))
    return parsed.select(*REVIEW_COLUMNS, "analysis_json", "_a.*", "review_timestamp")


def fact_reviews(
    reviews: DataFrame, model: Model | None = None, observation: Observation | str | None = None
) -> DataFrame:
    """Classified reviews that pass both rules, with the answer and its nine fields."""
    return expect_all_or_drop(review_fact_columns(reviews, model), review_rules(), observation)


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews the silver rules can keep whatever the classifier says: rating >= 0 and text present."""
    return reviews.filter((F.col("rating") >= 0) & F.col("review_text").isNotNull())


def review_stats(fact: DataFrame, key: str) -> DataFrame:
    """Per key: distinct reviews, mean rating half-up to two places, star counts, and
    sentiment counts if the reviews are classified."""
    c = F.col
    sentiments = SENTIMENTS if "sentiment" in fact.columns else []
    return fact.groupBy(key).agg(
        F.countDistinct("review_id").alias("total_reviews"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rating_n"),
        *[F.count_if(c("rating") == r).alias(f"rating_{r}_count") for r in (5, 4, 3, 2, 1)],
        *[F.count_if(c("sentiment") == s).alias(f"sentiment_{s}_count") for s in sentiments],
    ).withColumn("avg_rating", mean_of_ints_half_up("_rating_sum", "_rating_n")).drop("_rating_sum", "_rating_n")


def restaurant_reviews(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Gold restaurant review summary: one row per dimension restaurant, zeros when unreviewed.

    Reviews that aren't classified give no sentiment counts.
    """
    stats = review_stats(fact, "restaurant_id")
    counts = ["total_reviews", "rating_5_count", "rating_4_count", "rating_3_count",
              "rating_2_count", "rating_1_count", "sentiment_positive_count",
              "sentiment_neutral_count", "sentiment_negative_count"]
    out = restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"), "city").join(
        stats, "restaurant_id", "left")
    return out.select(
        "restaurant_id", "restaurant_name", "city",
        F.coalesce("total_reviews", F.lit(0)).cast("long").alias("total_reviews"),
        F.coalesce("avg_rating", F.lit(0)).cast("decimal(3,2)").alias("avg_rating"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts[1:] if c in stats.columns],
    )
