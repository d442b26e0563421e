"""Customer profile, review classification and review aggregates on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from larder.functions.loyalty import is_at_risk, loyalty_tier
from larder.plans import bronze as B, gold as G, reviews as R, silver as S
from larder.schemas import CUSTOMERS, RESTAURANTS, REVIEWS
from tests.helpers import history_df, line, order, topic_df


def test_loyalty_tiers_and_vip(spark):
    df = spark.createDataFrame([(x,) for x in ["499.99", "500", "1999.99", "2000", "4999.99", "5000"]],
                               "s string").select(F.col("s").cast("decimal(12,2)").alias("s"))
    got = [r[0] for r in df.select(loyalty_tier("s")).collect()]
    assert got == ["Bronze", "Silver", "Silver", "Gold", "Gold", "Platinum"]


def test_at_risk_boundary(spark):
    as_of = dt.date(2025, 10, 1)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=89),), (as_of - dt.timedelta(days=90),), (None,)],
                               "d date")
    assert [r[0] for r in df.select(is_at_risk("d", as_of)).collect()] == [False, True, False]


def _profile(spark, orders, customers, restaurants, reviews=()):
    bronze = B.bronze_orders(topic_df(spark, []), history_df(spark, orders))
    return G.customer_360(
        spark.createDataFrame(customers, CUSTOMERS).withColumn("marketing_opt_in", F.lit(None).cast("boolean")),
        spark.createDataFrame(restaurants, RESTAURANTS),
        S.fact_orders(bronze), S.fact_order_items(bronze),
        spark.createDataFrame(list(reviews), REVIEWS), dt.date(2025, 10, 1))


def test_customer_without_facts_gets_zeros(spark):
    p = _profile(spark, [], [("CUST-1", "Ana", "a@x", None, "Town", None)], []).collect()[0]
    assert (p.total_orders, p.lifetime_spend, p.avg_order_value, p.loyalty_tier, p.avg_rating_given,
            p.total_reviews, p.is_vip, p.is_at_risk) == (0, Decimal("0.00"), Decimal("0.00"), "Bronze",
                                                         Decimal("0.00"), 0, False, False)
    assert (p.last_order_date, p.favorite_restaurant, p.favorite_item) == (None, None, None)


def test_favourites_break_ties_by_smallest_id_and_name(spark):
    orders = [
        order(order_id="o1", restaurant_id="REST-B", items=[line("ITEM-2", name="Zest", quantity=2)],
              total_amount=20.0),
        order(order_id="o2", restaurant_id="REST-A", items=[line("ITEM-1", name="Apple", quantity=1),
                                                            line("ITEM-3", name="Apple", quantity=1)],
              total_amount=20.0),
    ]
    restaurants = [("REST-A", "Alpha", "c", "x", "a", None, None), ("REST-B", "Beta", "c", "x", "a", None, None)]
    p = _profile(spark, orders, [("CUST-1", "Ana", None, None, None, None)], restaurants).collect()[0]
    assert p.favorite_restaurant == "Alpha"
    assert p.favorite_item == "Apple"  # two ids under one name add up to 2, tying Zest; Apple is smaller
    assert p.total_orders == 2 and p.lifetime_spend == Decimal("40.00")


def test_lexicon_answer_shape(spark):
    # review texts made up for the test
    texts = [("Absolutely loved it, will order again!",),
             ("The rider arrived 45 minutes late and the rice was undercooked. Overpriced, portions were tiny.",),
             ("Average experience overall.",), (None,)]
    df = spark.createDataFrame(texts, "review_text string")
    out = R.classify_reviews(df).collect()
    answers = [json.loads(r.analysis_json) if r.analysis_json else None for r in out]
    assert answers[3] is None
    assert answers[0]["sentiment"] == "positive"
    bad = answers[1]
    assert bad["sentiment"] == "negative"
    assert all(bad[f"issue_{i}"] is True and bad[f"issue_{i}_reason"] for i in
               ["delivery", "food_quality", "pricing", "portion_size"])
    for a in answers[:3]:
        assert set(a) == {"sentiment"} | {f"issue_{i}{s}" for i in ["delivery", "food_quality", "pricing",
                                                                    "portion_size"] for s in ("", "_reason")}
        for i in ["delivery", "food_quality", "pricing", "portion_size"]:
            assert (a[f"issue_{i}_reason"] == "") == (a[f"issue_{i}"] is False)


def _reviews(spark, rows_):
    return spark.createDataFrame(rows_, REVIEWS)


def test_stub_model_bad_answers_are_dropped_and_model_called_once_per_review(spark):
    ts = dt.datetime(2025, 7, 1)
    reviews = _reviews(spark, [("R1", "O", "C", "REST-A", "fine", 4, ts), ("R2", "O", "C", "REST-A", "meh", 3, ts),
                               ("R3", "O", "C", "REST-A", "ok", 5, ts), ("R4", "O", "C", "REST-A", None, 5, ts)])

    def model(prompts: pd.Series) -> pd.Series:
        # made-up model answers: one valid, one code-fenced, one with a capitalised sentiment
        out = []
        for p in prompts:
            if p.endswith("fine"):
                out.append(json.dumps({"sentiment": "positive", "issue_delivery": False,
                                       "issue_delivery_reason": "", "issue_food_quality": "true",
                                       "issue_food_quality_reason": "cold"}))
            elif p.endswith("meh"):
                out.append('```json\n{"sentiment": "neutral"}\n```')
            else:
                out.append('{"sentiment": "Positive"}')
        return pd.Series(out)

    fact = R.fact_reviews(reviews, model)
    got = fact.collect()
    assert [r.review_id for r in got] == ["R1"]
    assert got[0].issue_food_quality is True and got[0].issue_delivery is False and got[0].issue_pricing is None
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_default_classifier_runs_without_python(spark):
    ts = dt.datetime(2025, 7, 1)
    fact = R.fact_reviews(_reviews(spark, [("R1", "O", "C", "REST-A", "great", 5, ts)]))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_restaurant_reviews_ratings_buckets_and_zeros(spark):
    ts = dt.datetime(2025, 7, 1)
    reviews = _reviews(spark, [("R1", "O", "C", "REST-A", "great", -1, ts), ("R2", "O", "C", "REST-A", "great", 0, ts),
                               ("R3", "O", "C", "REST-A", "great", 6, ts)])
    restaurants = spark.createDataFrame([("REST-A", "Alpha", "c", "x", "a", None, None),
                                         ("REST-B", "Beta", "c", "x", "a", None, None)], RESTAURANTS)
    out = {r.restaurant_id: r for r in R.restaurant_reviews(R.fact_reviews(reviews), restaurants).collect()}
    a, b = out["REST-A"], out["REST-B"]
    assert (a.total_reviews, a.avg_rating) == (2, Decimal("3.00"))
    assert [a.rating_5_count, a.rating_4_count, a.rating_3_count, a.rating_2_count, a.rating_1_count] == [0] * 5
    assert a.sentiment_positive_count + a.sentiment_neutral_count + a.sentiment_negative_count == 2
    assert (b.total_reviews, b.avg_rating, b.sentiment_positive_count) == (0, Decimal("0.00"), 0)


def test_lexicon_sentiment_agrees_with_held_out_ratings(spark, sf001):
    """The classifier never sees the rating; on the source reviews its sentiment should
    still agree with clearly good and clearly bad ratings."""
    from larder import jobs
    fact = jobs._fact_reviews(spark, sf001)
    low = fact.filter("rating in (1, 2)").groupBy().agg(F.avg((F.col("sentiment") == "negative").cast("double")))
    high = fact.filter("rating in (4, 5)").groupBy().agg(F.avg((F.col("sentiment") == "positive").cast("double")))
    assert low.first()[0] >= 0.9
    assert high.first()[0] >= 0.85


def test_issue_phrases(spark):
    # review texts made up for the test
    texts = ["Delivery took over an hour.", "The naan tasted stale.", "Way too expensive for what you get.",
             "The biryani portion was half of what it used to be.", "Generous portions, fair prices for the quality."]
    df = spark.createDataFrame([(t,) for t in texts], "review_text string")
    answers = [json.loads(r.analysis_json) for r in R.classify_reviews(df).collect()]
    flags = [[a[f"issue_{i}"] for i in ["delivery", "food_quality", "pricing", "portion_size"]] for a in answers]
    assert flags == [[True, False, False, False], [False, True, False, False], [False, False, True, False],
                     [False, False, False, True], [False, False, False, False]]
    assert answers[4]["sentiment"] == "positive"
