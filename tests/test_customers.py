"""Churn scores: time split, quality, and the cases without a lesson."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder import jobs
from larder.plans.customers import add_customer_days, customer_churn_scores, unique_customers
from larder.session import run_folder

CUTOFF = dt.date(2025, 7, 1)
SCHEMA = "customer_id string, order_id string, order_date date, total_amount decimal(10,2)"


def test_scores_ignore_later_orders_and_rank_well(spark, sf001):
    facts = jobs.stored(spark, jobs._fact_orders(spark, sf001), "fact_orders")
    scored = customer_churn_scores(facts, CUTOFF).toPandas()
    before = customer_churn_scores(facts.filter(F.col("order_date") < F.lit(CUTOFF)), CUTOFF).toPandas()
    assert dict(zip(scored.customer_id, scored.churn_probability)) == dict(zip(before.customer_id, before.churn_probability))
    ranks, away = scored.churn_probability.rank(), scored.churned
    area = (ranks[away].sum() - away.sum() * (away.sum() + 1) / 2) / (away.sum() * (~away).sum())
    assert area >= 0.6 and abs(scored.churn_probability.mean() - away.mean()) <= 0.25


def test_without_a_lesson_all_score_one_half(spark):
    assert customer_churn_scores(spark.createDataFrame([], SCHEMA), CUTOFF).count() == 0
    some = spark.createDataFrame([("new", "1", CUTOFF - dt.timedelta(days=1), None), ("later", "2", CUTOFF, None)], SCHEMA)
    assert [tuple(r) for r in customer_churn_scores(some, CUTOFF).collect()] == [("new", 0.5, True)]


def test_customer_days_are_sets_that_orders_can_join_late(spark):
    path = f"{run_folder(spark, 'days-test')}/days"
    day = dt.date(2025, 7, 1)
    for orders in ([("a", "1", day, None), ("b", "2", day, None)], [("a", "1", day, None), ("c", "3", day - dt.timedelta(days=40), None)]):
        add_customer_days(spark.createDataFrame(orders, SCHEMA), path)
    count = lambda *range_: unique_customers(spark.read.parquet(path), *range_).first()[0]
    assert (count(), count(day), count(None, day - dt.timedelta(days=1)), count(day + dt.timedelta(days=1))) == (3, 2, 1, 0)
