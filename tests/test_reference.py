"""Every job with a fixed result equals its reference SQL over the source tables."""

from __future__ import annotations

import pytest

from larder import jobs
from tests.compare import diff

CHECKED = [
    "bronze_orders", "load_order_history", "silver_fact_orders", "silver_fact_order_items",
    "dim_restaurants", "dim_customers", "dim_menu_items", "customer_state_as_of", "gold_sales_summary",
    "gold_customer_360", "sales_kpis", "daily_sales", "best_selling_items", "orders_by_weekday",
    "peak_hour_heatmap", "revenue_by_order_type", "revenue_by_category", "review_volume", "restaurant_rating",
    "rating_distribution", "run_log_planning", "flow_latest_status", "deduplicate_orders",
    "csv_export_roundtrip", "nest_order_lines", "menu_by_restaurant", "load_profile",
    "order_quality_rule_counts", "rejected_orders", "order_total_reconciliation", "lines_of_rejected_orders",
    "orphan_reviews", "undecodable_order_events", "late_order_arrivals", "rating_by_order_type",
    "restaurant_scorecard", "city_monthly_sales", "restaurant_daily_sales", "item_sales_by_restaurant",
    "ingest_order_events", "stream_orders_to_silver", "order_stream_dedup", "customer_cdc_stream",
    "live_hourly_revenue", "refresh_sales_summary_incremental", "customer_cohort_retention",
    "restaurant_hourly_load",
    "build_lakehouse", "stream_rule_counts", "menu_price_history", "menu_price_compliance", "ingredient_demand",
    "price_change_effect", "dishes_bought_together", "dish_review_mentions", "active_customers_rolling",
    "delivery_rating_gap", "customer_identities",
]
ODD_CHECKED = ["bronze_orders", "silver_fact_orders", "silver_fact_order_items", "dim_customers",
               "dim_menu_items", "gold_sales_summary", "gold_customer_360", "rejected_orders",
               "deduplicate_orders", "csv_export_roundtrip", "run_log_planning", "flow_latest_status",
               "order_stream_dedup", "customer_cdc_stream", "build_lakehouse", "stream_rule_counts",
               "menu_price_history", "menu_price_compliance", "ingredient_demand", "price_change_effect",
               "dishes_bought_together", "dish_review_mentions", "active_customers_rolling", "delivery_rating_gap",
               "customer_identities"]


def test_approximate_counts_within_five_percent(spark, sf001):
    exact = {r.order_date: r.unique_customers for r in jobs.gold_sales_summary(spark, sf001).collect()}
    approx = {r.order_date: r.approx_customers for r in jobs.approx_unique_customers_daily(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_review_splits_add_up(spark, sf001):
    counts = jobs.sentiment_counts(spark, sf001).collect()[0]
    assert counts.positive + counts.neutral + counts.negative == counts.total_reviews
    volume = {r.period_start: r.reviews for r in jobs.review_volume(spark, sf001).collect()}
    trend = {r.period_start: r for r in jobs.sentiment_trend(spark, sf001).collect()}
    assert {d: r.total_reviews for d, r in trend.items()} == volume
    issues = {r.issue: r.reviews for r in jobs.issue_categories(spark, sf001).collect()}
    assert set(issues) == {"delivery", "food_quality", "pricing", "portion_size"}
    assert all(0 <= v <= counts.total_reviews for v in issues.values())


def test_recent_feed_is_newest_first_per_sentiment(spark, sf001):
    feed = jobs.recent_review_feed(spark, sf001).collect()
    facts = jobs.silver_fact_reviews(spark, sf001)
    for s in ("positive", "negative"):
        mine = [r.review_id for r in sorted((r for r in feed if r.sentiment == s), key=lambda r: r.rank)]
        brute = [r.review_id for r in facts.filter(facts.sentiment == s)
                 .orderBy(facts.review_timestamp.desc(), facts.review_id).limit(10).collect()]
        assert mine == brute


def test_restaurant_name_filter(spark, sf001):
    names = {r.restaurant_id: r.name for r in jobs.dim_restaurants(spark, sf001).collect()}
    reviewed = [names.get(r.restaurant_id) for r in jobs._rated_reviews(spark, sf001).collect()]
    some = max(set(names.values()), key=reviewed.count)
    scoped = jobs.rating_distribution(spark, sf001, restaurant_name=some).collect()
    assert 0 < sum(r.reviews for r in scoped) == reviewed.count(some) < len(reviewed)
    weekly = jobs.review_volume(spark, sf001, grain="week").collect()
    assert all(r.period_start.weekday() == 0 for r in weekly)


def test_approximate_distinct_large_and_tiny_groups(spark):
    from pyspark.sql import functions as F

    from larder.plans.analytics import approx_distinct
    big = spark.range(0, 300000).select(F.lit("big").alias("k"), (F.col("id") % 150000).cast("string").alias("c"))
    tiny = spark.range(0, 11).select(F.lit("tiny").alias("k"), F.col("id").cast("string").alias("c"))
    got = {r.k: r.approx_customers for r in approx_distinct(big.unionByName(tiny), "k", "c").collect()}
    assert got["tiny"] == 11
    assert abs(got["big"] - 150000) <= 0.05 * 150000


def test_issue_trend_adds_up_to_issue_counts(spark, sf001):
    trend = jobs.review_issue_trend(spark, sf001).collect()
    totals = {r.issue: r.reviews for r in jobs.issue_categories(spark, sf001).collect()}
    for issue in ["delivery", "food_quality", "pricing", "portion_size"]:
        assert sum(getattr(r, f"{issue}_issues") for r in trend) == totals[issue]
    weekly = {r.period_start: r.reviews for r in jobs.review_volume(spark, sf001, grain="week").collect()}
    assert {r.week_start: r.reviews for r in trend} == weekly


def test_range_estimate_from_daily_sketches(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from larder.plans.analytics import approx_customers_in_range, daily_customer_sketches
    facts = jobs._fact_orders(spark, sf001)
    sketches = daily_customer_sketches(facts)
    start, end = dt.date(2024, 3, 1), dt.date(2024, 9, 30)
    estimate = approx_customers_in_range(sketches, start, end).first().approx_customers
    exact = facts.filter(F.col("order_date").between(start, end)).select("customer_id").distinct().count()
    assert abs(estimate - exact) <= 0.05 * exact


def test_snapshot_copies_every_source_row(spark, sf001):
    from larder.sources.tables import read_source
    report = {r.table: r.rows for r in jobs.source_snapshot_load(spark, sf001).collect()}
    assert report == {name: read_source(spark, sf001, name).count() for name in report}
    assert set(report) == {"order_history", "reviews", "customers", "menu_items", "restaurants"}


def test_review_classification_answers_every_text(spark, sf001):
    import json

    from larder.functions.reviews import ISSUES, REVIEW_INSTRUCTION, SENTIMENTS
    from larder.sources.tables import read_source
    out = jobs.review_classification(spark, sf001).collect()
    texts = {r.review_id: r.review_text for r in read_source(spark, sf001, "reviews").collect()}
    assert len(out) == len(texts)
    for r in out:
        if texts[r.review_id] is None:
            assert r.analysis_json is None and r.prompt is None
            continue
        assert r.prompt == REVIEW_INSTRUCTION + texts[r.review_id]
        answer = json.loads(r.analysis_json)
        assert answer["sentiment"] in SENTIMENTS
        assert all(isinstance(answer[f"issue_{i}"], bool) for i in ISSUES)
