"""Plan properties: one decode per row, pruned scans, no Python on default paths,
stored rule counts, and broker settings taken from configuration."""

from __future__ import annotations

import os
import tempfile

from larder import jobs
from larder.plans import silver as S
from larder.streaming import live as Live
from larder.streaming.checked import rule_counts_path
from larder.streaming.sinks import run_until_idle
from larder.streaming.sources import order_topic_options, topic_file_stream
from tests.helpers import order, topic_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_message_is_decoded_once_per_branch(spark, sf001):
    plan = _plan(jobs._fact_orders(spark, sf001))
    # one decode of the message and one parse of the lines (after the union of both feeds);
    # nothing is re-parsed inside the rule filters, whose simple parts still reach the scans
    assert plan.count("from_json(StructField(order_id") == 1
    assert plan.count("from_json(ArrayType") == 1
    assert "DataFilters: [isnotnull(order_id" in plan


def test_default_paths_run_without_python(spark, sf001):
    for name in ["gold_customer_360", "gold_restaurant_reviews", "sales_kpis", "recent_review_feed",
                 "deduplicate_orders", "approx_unique_customers_daily"]:
        assert "EvalPython" not in _plan(getattr(jobs, name)(spark, sf001)), name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.restaurant_daily_sales(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan
    assert "created_at" not in plan
    plan = _plan(jobs.late_order_arrivals(spark, sf001))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan


def test_rule_failures_are_stored_with_their_micro_batch(spark):
    root = tempfile.mkdtemp(prefix="rules-")
    topic, bronze = os.path.join(root, "topic"), os.path.join(root, "bronze")
    topic_df(spark, [order(order_id="a"), order(order_id="b", payment_method="voucher"),
                     order(order_id="c", customer_id=None)]).coalesce(1).write.parquet(topic)
    run_until_idle(Live.ingest_order_events(topic_file_stream(spark, topic), bronze, os.path.join(root, "ck1")))
    for query in Live.stream_bronze_to_silver(spark, bronze, os.path.join(root, "fo"), os.path.join(root, "fi"),
                                              os.path.join(root, "ck")):
        run_until_idle(query)
    failed = {r.rule: r.failed for r in spark.read.parquet(rule_counts_path(os.path.join(root, "fo"))).filter("_batch = 0").collect()}
    assert failed["valid_payment_method"] == 1 and failed["valid_customer_id"] == 1
    assert failed["valid_order_id"] == 0
    assert spark.read.parquet(os.path.join(root, "fo")).count() == 1
    assert set(S.order_rules()) == set(failed)


def test_broker_settings_come_from_configuration(spark):
    # broker address, login and password are made up for the test
    spark.conf.set("larder.orders.bootstrapServers", "broker.example:9093")
    spark.conf.set("larder.orders.topic", "orders")
    spark.conf.set("larder.orders.username", "$ConnectionString")
    spark.conf.set("larder.orders.password", "made-up-secret-for-the-test")
    options = order_topic_options(spark)
    assert options["kafka.bootstrap.servers"] == "broker.example:9093"
    assert options["subscribe"] == "orders"
    assert options["startingOffsets"] == "earliest" and options["maxOffsetsPerTrigger"] == "50000"
    assert options["failOnDataLoss"] == "true" and options["kafka.security.protocol"] == "SASL_SSL"
    assert "made-up-secret-for-the-test" in options["kafka.sasl.jaas.config"]


def test_rule_failure_counts_are_stored_per_batch(spark, sf001):
    from pyspark.sql import functions as F

    from larder.session import run_folder
    root = run_folder(spark, "quality-test")
    facts = jobs.silver_fact_orders(spark, sf001, root=root)
    counts = spark.read.parquet(rule_counts_path(os.path.join(root, "fact_orders")))
    per_rule = {r.rule: r.n for r in counts.groupBy("rule").agg(F.sum("failed").alias("n")).collect()}
    expected = {r.rule: r.failed for r in jobs.order_quality_rule_counts(spark, sf001).collect()}
    assert per_rule == expected
    assert facts.count() == jobs.bronze_orders(spark, sf001).count() - jobs.rejected_orders(spark, sf001).count()


def test_refresh_reads_only_touched_month_partitions_and_dates(spark, sf001):
    from larder.session import run_folder
    from larder.streaming.refresh import touched_facts
    root = run_folder(spark, "refresh-plan")
    jobs.silver_fact_orders(spark, sf001, root=root)
    facts = spark.read.parquet(os.path.join(root, "fact_orders"))
    new_rows = facts.filter("order_date = DATE'2025-03-14'").limit(3)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # print scan filters in full
    scan = [line for line in _plan(touched_facts(facts, new_rows, "order_date", "order_month")).split("\n")
            if "FileScan" in line][0]
    assert "PartitionFilters: [isnotnull(order_month" in scan and "2025-03-01" in scan
    pushed = scan.split("PushedFilters: [")[1].split("]")[0]
    assert "order_date" in pushed and "2025-03-14" in pushed


def test_ratings_need_no_classification(spark, sf001):
    assert "regexp" not in _plan(jobs.restaurant_rating(spark, sf001)).lower()
