"""Stream jobs: batch equivalence across micro-batches, restarts and incremental refresh."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from larder.plans import bronze as B, gold as G, silver as S
from larder.streaming import live as Live, refresh as Ref
from larder.streaming.checked import stored_rule_counts
from larder.streaming.sinks import run_until_idle
from larder.streaming.sources import topic_file_stream
from tests.helpers import order, rows, topic_df


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_live_path_equals_batch_over_many_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="live-")
    topic, bronze = os.path.join(root, "topic"), os.path.join(root, "bronze")
    messages = [order(order_id=f"O{i}", timestamp=f"2025-07-{10 + i % 5:02d}T12:00:00Z") for i in range(9)]
    messages[3] = "not json"  # made up for the test: an undecodable message
    landed = []
    for start in range(0, 9, 3):
        part = topic_df(spark, messages[start:start + 3], start_offset=start)
        _land(part, topic)
        landed.append(part)
        run_until_idle(Live.ingest_order_events(topic_file_stream(spark, topic, 1), bronze,
                                                os.path.join(root, "ck", "bronze")))
        for q in Live.stream_bronze_to_silver(spark, bronze, os.path.join(root, "fo"), os.path.join(root, "fi"),
                                              os.path.join(root, "ck")):
            run_until_idle(q)
    # a restart with no new input adds nothing
    run_until_idle(Live.ingest_order_events(topic_file_stream(spark, topic, 1), bronze,
                                            os.path.join(root, "ck", "bronze")))
    all_topic = landed[0].unionByName(landed[1]).unionByName(landed[2])
    expected_bronze = B.bronze_from_topic(all_topic)
    assert rows(spark.read.schema(Live.BRONZE_SCHEMA).parquet(bronze)) == rows(expected_bronze)
    got = spark.read.parquet(os.path.join(root, "fo")).select(*S.FACT_ORDER_COLUMNS)
    assert rows(got) == rows(S.fact_orders(expected_bronze))
    items = spark.read.parquet(os.path.join(root, "fi")).select(*S.FACT_ORDER_ITEM_COLUMNS)
    assert rows(items) == rows(S.fact_order_items(expected_bronze))
    assert "_ingestion_timestamp" in spark.read.parquet(os.path.join(root, "fo")).columns


def test_stream_dedup_removes_late_redelivery(spark):
    root = tempfile.mkdtemp(prefix="dedup-")
    topic = os.path.join(root, "topic")
    first = order(order_id="A", order_status="pending")
    _land(topic_df(spark, [first, order(order_id="B")], 0), topic)
    run_until_idle(Live.stream_deduplicate_orders(spark, topic_file_stream(spark, topic, 1),
                                                  os.path.join(root, "t"), os.path.join(root, "ck")))
    # a redelivery much later, with another status, must not replace the first delivery
    _land(topic_df(spark, [dict(first, order_status="delivered")], 10), topic)
    run_until_idle(Live.stream_deduplicate_orders(spark, topic_file_stream(spark, topic, 1),
                                                  os.path.join(root, "t"), os.path.join(root, "ck")))
    got = rows(Live.deduplicated_orders(spark, os.path.join(root, "t")), "order_id", "order_status")
    assert got == [("A", "pending"), ("B", "delivered")]


def test_refresh_rewrites_only_touched_dates_and_equals_full_recompute(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    facts_path, out = os.path.join(root, "facts"), os.path.join(root, "summary")
    first = [order(order_id=f"O{i}", timestamp=f"2025-07-0{1 + i % 3}T12:00:00Z", total_amount=10.0 + i)
             for i in range(6)]
    late = [order(order_id="L1", timestamp="2025-07-01T09:00:00Z", total_amount=5.0)]

    def add(orders_):
        facts = S.fact_orders(B.bronze_from_topic(topic_df(spark, orders_)))
        facts.write.mode("append").partitionBy("order_date").parquet(facts_path)
        Ref.refresh_partitions(spark, spark.read.parquet(facts_path), facts, G.sales_summary, out, "order_date")

    add(first)
    files_before = {d: sorted(os.listdir(os.path.join(out, d))) for d in os.listdir(out) if d.startswith("order")}
    add(late)
    files_after = {d: sorted(os.listdir(os.path.join(out, d))) for d in os.listdir(out) if d.startswith("order")}
    changed = {d for d in files_after if files_after[d] != files_before.get(d)}
    assert changed == {"order_date=2025-07-01"}
    full = G.sales_summary(spark.read.parquet(facts_path))
    stored = spark.read.parquet(out).select(*full.columns)
    assert rows(stored) == rows(full)


def test_hourly_revenue_counts_late_orders_in_their_window(spark):
    facts = S.fact_orders(B.bronze_from_topic(topic_df(spark, [
        order(order_id="a", timestamp="2025-07-01T10:15:00Z", total_amount=3.0),
        order(order_id="a", timestamp="2025-07-01T10:15:00Z", total_amount=3.0),
        order(order_id="b", timestamp="2025-07-01T10:59:59Z", total_amount=4.0)])))
    got = Ref.hourly_revenue(facts).collect()
    assert len(got) == 1 and got[0].orders == 2 and str(got[0].revenue) == "10.00"


def test_continuous_trigger_picks_up_files_landing_while_running(spark):
    root = tempfile.mkdtemp(prefix="continuous-")
    topic, bronze = os.path.join(root, "topic"), os.path.join(root, "bronze")
    _land(topic_df(spark, [order(order_id="A")], 0), topic)
    query = Live.ingest_order_events(topic_file_stream(spark, topic), bronze, os.path.join(root, "ck"),
                                     processing_time="1 second")
    try:
        query.processAllAvailable()
        _land(topic_df(spark, [order(order_id="B"), order(order_id="C")], 1), topic)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(spark.read.schema(Live.BRONZE_SCHEMA).parquet(bronze), "order_id") == [("A",), ("B",), ("C",)]


def test_a_file_dated_long_before_the_newest_is_still_ingested_once(spark):
    root = tempfile.mkdtemp(prefix="old-file-")
    topic, bronze, old = (os.path.join(root, name) for name in ("topic", "bronze", "old"))

    def ingest():
        run_until_idle(Live.ingest_order_events(topic_file_stream(spark, topic), bronze, os.path.join(root, "ck")))
        return [r[0] for r in rows(spark.read.schema(Live.BRONZE_SCHEMA).parquet(bronze), "order_id")]

    _land(topic_df(spark, [order(order_id="new")]), topic)
    assert ingest() == ["new"]
    _land(topic_df(spark, [order(order_id="old")], 1), old)
    part = next(name for name in os.listdir(old) if name.startswith("part-"))
    landed = os.path.join(topic, part)
    shutil.copy(os.path.join(old, part), landed)
    ten_days_ago = time.time() - 10 * 86_400
    os.utime(landed, (ten_days_ago, ten_days_ago))
    assert ingest() == ["new", "old"]
    assert ingest() == ["new", "old"]


def test_rule_counts_of_every_batch_are_stored_once(spark):
    root = tempfile.mkdtemp(prefix="rules-")
    bronze = os.path.join(root, "bronze")
    for batch in range(6):
        _land(B.bronze_from_topic(topic_df(spark, [order(order_id=None), order(order_id=f"O{batch}")])), bronze)

    def run(facts=("orders", "items"), files=1):
        for query in Live.stream_bronze_to_silver(spark, bronze, os.path.join(root, "fo"), os.path.join(root, "fi"),
                                                  os.path.join(root, "ck"), facts=facts, max_files_per_trigger=files):
            run_until_idle(query)
        counts = stored_rule_counts(spark, {"orders": (S.order_rules(), os.path.join(root, "fo")),
                                            "lines": (S.order_line_rules(), os.path.join(root, "fi"))}).collect()
        assert len(counts) == 18 and all(r.checked == 12 for r in counts)
        assert {(r.dataset, r.rule): r.failed for r in counts if r.failed} == {("orders", "valid_order_id"): 6, ("lines", "order_id"): 6}
        assert spark.read.parquet(os.path.join(root, "fo")).count() == spark.read.parquet(os.path.join(root, "fi")).count() == 6

    run()  # two streams of one session at once
    run()  # nothing new
    for name in ("fact_orders", "fact_order_items"):  # as if killed after the last batch had stored its rows, before its commit
        commits = os.path.join(root, "ck", name, "commits")
        for file in (f for f in os.listdir(commits) if f.strip(".crc") == "5"):
            os.remove(os.path.join(commits, file))
    run()


def test_a_stream_without_valid_rows_still_has_a_table(spark):
    root = tempfile.mkdtemp(prefix="no-rows-")
    _land(B.bronze_from_topic(topic_df(spark, [order(order_id=None)])), os.path.join(root, "bronze"))
    query, = Live.stream_bronze_to_silver(spark, os.path.join(root, "bronze"), os.path.join(root, "fo"), "", os.path.join(root, "ck"), facts=("orders",))
    run_until_idle(query)
    assert spark.read.parquet(os.path.join(root, "fo")).select(*S.FACT_ORDER_COLUMNS).count() == 0


def test_a_busy_month_is_written_by_more_than_one_task(spark):
    root = tempfile.mkdtemp(prefix="busy-")
    orders = topic_df(spark, [order()]).crossJoin(spark.range(200_000)).drop("id")
    decoded = B.bronze_from_topic(orders).withColumn("order_id", F.uuid())
    decoded.repartition(8).write.parquet(os.path.join(root, "bronze"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        query, = Live.stream_bronze_to_silver(spark, os.path.join(root, "bronze"), os.path.join(root, "fo"), "", os.path.join(root, "ck"), facts=("orders",))
        run_until_idle(query)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    facts = spark.read.parquet(os.path.join(root, "fo"))
    assert facts.count() == 200_000 and len(facts.inputFiles()) > 4
