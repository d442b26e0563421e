"""The stored layers: reruns, arrivals, changed sources and gold on its own."""

from __future__ import annotations

import os
import tempfile

import pytest

from larder import jobs
from larder.lakehouse import LAYERS, Lakehouse
from larder.schemas import REVIEWS, SOURCE_TABLES
from tests.helpers import T0, history_df, order, rows, topic_df


def _write(df, folder, name, mode="append"):
    df.coalesce(1).write.mode(mode).parquet(os.path.join(folder, f"{name}.parquet"))


def _reviews(spark, numbers):
    return spark.createDataFrame([(f"R{n}", f"H{n}", "CUST-1", "REST-A-001", "Good food", 4, T0) for n in numbers],
                                 "review_id string, order_id string, customer_id string, restaurant_id string, review_text string, "
                                 "rating int, review_timestamp timestamp").select(*REVIEWS.fieldNames())


@pytest.fixture
def sources(spark):
    """A folder of small made-up source tables."""
    folder = tempfile.mkdtemp(prefix="sources-")
    for name, schema in SOURCE_TABLES.items():
        if name not in ("order_history", "order_events", "reviews", "customers", "run_log"):
            _write(spark.createDataFrame([], schema), folder, name)
    customers = spark.createDataFrame([("CUST-1", "Ann")], "customer_id string, name string")
    _write(spark.createDataFrame([], SOURCE_TABLES["customers"]).unionByName(customers, allowMissingColumns=True), folder, "customers")
    _arrive(spark, folder, range(3))
    return folder


def _arrive(spark, folder, numbers, mode="append"):
    _write(history_df(spark, [order(order_id=f"H{n}", timestamp=f"2025-06-{10 + n}T12:00:00") for n in numbers]), folder, "order_history", mode)
    _write(topic_df(spark, [order(order_id=f"L{n}", timestamp=f"2025-07-{10 + n}T12:00:00Z") for n in numbers], numbers[0]), folder, "order_events", mode)
    _write(_reviews(spark, numbers), folder, "reviews", mode)


def _tables(spark, root):
    house = Lakehouse(spark, root)
    return {(layer, table): rows(house.read(layer, table)) for layer, tables in LAYERS.items() for table in tables}


def test_layers_follow_their_sources_and_gold_follows_silver(spark, sources):
    root = tempfile.mkdtemp(prefix="house-")
    jobs.build_lakehouse(spark, sources, root)
    first = _tables(spark, root)
    assert len(first["silver", "fact_orders"]) == 6 and len(first["gold", "sales_summary"]) == 6
    jobs.build_lakehouse(spark, sources, root)
    assert _tables(spark, root) == first

    expected = rows(jobs.sales_kpis(spark, sources))
    spark.conf.set(jobs.LAKEHOUSE_CONF, root)
    try:  # no source tables are left to read
        Lakehouse(spark, root).refresh_gold()
        assert _tables(spark, root) == first
        assert rows(jobs.sales_kpis(spark, "/nowhere")) == expected
        assert all("/silver/fact_orders/" in file for file in jobs._fact_orders(spark, "/nowhere").inputFiles())
        assert rows(jobs.gold_customer_360(spark, "/nowhere")) == first["gold", "customer_360"]
    finally:
        spark.conf.unset(jobs.LAKEHOUSE_CONF)

    _arrive(spark, sources, range(3, 5))
    jobs.build_lakehouse(spark, sources, root)
    more = _tables(spark, root)
    assert more["silver", "fact_orders"] == rows(jobs._fact_orders(spark, sources)) and len(more["silver", "fact_orders"]) == 10
    assert more["gold", "sales_summary"] == rows(jobs._sales_summary(spark, sources))
    assert more["silver", "fact_reviews"] == rows(jobs._fact_reviews(spark, sources))
    assert not os.path.exists(os.path.join(root, "build=0002"))

    _arrive(spark, sources, range(6), "overwrite")  # other files in place of those already taken in
    history = os.path.join(sources, "order_history.parquet")
    known = [f.split("/")[-1] for f in spark.read.parquet(os.path.join(root, "sources")).select("path").toPandas().path if "order_history" in f]
    part = next(name for name in os.listdir(history) if name.startswith("part-"))
    os.rename(os.path.join(history, part), os.path.join(history, known[0]))
    os.rename(os.path.join(history, f".{part}.crc"), os.path.join(history, f".{known[0]}.crc"))
    counts = {(r.layer, r.table_name): r.rows for r in jobs.build_lakehouse(spark, sources, root).collect()}
    assert counts["bronze", "orders"] == counts["silver", "fact_orders"] == 12 and counts["bronze", "reviews"] == 6


def test_the_inventory_looks_for_the_newest_build_once(spark, sources, monkeypatch):
    house = Lakehouse(spark, tempfile.mkdtemp(prefix="house-"))
    house.build(sources)
    lookups, latest = [], house._latest
    monkeypatch.setattr(house, "_latest", lambda name: lookups.append(name) or latest(name))
    counts = {(r.layer, r.table_name): r.rows for r in house.inventory().collect()}
    assert lookups == ["finished"]
    assert counts == {(layer, table): house.read(layer, table).count() for layer, tables in LAYERS.items() for table in tables}


def test_reading_before_the_first_build_is_refused(spark):
    with pytest.raises(ValueError):
        Lakehouse(spark, tempfile.mkdtemp(prefix="house-")).read("gold", "sales_summary")
