"""Change apply in batch and as a stream, log merging and schema widening."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from larder.operators.cdc import cdc_apply, merge_change_logs
from larder.plans.dimensions import CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS, DIM_MENU_COLUMNS, MENU_KEYS
from larder.schemas import CUSTOMER_CHANGES, CUSTOMERS, MENU_CHANGES, MENU_ITEMS
from larder.streaming import changes as Chg
from larder.streaming.sinks import run_until_idle
from larder.streaming.sources import file_stream
from tests.helpers import rows

T = dt.datetime(2025, 8, 1)


def customers(spark, data):
    return spark.createDataFrame(data, CUSTOMERS)


def changes(spark, data):
    # (lsn, seq, op, customer_id, city) -> full change rows; values are made up for the test
    full = [(lsn, seq, op, T, cid, None if op == "delete" else f"name-{cid}", None, None,
             None if op == "delete" else city, None, None) for lsn, seq, op, cid, city in data]
    return spark.createDataFrame(full, CUSTOMER_CHANGES)


def test_update_insert_and_delete_that_wins_over_older_update(spark):
    snap = customers(spark, [("C1", "n1", None, None, "Dubai", None), ("C2", "n2", None, None, "Oman", None)])
    log = changes(spark, [(1, 1, "update", "C1", "Abu Dhabi"), (2, 1, "insert", "C3", "Doha"),
                          (5, 1, "delete", "C2", None), (4, 1, "update", "C2", "Muscat"),
                          (4, 1, "update", "C2", "Muscat")])  # a replayed row
    dim = cdc_apply(snap, log, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    assert rows(dim, "customer_id", "city") == [("C1", "Abu Dhabi"), ("C3", "Doha")]


def test_delete_wins_a_tie_and_arrival_order_does_not_matter(spark):
    snap = customers(spark, [("C1", "n1", None, None, "A", None)])
    log = [(3, 2, "update", "C1", "B"), (3, 2, "delete", "C1", None), (1, 1, "update", "C1", "Z")]
    a = cdc_apply(snap, changes(spark, log), CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    b = cdc_apply(snap, changes(spark, list(reversed(log))), CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    assert a.count() == 0 and b.count() == 0


def test_composite_menu_key(spark):
    snap = spark.createDataFrame([("R1", "I1", "Samosa", "Starter", None, None, None, "None")], MENU_ITEMS)
    log = spark.createDataFrame([(1, 1, "insert", T, "R2", "I1", "Samosa", "Starter", None, None, True, "Mild")],
                                MENU_CHANGES)
    dim = cdc_apply(snap, log, MENU_KEYS, DIM_MENU_COLUMNS)
    assert rows(dim, "restaurant_id", "item_id", "spice_level") == [("R1", "I1", "None"), ("R2", "I1", "Mild")]


def test_merge_logs_past_cursor_with_retyped_column(spark):
    log = changes(spark, [(1, 1, "update", "C1", "a"), (2, 1, "update", "C1", "b"), (3, 1, "update", "C1", "c"),
                          (3, 1, "update", "C1", "c"), (4, 1, "update", "C1", "d")])
    old = log.filter("lsn <= 3")
    new = log.filter("lsn >= 3").withColumn("marketing_opt_in", F.col("marketing_opt_in").cast("string"))
    merged = merge_change_logs(old, new, 1)
    assert sorted(r.lsn for r in merged.collect()) == [2, 3, 3, 4]  # new-log replays kept
    added = merged.filter("lsn = 2").collect()[0]
    assert added.marketing_opt_in is None and added.city == "b"


def test_stream_apply_matches_batch_after_every_batch_and_restart(spark):
    snap = customers(spark, [(f"C{i}", f"n{i}", None, None, "X", None) for i in range(6)])
    batches = [
        [(5, 1, "delete", "C1", None), (2, 1, "update", "C2", "Y")],
        [(4, 1, "update", "C1", "revived?"), (6, 1, "insert", "C9", "New")],  # older update after a delete
        [(7, 1, "update", "C9", "Newer"), (7, 1, "update", "C9", "Newer")],
    ]
    root = tempfile.mkdtemp(prefix="cdc-stream-")
    src = os.path.join(root, "changes")
    state = os.path.join(root, "state")
    Chg.initialize_state(spark, state, snap, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    seen = []
    for i, batch in enumerate(batches):
        changes(spark, batch).coalesce(1).write.mode("append").parquet(src)
        stream = file_stream(spark, src, CUSTOMER_CHANGES, max_files_per_trigger=1)
        run_until_idle(Chg.stream_changes(spark, stream, state, os.path.join(root, "ck"), CUSTOMER_KEYS,
                                          DIM_CUSTOMER_COLUMNS))
        seen += batch
        expected = cdc_apply(snap, changes(spark, seen), CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
        got = Chg.current_dimension(spark, state, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
        assert rows(got) == rows(expected)
    # a retried batch (the same changes applied again) leaves the table unchanged
    before = rows(Chg.current_dimension(spark, state, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS))
    Chg.apply_changes(spark, state, changes(spark, batches[1]), CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    assert rows(Chg.current_dimension(spark, state, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)) == before
    assert ("C1",) not in rows(Chg.current_dimension(spark, state, CUSTOMER_KEYS), "customer_id")


def test_new_column_widens_state_and_old_rows_read_null(spark):
    snap = customers(spark, [("C1", "n1", None, None, "X", None), ("C2", "n2", None, None, "X", None)])
    root = tempfile.mkdtemp(prefix="cdc-widen-")
    state = os.path.join(root, "state")
    Chg.initialize_state(spark, state, snap, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    early = changes(spark, [(1, 1, "update", "C1", "Y")]).drop("marketing_opt_in")
    Chg.apply_changes(spark, state, early, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    assert "marketing_opt_in" not in Chg.current_dimension(spark, state, CUSTOMER_KEYS).columns
    late = changes(spark, [(2, 1, "update", "C2", "Z")]).withColumn("marketing_opt_in", F.lit(True))
    Chg.apply_changes(spark, state, late, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    dim = Chg.current_dimension(spark, state, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    assert rows(dim, "customer_id", "city", "marketing_opt_in") == [("C1", "Y", None), ("C2", "Z", True)]


def test_compacted_state_reads_the_same_and_the_stream_continues(spark):
    snap = customers(spark, [("C1", "n1", None, None, "X", None), ("C2", "n2", None, None, "X", None)])
    root = tempfile.mkdtemp(prefix="cdc-compact-")
    src, old, new = os.path.join(root, "changes"), os.path.join(root, "s1"), os.path.join(root, "s2")
    Chg.initialize_state(spark, old, snap, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)
    ck = os.path.join(root, "ck")
    changes(spark, [(3, 1, "delete", "C1", None), (1, 1, "update", "C2", "Y")]).write.parquet(src + "/a")
    stream = file_stream(spark, src + "/*", CUSTOMER_CHANGES)
    run_until_idle(Chg.stream_changes(spark, stream, old, ck, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS))
    before = rows(Chg.current_dimension(spark, old, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS))
    Chg.compact_state(spark, old, new, CUSTOMER_KEYS)
    assert rows(Chg.current_dimension(spark, new, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)) == before
    # an older update of the deleted key arrives after compaction: it must not revive it
    changes(spark, [(2, 1, "update", "C1", "back?")]).write.parquet(src + "/b")
    stream = file_stream(spark, src + "/*", CUSTOMER_CHANGES)
    run_until_idle(Chg.stream_changes(spark, stream, new, ck, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS))
    assert rows(Chg.current_dimension(spark, new, CUSTOMER_KEYS), "customer_id") == [("C2",)]
