"""Bronze decoding, silver order facts and their quality rules on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from larder.plans import bronze as B, gold as G, silver as S
from tests.helpers import history_df, line, order, rows, topic_df


def bronze_of(spark, history=(), live=()):
    return B.bronze_orders(topic_df(spark, list(live)), history_df(spark, list(history)))


def test_undecodable_message_gives_all_null_bronze_row_and_no_silver(spark):
    # made up for the test: a heartbeat frame, truncated JSON, a JSON array and a NULL value
    bronze = bronze_of(spark, live=[b"\x00\x01heartbeat", '{"order_id": "ORD-9", "timest', "[1, 2]", None])
    assert bronze.count() == 4
    assert bronze.filter(F.col("order_id").isNotNull()).count() == 0
    assert S.fact_orders(bronze).count() == 0
    assert S.fact_order_items(bronze).count() == 0


def test_array_and_json_string_lines_give_identical_silver_rows(spark):
    lines = [line("ITEM-1", quantity=2, unit_price=5.0), line("ITEM-2", quantity=1, unit_price=3.5)]
    as_array = order(order_id="ORD-1", items=lines, total_amount=13.5)
    as_string = dict(as_array, items=json.dumps(lines))
    b1 = bronze_of(spark, live=[as_array])
    b2 = bronze_of(spark, live=[as_string])
    assert rows(S.fact_orders(b1)) == rows(S.fact_orders(b2))
    assert rows(S.fact_order_items(b1)) == rows(S.fact_order_items(b2))
    # a history row whose items column holds a JSON string of the array parses the same way
    b3 = bronze_of(spark, history=[dict(as_array, items=json.dumps(json.dumps(lines)))])
    assert rows(S.fact_order_items(b3)) == rows(S.fact_order_items(b1))


def test_bad_lines_or_time_drop_order_without_error(spark):
    bad = [order(order_id="E", items=[]), order(order_id="N", items="null"),
           order(order_id="T", items='[{"item_id": "ITEM-1", "na'),
           order(order_id="X", timestamp="07/18/2025 12:00"), order(order_id="Y", timestamp=""),
           order(order_id="Z", timestamp="not recorded")]
    bronze = bronze_of(spark, history=bad)
    assert S.fact_orders(bronze).count() == 0
    lines = S.fact_order_items(bronze)
    assert lines.count() == 0


def test_unknown_order_type_kept_but_not_in_type_counts(spark):
    bronze = bronze_of(spark, history=[order(order_id="a", order_type="catering"),
                                       order(order_id="b", order_type="delivery")])
    s = G.sales_summary(S.fact_orders(bronze)).collect()[0]
    assert (s.total_orders, s.delivery_orders, s.dine_in_orders, s.takeaway_orders) == (2, 1, 0, 0)


def test_cancelled_order_dropped_but_lines_kept(spark):
    bronze = bronze_of(spark, history=[order(order_id="c", order_status="cancelled")])
    assert S.fact_orders(bronze).count() == 0
    assert S.fact_order_items(bronze).count() == 1


def test_item_count_counts_lines_and_zero_quantity_line_dropped(spark):
    bronze = bronze_of(spark, history=[order(order_id="q", items=[line("A", quantity=3),
                                                                  line("B", quantity=0, subtotal=0.0)])])
    assert rows(S.fact_orders(bronze), "item_count") == [(2,)]
    assert rows(S.fact_order_items(bronze), "item_id") == [("A",)]


def test_calendar_fields_are_utc(spark):
    bronze = bronze_of(spark, live=[order(order_id="f", timestamp="2025-07-18T23:59:59Z"),
                                    order(order_id="s", timestamp="2025-07-19T00:00:00Z"),
                                    order(order_id="o", timestamp="2025-07-19T02:30:00+04:00")])
    got = rows(S.fact_orders(bronze), "order_id", "day_of_week", "order_hour", "is_weekend", "order_date")
    assert got == [("f", "Fri", 23, False, dt.date(2025, 7, 18)),
                   ("o", "Fri", 22, False, dt.date(2025, 7, 18)),
                   ("s", "Sat", 0, True, dt.date(2025, 7, 19))]


def test_money_rounds_half_up_from_shortest_decimal(spark):
    bronze = bronze_of(spark, history=[order(order_id="a", total_amount=1.005),
                                       order(order_id="b", total_amount=0.285),
                                       order(order_id="c", items=[line(unit_price=57.620000000001994,
                                                                       subtotal=57.620000000001994)])])
    got = dict(rows(S.fact_orders(bronze), "order_id", "total_amount"))
    assert got["a"] == Decimal("1.01") and got["b"] == Decimal("0.29")
    lines = S.fact_order_items(bronze).filter(F.col("order_id") == "c")
    assert rows(lines, "unit_price", "subtotal") == [(Decimal("57.62"), Decimal("57.62"))]


def test_sales_summary_mean_is_exact_half_up(spark):
    bronze = bronze_of(spark, history=[order(order_id="a", total_amount=1.00),
                                       order(order_id="b", total_amount=1.01)])
    s = G.sales_summary(S.fact_orders(bronze)).collect()[0]
    assert (s.total_revenue, s.avg_order_value) == (Decimal("2.01"), Decimal("1.01"))


def test_redelivered_order_counts_once_but_adds_revenue(spark):
    o = order(order_id="d", total_amount=10.0)
    s = G.sales_summary(S.fact_orders(bronze_of(spark, live=[o, o]))).collect()[0]
    assert (s.total_orders, s.total_revenue) == (1, Decimal("20.00"))
