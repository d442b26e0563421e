"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import ORDER_HISTORY, ORDER_TOPIC

T0 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def line(item_id="ITEM-1", name="Dish", category="Mains", quantity=1, unit_price=10.0, subtotal=None):
    return {"item_id": item_id, "name": name, "category": category, "quantity": quantity,
            "unit_price": unit_price, "subtotal": unit_price * quantity if subtotal is None else subtotal}


def order(order_id="ORD-1", timestamp="2025-07-18T12:00:00", restaurant_id="REST-A-001",
          customer_id="CUST-1", order_type="delivery", items=None, total_amount=10.0,
          payment_method="cash", order_status="delivered", created_at="2025-07-18T12:05:00"):
    return {"order_id": order_id, "timestamp": timestamp, "restaurant_id": restaurant_id,
            "customer_id": customer_id, "order_type": order_type,
            "items": [line()] if items is None else items, "total_amount": total_amount,
            "payment_method": payment_method, "order_status": order_status, "created_at": created_at}


def history_df(spark: SparkSession, orders: list[dict]) -> DataFrame:
    """History rows: items as JSON text unless already text."""
    rows = []
    for o in orders:
        items = o["items"]
        text = items if isinstance(items, str) or items is None else json.dumps(items)
        rows.append(tuple(text if k == "items" else o.get(k) for k in ORDER_HISTORY.fieldNames()))
    return spark.createDataFrame(rows, ORDER_HISTORY)


def topic_df(spark: SparkSession, messages: list, start_offset: int = 0) -> DataFrame:
    """Topic rows from message bodies: dicts are JSON-encoded, str/bytes/None kept as given."""
    rows = []
    for i, m in enumerate(messages):
        if isinstance(m, dict):
            value = bytearray(json.dumps(m).encode())
        elif isinstance(m, str):
            value = bytearray(m.encode())
        elif m is None:
            value = None
        else:
            value = bytearray(m)
        rows.append((None, value, "orders", 0, start_offset + i, T0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, ORDER_TOPIC)


def rows(df: DataFrame, *cols) -> list[tuple]:
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)
