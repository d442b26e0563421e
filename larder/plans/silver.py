"""Silver order facts: parsed, typed, calendar-enriched and rule-checked.

``order_fact_columns`` computes every fact column once in a single projection;
the rule set then decides which rows enter ``fact_orders``.  The rejected rows,
the per-rule counts and the quarantine report reuse the same projection, so
all of them agree with silver by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F

from larder.functions.parsing import (
    day_of_week, is_weekend, money, parse_items, parse_order_timestamp,
)
from larder.functions.evaluation import parse_once
from larder.operators.quality import expect_all_or_drop

FACT_ORDER_COLUMNS = [
    "order_id", "order_timestamp", "order_date", "order_hour", "day_of_week", "is_weekend",
    "restaurant_id", "customer_id", "order_type", "item_count", "total_amount",
    "payment_method", "order_status",
]

FACT_ORDER_ITEM_COLUMNS = [
    "order_id", "order_timestamp", "order_date", "restaurant_id", "item_id", "item_name",
    "category", "quantity", "unit_price", "subtotal",
]

# Accepted payment methods and order statuses, exact spelling.
PAYMENT_METHODS = ["cash", "card", "wallet"]
ORDER_STATUSES = ["completed", "delivered", "ready", "pending", "preparing", "confirmed"]


def order_rules() -> dict[str, Column]:
    """The eight order rules, by name; compared exactly (case and spaces matter)."""
    c = F.col
    return {
        "valid_order_id": c("order_id").isNotNull(),
        "valid_order_timestamp": c("order_timestamp").isNotNull(),
        "valid_customer_id": c("customer_id").isNotNull(),
        "valid_restaurant_id": c("restaurant_id").isNotNull(),
        "valid_item_count": c("item_count") > 0,
        "valid_total_amount": c("total_amount") > 0,
        "valid_payment_method": c("payment_method").isin(*PAYMENT_METHODS),
        "valid_order_status": c("order_status").isin(*ORDER_STATUSES),
    }


def order_line_rules() -> dict[str, Column]:
    """The ten order line rules, each named after the column it checks."""
    c = F.col
    rules = {
        name: c(name).isNotNull()
        for name in ["order_id", "order_timestamp", "order_date", "restaurant_id",
                     "item_id", "item_name", "category"]
    }
    rules.update({name: c(name) > 0 for name in ["quantity", "unit_price", "subtotal"]})
    return rules


def order_fact_columns(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All thirteen fact columns for every bronze row, before any rule is applied."""
    keep = keep or []
    parsed = bronze.select(
        "order_id", "restaurant_id", "customer_id", "order_type", "payment_method", "order_status", *keep,
        parse_once(parse_order_timestamp("order_timestamp").alias("order_timestamp"),
                   F.size(parse_items("items")).alias("item_count"),
                   money("total_amount").alias("total_amount")),
    )
    return parsed.select(
        "order_id", "order_timestamp",
        F.to_date("order_timestamp").alias("order_date"),
        F.hour("order_timestamp").alias("order_hour"),
        day_of_week("order_timestamp").alias("day_of_week"),
        is_weekend(day_of_week("order_timestamp")).alias("is_weekend"),
        "restaurant_id", "customer_id", "order_type", "item_count", "total_amount",
        "payment_method", "order_status", *keep,
    )


def fact_orders(
    bronze: DataFrame, keep: list[str] | None = None, observation: Observation | str | None = None
) -> DataFrame:
    """The silver order fact: one row per bronze row passing all eight rules, repeats kept."""
    return expect_all_or_drop(order_fact_columns(bronze, keep), order_rules(), observation)


def order_line_columns(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each bronze row's parsed lines, before the line rules."""
    keep = keep or []
    lines = bronze.select(
        "order_id", "restaurant_id", *keep,
        parse_once(parse_order_timestamp("order_timestamp").alias("order_timestamp"),
                   parse_items("items").alias("_lines")),
    ).select("order_id", "order_timestamp", "restaurant_id", *keep, F.explode("_lines").alias("line"))
    return lines.select(
        "order_id", "order_timestamp", F.to_date("order_timestamp").alias("order_date"),
        "restaurant_id",
        F.col("line.item_id").alias("item_id"),
        F.col("line.name").alias("item_name"),
        F.col("line.category").alias("category"),
        F.col("line.quantity").alias("quantity"),
        money("line.unit_price").alias("unit_price"),
        money("line.subtotal").alias("subtotal"),
        *keep,
    )


def fact_order_items(
    bronze: DataFrame, keep: list[str] | None = None, observation: Observation | str | None = None
) -> DataFrame:
    """The silver order line fact: lines passing all ten rules, lines of rejected orders included."""
    return expect_all_or_drop(order_line_columns(bronze, keep), order_line_rules(), observation)


def with_ingestion_timestamp(df: DataFrame, now=None) -> DataFrame:
    """Add the audit column ``_ingestion_timestamp`` (an injectable clock for tests)."""
    value = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn("_ingestion_timestamp", value)
