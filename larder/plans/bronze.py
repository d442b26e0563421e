"""Bronze orders: the raw order feeds decoded and aligned, nothing validated.

Both feeds end up with the same nine text-and-double columns, so silver code
reads one shape.  The live topic carries JSON messages; the history export
carries the same fields as columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from larder.functions.evaluation import parse_once
from larder.schemas import BRONZE_ORDER_COLUMNS, ORDER_MESSAGE

# The nine message fields bronze keeps; created_at is only decoded where it is used.
BRONZE_MESSAGE = T.StructType([f for f in ORDER_MESSAGE.fields if f.name != "created_at"])


def decode_order_value(value, with_created_at: bool = False) -> Column:
    """Decode a message value (binary UTF-8 JSON) into the order message struct.

    A NULL value, bytes that are not UTF-8, text that is not JSON, or JSON that is not an object gives a
    struct of NULLs.  Lines stay JSON text: a real array is kept as its
    (compact) JSON text and an array sent inside a JSON string becomes that
    string's content.  Unknown fields are ignored.
    """
    value = F.col(value) if isinstance(value, str) else value
    schema = ORDER_MESSAGE if with_created_at else BRONZE_MESSAGE
    text = value.cast("string")
    return F.from_json(F.when(F.is_valid_utf8(text), text), schema)


def bronze_from_topic(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One bronze row per topic message; key and offsets are dropped unless kept."""
    keep = keep or []
    msg = topic.select(*[F.col(c) for c in keep], parse_once(decode_order_value("value").alias("m")))
    return msg.select(
        *[F.col(f"m.{c}").alias(c) if c != "order_timestamp" else F.col("m.timestamp").alias(c)
          for c in BRONZE_ORDER_COLUMNS],
        *keep,
    )


def bronze_from_history(history: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The history export renamed and typed like the live feed; created_at is not carried."""
    keep = keep or []
    return history.select(
        *[F.col("timestamp").alias(c) if c == "order_timestamp" else F.col(c)
          for c in BRONZE_ORDER_COLUMNS],
        *keep,
    )


def bronze_orders(live: DataFrame, history: DataFrame) -> DataFrame:
    """Bag union of both feeds, aligned by name, with the feed each row came from."""
    return (
        bronze_from_topic(live).withColumn("feed", F.lit("live"))
        .unionByName(bronze_from_history(history).withColumn("feed", F.lit("history")))
    )
