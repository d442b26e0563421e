"""Explicit schemas for every boundary: source tables, bronze and silver."""

from pyspark.sql import types as T

# Fields of one live order message and of one order-history row, as text.
ORDER_MESSAGE = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("items", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

ORDER_HISTORY = ORDER_MESSAGE  # the export has the same ten columns

# One element of the order line array as it travels on the wire.
ORDER_LINE = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("subtotal", T.DoubleType()),
])
ORDER_LINES = T.ArrayType(ORDER_LINE)

BRONZE_ORDER_COLUMNS = [
    "order_id", "order_timestamp", "restaurant_id", "customer_id", "order_type",
    "items", "total_amount", "payment_method", "order_status",
]

ORDER_TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RESTAURANTS = T.StructType([
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("opening_date", T.DateType()),
    T.StructField("phone", T.StringType()),
])

MENU_ITEMS = T.StructType([
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("ingredients", T.StringType()),
    T.StructField("is_vegetarian", T.BooleanType()),
    T.StructField("spice_level", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("join_date", T.DateType()),
])

CHANGE_HEADER = [
    T.StructField("lsn", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("commit_time", T.TimestampType()),
]

CUSTOMER_CHANGES = T.StructType(
    CHANGE_HEADER + list(CUSTOMERS.fields) + [T.StructField("marketing_opt_in", T.BooleanType())]
)
MENU_CHANGES = T.StructType(CHANGE_HEADER + list(MENU_ITEMS.fields))

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_timestamp", T.TimestampType()),
])

RUN_LOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("details", T.StringType()),
])

SOURCE_TABLES = {
    "restaurants": RESTAURANTS,
    "menu_items": MENU_ITEMS,
    "menu_changes": MENU_CHANGES,
    "customers": CUSTOMERS,
    "customer_changes": CUSTOMER_CHANGES,
    "order_history": ORDER_HISTORY,
    "order_events": ORDER_TOPIC,
    "reviews": REVIEWS,
    "run_log": RUN_LOG,
}
