"""Gold tables: the daily sales summary and the customer 360 profile.

Every aggregate groups first and joins after, so joins see one row per key
and cannot fan out.  Top-1 choices (favourite restaurant and dish) use a
``min`` over a (-count, name) struct per customer instead of a window: the
aggregate combines map-side, so a customer with a huge history never lands
in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.functions.loyalty import is_at_risk, is_vip, loyalty_tier
from larder.functions.money import half_up_mean, mean_of_ints_half_up, to_cents

# Order types counted in their own summary columns, exact spelling.
ORDER_TYPES = ["dine_in", "takeaway", "delivery"]


def order_type_counts() -> list:
    """Row counts per known order type as three columns (exact match)."""
    return [F.count_if(F.col("order_type") == t).alias(f"{t}_orders") for t in ORDER_TYPES]


def sales_summary(fact_orders: DataFrame) -> DataFrame:
    """Per order date: distinct orders, revenue, mean order value, distinct customers and
    restaurants, and rows per order type.  A repeated row adds revenue but not orders."""
    agg = fact_orders.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_rows"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("restaurant_id").alias("unique_restaurants"),
        *order_type_counts(),
    )
    return agg.select(
        "order_date", "total_orders",
        F.col("_revenue").try_cast("decimal(12,2)").alias("total_revenue"),
        half_up_mean(to_cents("_revenue"), "_rows").alias("avg_order_value"),
        "unique_customers", "unique_restaurants",
        *[F.col(f"{t}_orders") for t in ORDER_TYPES],
    )


def customer_order_stats(fact_orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, spend, mean order value and last order date."""
    agg = fact_orders.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("lifetime_spend"),
        F.count("total_amount").alias("_rows"),
        F.max("order_date").alias("last_order_date"),
    )
    return agg.withColumn("avg_order_value", half_up_mean(to_cents("lifetime_spend"), "_rows")).drop("_rows")


def favorite_restaurant(fact_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per customer, the dimension name of the restaurant with most distinct orders
    (ties to the smallest restaurant_id)."""
    per_pair = fact_orders.groupBy("customer_id", "restaurant_id").agg(
        F.countDistinct("order_id").alias("n"))
    best = per_pair.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("restaurant_id"))).alias("b"))
    names = restaurants.select("restaurant_id", F.col("name").alias("favorite_restaurant"))
    return best.select("customer_id", F.col("b.restaurant_id").alias("restaurant_id")).join(
        names, "restaurant_id", "left").select("customer_id", "favorite_restaurant")


def favorite_item(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Per customer, the item name with the largest quantity over all (order row, line row)
    pairs sharing order_id (ties to the smallest name).

    Both sides are pre-aggregated to one row per (order, customer) and per
    (order, item name) before the join, so repeated rows multiply counts
    instead of rows, and a hot order id cannot explode the join.
    """
    orders = fact_orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("copies"))
    lines = fact_items.groupBy("order_id", "item_name").agg(F.sum("quantity").alias("qty"))
    per_item = orders.join(lines, "order_id").groupBy("customer_id", "item_name").agg(
        F.sum(F.col("qty") * F.col("copies")).alias("qty"))
    best = per_item.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("qty")).alias("neg_qty"), F.col("item_name"))).alias("b"))
    return best.select("customer_id", F.col("b.item_name").alias("favorite_item"))


def customer_review_stats(reviews: DataFrame) -> DataFrame:
    """Per customer: distinct reviews and mean rating half-up to two places."""
    agg = reviews.groupBy("customer_id").agg(
        F.countDistinct("review_id").alias("total_reviews"),
        F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    return agg.select("customer_id", "total_reviews",
                      mean_of_ints_half_up("_sum", "_n").alias("avg_rating_given"))


def customer_360(
    customers: DataFrame,
    restaurants: DataFrame,
    fact_orders: DataFrame,
    fact_items: DataFrame,
    reviews: DataFrame,
    as_of,
) -> DataFrame:
    """One profile row per dimension customer; facts of unknown customers are ignored."""
    profile = (
        customers.select("customer_id", F.col("name").alias("customer_name"), "email", "city", "join_date")
        .join(customer_order_stats(fact_orders), "customer_id", "left")
        .join(customer_review_stats(reviews), "customer_id", "left")
        .join(favorite_restaurant(fact_orders, restaurants), "customer_id", "left")
        .join(favorite_item(fact_orders, fact_items), "customer_id", "left")
    )
    spend = F.coalesce(F.col("lifetime_spend"), F.lit(0))
    return profile.select(
        "customer_id", "customer_name", "email", "city", "join_date",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        spend.try_cast("decimal(12,2)").alias("lifetime_spend"),
        F.coalesce("avg_order_value", F.lit(0)).cast("decimal(10,2)").alias("avg_order_value"),
        "last_order_date",
        loyalty_tier(spend).alias("loyalty_tier"),
        "favorite_restaurant", "favorite_item",
        F.coalesce("avg_rating_given", F.lit(0)).cast("decimal(3,2)").alias("avg_rating_given"),
        F.coalesce("total_reviews", F.lit(0)).cast("long").alias("total_reviews"),
        is_vip(spend).alias("is_vip"),
        is_at_risk("last_order_date", as_of).alias("is_at_risk"),
    )
