"""Per-restaurant, per-city and per-dish sales and review analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.functions.money import half_up_mean, mean_of_ints_half_up
from larder.functions.reviews import ISSUES
from larder.plans.dashboards import date_range_filter
from larder.plans.gold import ORDER_TYPES
from larder.plans.reviews import review_stats

# Log2 of the register count of the distinct-count sketches (2^14 registers, ~0.8% error).
HLL_LG_K = 14


def rating_by_order_type(reviews: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Review count and mean rating per order type of the reviewed order.

    Reviews match the distinct (order_id, order_type) pairs of the order fact;
    a review matching several pairs counts under each.
    """
    pairs = fact_orders.select("order_id", "order_type").distinct()
    matched = reviews.select("review_id", "order_id", "rating").join(pairs, "order_id")
    agg = matched.groupBy("order_type").agg(
        F.countDistinct("review_id").alias("reviews"),
        F.sum("rating").alias("_s"), F.count("rating").alias("_n"))
    return agg.select("order_type", "reviews", mean_of_ints_half_up("_s", "_n").alias("avg_rating"))


def delivery_rating_gap(reviews: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per restaurant and month of order, how delivery orders rate against dine-in and takeaway orders.

    Reviews match the different (restaurant, month, delivery or not) of their order's rows
    and count once under each.  The gap is that of the rounded means.
    """
    orders = fact_orders.filter(F.col("order_type").isin(*ORDER_TYPES)).select(
        "order_id", "restaurant_id", F.to_date(F.trunc("order_date", "month")).alias("month"),
        (F.col("order_type") == "delivery").alias("delivered")).distinct()
    matched = reviews.select("order_id", "rating").join(orders, "order_id")
    side = lambda delivered: F.when(F.col("delivered") == delivered, F.col("rating"))
    sums = matched.groupBy("restaurant_id", "month").agg(*[
        agg(side(delivered)).alias(f"{name}_{part}") for name, delivered in (("delivery", True), ("other", False))
        for part, agg in (("reviews", F.count), ("sum", F.sum))])
    rating = lambda name: mean_of_ints_half_up(f"{name}_sum", f"{name}_reviews", 12)
    return sums.select("restaurant_id", "month", "delivery_reviews", rating("delivery").alias("delivery_rating"),
                       "other_reviews", rating("other").alias("other_rating"),
                       (rating("delivery") - rating("other")).cast("decimal(13,2)").alias("rating_gap"))


def restaurant_scorecard(restaurants: DataFrame, fact_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales and review health side by side, one row per dimension restaurant."""
    sales = fact_orders.groupBy("restaurant_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"))
    rstats = review_stats(reviews, "restaurant_id").select(
        "restaurant_id", "total_reviews", "avg_rating",
        (F.col("rating_1_count") + F.col("rating_2_count")).alias("low_rating_reviews"))
    out = (restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"), "city")
           .join(sales, "restaurant_id", "left").join(rstats, "restaurant_id", "left"))
    return out.select(
        "restaurant_id", "restaurant_name", "city",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce("total_reviews", F.lit(0)).cast("long").alias("total_reviews"),
        F.coalesce("avg_rating", F.lit(0)).cast("decimal(3,2)").alias("avg_rating"),
        F.coalesce("low_rating_reviews", F.lit(0)).cast("long").alias("low_rating_reviews"),
    )


def normalized_city(city) -> F.Column:
    """City with surrounding white space removed, lower-cased."""
    city = F.col(city) if isinstance(city, str) else city
    return F.lower(F.regexp_replace(city, r"^\s+|\s+$", ""))


def city_monthly_sales(fact_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Monthly orders, revenue and active restaurants per (normalised) restaurant city."""
    cities = restaurants.select("restaurant_id", normalized_city("city").alias("city"))
    joined = fact_orders.select("order_id", "restaurant_id", "order_date", "total_amount").join(
        cities, "restaurant_id")
    return joined.groupBy("city", F.trunc("order_date", "month").alias("month")).agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_revenue"),
        F.countDistinct("restaurant_id").alias("restaurants"))


def restaurant_daily_sales(fact_orders: DataFrame) -> DataFrame:
    """Per (restaurant, day): distinct orders, revenue over rows, distinct customers."""
    return fact_orders.groupBy("restaurant_id", "order_date").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_revenue"),
        F.countDistinct("customer_id").alias("unique_customers"))


def item_sales_by_restaurant(fact_items: DataFrame) -> DataFrame:
    """Per (restaurant, item id): smallest name seen, units, revenue and distinct orders."""
    return fact_items.groupBy("restaurant_id", "item_id").agg(
        F.min("item_name").alias("item_name"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("subtotal").cast("decimal(18,2)").alias("revenue"),
        F.countDistinct("order_id").alias("orders"))


def approx_distinct(df: DataFrame, key: str, column: str, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``column`` values per ``key`` from a DataSketches HLL sketch.

    The sketch is built map-side and merged per key, so no (key, value) pairs
    are shuffled.  It keeps exact coupon lists while a group is small (so tiny
    groups are counted exactly) and switches to HLL registers as it grows;
    with 2^14 registers the relative standard error is about 0.8%.  Sketches
    of single days can also be stored and unioned later for any date range.
    """
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("double").alias("approx_customers"))


def daily_customer_sketches(fact_orders: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """One distinct-customer sketch per order date, to store next to the daily summary."""
    return fact_orders.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))


def approx_customers_in_range(sketches: DataFrame, start=None, end=None) -> DataFrame:
    """Estimated distinct customers over an inclusive date range, from stored daily sketches.

    Unioning one small sketch per day answers any range without reading the
    facts again; the result is one row.
    """
    return date_range_filter(sketches, start, end).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_customers"))


def approx_unique_customers_daily(fact_orders: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per order date."""
    return approx_distinct(fact_orders, "order_date", "customer_id", lg_config_k)


def approx_restaurant_reach(fact_orders: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per restaurant over all time."""
    return approx_distinct(fact_orders, "restaurant_id", "customer_id", lg_config_k)


def customer_cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Per first-order month (cohort) and order month: how many of the cohort's customers ordered.

    Customers are reduced to one row per (customer, month) before the join, so
    a customer with a huge history contributes one row per active month.
    """
    first = fact_orders.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    active = fact_orders.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    counts = active.join(first, "customer_id").groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
        "active_customers", "cohort_customers",
        F.round(F.col("active_customers") / F.col("cohort_customers"), 4).alias("retention"))


def restaurant_hourly_load(fact_orders: DataFrame) -> DataFrame:
    """Per restaurant and UTC hour of day: orders, revenue, days with orders in that hour and
    orders per such day (half-up to cents), for kitchen staffing."""
    agg = fact_orders.groupBy("restaurant_id", "order_hour").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("revenue"),
        F.countDistinct("order_date").alias("active_days"))
    return agg.select("restaurant_id", "order_hour", "orders", "revenue", "active_days",
                      half_up_mean(F.col("orders") * 100, "active_days").alias("orders_per_active_day"))


def review_issue_trend(reviews: DataFrame) -> DataFrame:
    """Per week (Monday start, UTC) of review time: kept reviews and those flagged per issue type."""
    week = F.to_date(F.date_trunc("week", "review_timestamp")).alias("week_start")
    return reviews.groupBy(week).agg(
        F.countDistinct("review_id").alias("reviews"),
        *[F.count_if(F.col(f"issue_{i}")).alias(f"{i}_issues") for i in ISSUES])
