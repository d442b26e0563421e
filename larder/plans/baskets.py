"""What is ordered together, and what reviews say about the dishes ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from larder.functions.money import mean_of_ints_half_up


def _dishes_by_order(lines: DataFrame) -> DataFrame:
    """(order_id, names): each order's different dish names, at most a menu's worth, sorted."""
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_set("item_name")).alias("names"))


def dishes_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of dishes that share an order, with both dishes' orders and the pair's lift.

    Orders with the same dishes are counted before their pairs are formed, and pairs are
    counted before they are shuffled.  A pair is listed once, the smaller name first.
    """
    baskets = _dishes_by_order(lines).groupBy("names").agg(F.count(F.lit(1)).alias("orders"))
    dishes = baskets.select("orders", F.explode("names").alias("item")).groupBy("item").agg(F.sum("orders").alias("orders"))
    each = baskets.filter(F.size("names") > 1).select("orders", "names", F.posexplode("names").alias("place", "item_a"))
    pairs = each.select("orders", "item_a", F.explode(F.slice("names", F.col("place") + 2, F.size("names"))).alias("item_b"))
    pairs = pairs.groupBy("item_a", "item_b").agg(F.sum("orders").alias("orders_together"))
    total = baskets.agg(F.sum("orders").alias("_all"))
    of = lambda side: dishes.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}"))
    lift = F.col("orders_together").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(of("a"), "item_a").join(of("b"), "item_b").crossJoin(F.broadcast(total)).select(  # one row
        "item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def _plain(text: Column) -> Column:
    """Lower case, with one space for each run of white space of any kind."""
    return F.regexp_replace(F.lower(text), r"(?U)\s+", " ")


def dish_review_mentions(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Per dish, the reviews of orders that held it, those that name it, and how either rate.

    Each review meets its order's dishes as one list, so its text is neither copied nor
    prepared once per dish.
    """
    rated = reviews.filter(F.col("order_id").isNotNull()).select("order_id", "rating", "review_text")
    ordered = _dishes_by_order(lines.select("order_id", "item_name").join(rated.select("order_id"), "order_id", "left_semi"))
    named = lambda text: F.transform("names", lambda name: F.struct(name.alias("item_name"), F.contains(text, F.trim(_plain(name))).alias("named")))
    met = rated.join(ordered, "order_id").select("rating", F.inline(F.flatten(F.transform(F.array(_plain(F.col("review_text"))), named))))
    sums = met.groupBy("item_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("_sum"), F.count_if("named").alias("mentions"),
        F.sum(F.when(F.col("named"), F.col("rating"))).alias("_named_sum"))
    return sums.select("item_name", "reviews", mean_of_ints_half_up("_sum", "reviews", 12).alias("avg_rating"),
                       "mentions", mean_of_ints_half_up("_named_sum", "mentions", 12).alias("mention_rating"))
