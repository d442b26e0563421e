"""Customers over time: how many were active in any span of days, and who is likely to stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from larder.plans.dashboards import date_range_filter

# Lengths in days of the spans that the activity report covers.
SPANS = [1, 7, 30, 90, 365]


def customer_days(fact_orders: DataFrame) -> DataFrame:
    """(order_date, customer_id): the different customers of each date, from which any span can be counted exactly."""
    return fact_orders.select("order_date", "customer_id").distinct()


def add_customer_days(fact_orders: DataFrame, path: str) -> None:
    """Add the customer days of new or late orders to the store at ``path``, by month.

    The store is a union of sets: days that come again change nothing, nothing is
    rewritten, and other dates are left alone.
    """
    days = customer_days(fact_orders).withColumn("order_month", F.trunc("order_date", "month"))
    days.repartition("order_month").write.mode("append").partitionBy("order_month").parquet(path)


def unique_customers(days: DataFrame, start=None, end=None) -> DataFrame:
    """How many different customers ordered between two dates, from their stored days."""
    return date_range_filter(days, start, end).agg(F.countDistinct("customer_id").alias("unique_customers"))


def active_customers_rolling(days: DataFrame, spans: list[int] = SPANS) -> DataFrame:
    """Per date with orders, the different customers of the 1, 7, 30, ... days that end with it.

    A customer counts from a visit until the span has passed or the next visit comes, so
    each visit adds one at its date and takes one away later; running sums of these over
    the calendar are the counts.  The work is in proportion to the visits, whatever the spans.
    """
    visits = days.select("order_date", "customer_id").distinct().withColumn("next", F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    ends = [F.struct(F.least("next", F.date_add("order_date", span)).alias("at"), F.lit(k).alias("k"), F.lit(-1).alias("change"))
            for k, span in enumerate(spans)]
    starts = [F.struct(F.col("order_date").alias("at"), F.lit(k).alias("k"), F.lit(1).alias("change")) for k in range(len(spans))]
    steps = visits.select(F.inline(F.array(*starts, *ends))).groupBy("at").agg(
        *[F.sum(F.when(F.col("k") == k, F.col("change")).otherwise(0)).alias(f"active_{span}d") for k, span in enumerate(spans)],
        F.max(F.col("change") > 0).alias("ordered"))
    calendar = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)  # one row per date
    running = steps.select(F.col("at").alias("order_date"), "ordered", *[F.sum(f"active_{span}d").over(calendar).alias(f"active_{span}d") for span in spans])
    return running.filter("ordered").drop("ordered")


# ---- churn ------------------------------------------------------------------------

AWAY_DAYS = 90
# Earlier moments, each AWAY_DAYS apart, whose outcome teaches the model.
LESSONS = 3
HABITS = ["recency", "tenure", "orders", "orders_30", "orders_90", "orders_180", "spend", "gap", "overdue"]


def _habits(fact_orders: DataFrame, moments: list[dt.date]) -> DataFrame:
    """Per customer and moment: order habits before it, and whether the customer then stayed away."""
    moment = F.explode(F.array(*[F.lit(m) for m in moments])).alias("moment")
    orders = fact_orders.select("customer_id", "order_id", "order_date", "total_amount", moment)
    ago = F.datediff("moment", "order_date")
    past = ago > 0
    recent = lambda days: F.count_if(past & (ago <= days)).cast("double")
    seen = orders.filter(ago > -AWAY_DAYS).groupBy("customer_id", "moment").agg(
        F.min(F.when(past, ago)).cast("double").alias("recency"), F.max(F.when(past, ago)).cast("double").alias("tenure"),
        F.count_if(past).cast("double").alias("orders"), *[recent(days).alias(f"orders_{days}") for days in (30, 90, 180)],
        F.coalesce(F.avg(F.when(past, F.col("total_amount"))).cast("double"), F.lit(0.0)).alias("spend"),
        (F.count_if(~past) == 0).alias("churned"))
    gap = (F.col("tenure") - F.col("recency") + AWAY_DAYS) / F.col("orders")
    habits = seen.filter("orders > 0").withColumn("gap", gap).withColumn("overdue", F.col("recency") / F.col("gap"))
    return habits.select("customer_id", "moment", "churned", *[F.log1p(name).alias(name) for name in HABITS])


def customer_churn_scores(fact_orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer with an order before ``cutoff``: how likely they are to stay away for 90 days, and whether they did.

    A logistic regression learns from earlier moments, the latest 90 days before
    ``cutoff``, what habits came before staying away; nothing dated ``cutoff`` or later
    enters a score.  Scores are rounded, so that the order in which Spark adds up rows
    doesn't show.  Without any lesson, or with one outcome only, all customers get the
    known share of those who stayed away, or one half.
    """
    lessons = [cutoff - dt.timedelta(days=AWAY_DAYS * k) for k in range(1, LESSONS + 1)]
    assemble = VectorAssembler(inputCols=HABITS, outputCol="habits").transform
    taught = assemble(_habits(fact_orders.filter(F.col("order_date") < F.lit(cutoff)), lessons)).select(
        "habits", F.col("churned").cast("double").alias("label")).persist()
    now = assemble(_habits(fact_orders, [cutoff]))
    try:
        count, share = taught.agg(F.count("*"), F.avg("label")).first()
        if count and 0 < share < 1:
            model = LogisticRegression(featuresCol="habits", labelCol="label", regParam=0.001, probabilityCol="chance").fit(taught)
            chance = F.round(F.get(vector_to_array("chance"), F.lit(1)), 4)
            now = model.transform(now)
        else:
            chance = F.lit(0.5 if share is None else float(share))
    finally:
        taught.unpersist()
    return now.select("customer_id", chance.alias("churn_probability"), "churned")
