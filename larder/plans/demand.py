"""Demand ahead: how many orders each restaurant can expect per day over the next four weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window, functions as F

AHEAD_DAYS = 28
# Days that show a restaurant's present level and its week; whole weeks, so that each weekday counts alike.
RECENT_DAYS = 56
# Earlier moments, each AHEAD_DAYS apart, whose outcome teaches the model.
LESSONS = 3
SIGNS = ["week", "month", "recent", "same_day", "usual"]


def daily_orders(fact_orders: DataFrame) -> DataFrame:
    """(restaurant_id, order_date, orders): different orders per restaurant and date."""
    return fact_orders.groupBy("restaurant_id", "order_date").agg(F.countDistinct("order_id").alias("orders"))


def _signs(daily: DataFrame, moments: list[dt.date]) -> DataFrame:
    """Per moment, restaurant with orders before it and date ahead: what was usual before, and the orders of that date."""
    past = daily.select("*", F.explode(F.array(*[F.lit(m) for m in moments])).alias("moment")).withColumn("ago", F.datediff("moment", "order_date")).filter("ago > 0")
    mean = lambda days: F.sum(F.when(F.col("ago") <= days, F.col("orders")).otherwise(0)) / days
    levels = past.groupBy("restaurant_id", "moment").agg(mean(7).alias("week"), mean(28).alias("month"), mean(RECENT_DAYS).alias("recent"))
    recent = past.filter(F.col("ago") <= RECENT_DAYS).withColumn("weekday", F.dayofweek("order_date"))
    own = recent.groupBy("restaurant_id", "moment", "weekday").agg((F.sum("orders") * 7 / RECENT_DAYS).alias("same_day"))
    chain = recent.groupBy("moment", "weekday").agg(F.sum("orders").alias("total"))  # seven rows per moment
    chain = chain.select("moment", "weekday", (F.col("total") * 7 / F.sum("total").over(Window.partitionBy("moment"))).alias("share"))
    ahead = levels.withColumn("forecast_date", F.explode(F.sequence("moment", F.date_add("moment", AHEAD_DAYS - 1)))).withColumn("weekday", F.dayofweek("forecast_date"))
    actual = daily.select("restaurant_id", F.col("order_date").alias("forecast_date"), F.col("orders").alias("actual_orders"))
    found = ahead.join(own, ["restaurant_id", "moment", "weekday"], "left").join(chain, ["moment", "weekday"], "left").join(
        actual, ["restaurant_id", "forecast_date"], "left")
    return found.fillna(0, ["same_day", "share", "actual_orders"]).withColumn("usual", F.col("recent") * F.col("share"))


def restaurant_demand_forecast(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected and actual orders per restaurant for each of the 28 dates from ``cutoff`` on.

    A linear regression learns from earlier moments, the latest 28 days before ``cutoff``,
    how the orders ahead follow from a restaurant's recent level, its weekdays and those of
    the whole chain.  Nothing dated ``cutoff`` or later enters a forecast.  Before there is
    any lesson, the recent level by weekday is the forecast.
    """
    assemble = VectorAssembler(inputCols=SIGNS, outputCol="signs").transform
    lessons = [cutoff - dt.timedelta(days=AHEAD_DAYS * k) for k in range(1, LESSONS + 1)]
    taught = assemble(_signs(daily.filter(F.col("order_date") < F.lit(cutoff)), lessons)).select(
        "signs", F.col("actual_orders").cast("double").alias("label")).persist()
    now, expected = assemble(_signs(daily, [cutoff])), F.col("usual")
    try:
        if taught.limit(1).count():
            now = LinearRegression(featuresCol="signs", labelCol="label", predictionCol="expected", regParam=0.01).fit(taught).transform(now)
            expected = F.col("expected")
    finally:
        taught.unpersist()
    # Rounded, so that the order in which Spark adds up rows doesn't show.
    return now.select("restaurant_id", "forecast_date", F.round(F.greatest(expected, F.lit(0.0)), 3).alias("predicted_orders"),
                      F.col("actual_orders").cast("long").alias("actual_orders"))
