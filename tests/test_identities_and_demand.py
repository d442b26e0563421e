"""Persons behind accounts, and the demand forecast against a plain one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder import jobs
from larder.plans.demand import daily_orders, restaurant_demand_forecast
from larder.plans.identities import customer_identities

CUTOFF = dt.date(2025, 9, 1)


def test_accounts_are_joined_over_chains(spark):
    # Invented accounts: a chain a-b-c-d, a value that many share, and values that link nobody.
    rows = [("d", "x@y.z", None), ("c", "\t X@Y.Z ", "+00 12-3"), ("b", "other@y.z", "(12) 3"), ("a", "OTHER@y.z ", ""),
            ("e", None, "000"), ("f", " ", "0"), ("g", None, None)] + [(f"m{k:03d}", None, "555") for k in range(200)]
    keep = lambda table, name: jobs.stored(spark, table, name)
    found = {r.customer_id: (r.person_id, r.accounts) for r in customer_identities(
        spark.createDataFrame(rows, "customer_id string, email string, phone string"), keep).collect()}
    assert len(found) == len(rows)
    assert {found[c] for c in "abcd"} == {("a", 4)} and all(found[c] == (c, 1) for c in "efg")
    assert {found[f"m{k:03d}"] for k in range(200)} == {("m000", 200)}


def test_forecast_beats_last_week_and_ignores_later_orders(spark, sf001):
    daily = jobs.stored(spark, daily_orders(jobs._fact_orders(spark, sf001)), "daily_orders")
    found = restaurant_demand_forecast(daily, CUTOFF).toPandas()
    blind = restaurant_demand_forecast(daily.filter(F.col("order_date") < F.lit(CUTOFF)), CUTOFF).toPandas()
    key = ["restaurant_id", "forecast_date"]
    both = found.merge(blind, on=key)
    assert len(both) == len(found) == 28 * daily.filter(F.col("order_date") < F.lit(CUTOFF)).select("restaurant_id").distinct().count()
    assert (both.predicted_orders_x == both.predicted_orders_y).all() and (found.predicted_orders >= 0).all()
    counts = {(r.restaurant_id, r.order_date): r.orders for r in daily.collect()}
    assert all(counts.get((r.restaurant_id, r.forecast_date), 0) == r.actual_orders for r in found.itertuples())
    last_week = [counts.get((r.restaurant_id, CUTOFF - dt.timedelta(days=7 - (r.forecast_date - CUTOFF).days % 7)), 0) for r in found.itertuples()]
    limit = 0.6 if len(found) >= 1000 else 0.7
    assert ((found.predicted_orders - found.actual_orders) ** 2).sum() <= limit * ((found.actual_orders - last_week) ** 2).sum()


def test_forecast_without_lessons(spark):
    schema = "restaurant_id string, order_date date, orders long"
    assert restaurant_demand_forecast(spark.createDataFrame([], schema), CUTOFF).count() == 0
    one = restaurant_demand_forecast(spark.createDataFrame([("r", CUTOFF - dt.timedelta(days=7), 56)], schema), CUTOFF).collect()
    assert len(one) == 28 and sorted({r.predicted_orders for r in one}) == [0.0, 7.0]
