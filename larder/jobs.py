"""Runnable jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the source tables
(``restaurants``, ``menu_items``, ``menu_changes``, ``customers``,
``customer_changes``, ``order_history``, ``order_events``, ``reviews``,
``run_log``; one Parquet file or folder each) and returns the job's result as
a DataFrame.  Jobs that maintain stored tables (streams, incremental refresh)
write under the shared work folder (``spark.checkpoint.dir``) and return what
they stored.  The DataFrame-level logic lives in ``larder.plans``,
``larder.operators`` and ``larder.streaming``; this module only wires
sources to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.functions.reviews import review_prompt
from larder.lakehouse import PROFILE_AS_OF, Lakehouse
from larder.operators.classify import classify_reviews
from larder.plans import analytics as An, baskets as Bask, bronze as B, customers as Cust, dashboards as Dash
from larder.plans import demand as Demand, dimensions as D, gold as G, identities as Ident, menu as Menu, prepare as P, reports as Rep, reviews as R, runlog as RunLog, silver as S
from larder.schemas import CUSTOMER_CHANGES, ORDER_HISTORY, REVIEWS
from larder.session import ensure_utc, run_folder
from larder.sources import csv as Csv
from larder.sources.snapshot import SNAPSHOT_TABLES, snapshot_tables
from larder.sources.tables import read_source, table_path
from larder.streaming import changes as Chg, checked as Checked, live as Live, refresh as Ref, reviews as Rev
from larder.streaming import sources as Src
from larder.streaming.sinks import read_version, run_until_idle, write_version

# Session setting that names the root of stored layers; gold, dashboard and report jobs then read its silver tables.
LAKEHOUSE_CONF = "larder.lakehouse"
# Files that a stream of stored rows takes per micro-batch, so that a failure repeats little.
FILES_PER_TRIGGER = 1000
# Columns of the stored daily sales summary, in order.
SALES_SUMMARY_COLUMNS = ["order_date", "total_orders", "total_revenue", "avg_order_value", "unique_customers",
                         "unique_restaurants", "dine_in_orders", "takeaway_orders", "delivery_orders"]


def _src(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_source(spark, root, name)


# ---- shared building blocks (lazy) ---------------------------------------------

def _bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.bronze_orders(_src(spark, source_dir, "order_events"), _src(spark, source_dir, "order_history"))


def _silver(spark: SparkSession, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Silver table ``name``: stored below the root in ``larder.lakehouse`` if that is set, or else computed."""
    ensure_utc(spark)
    root = spark.conf.get(LAKEHOUSE_CONF, None)
    return Lakehouse(spark, root).read("silver", name) if root else compute()


def _fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, "fact_orders", lambda: S.fact_orders(_bronze(spark, source_dir)))


def _fact_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, "fact_order_items", lambda: S.fact_order_items(_bronze(spark, source_dir)))


def _fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, "fact_reviews", lambda: R.fact_reviews(_src(spark, source_dir, "reviews")))


def _rated_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews of the silver fact for questions that need no classification.

    The default classifier answers for every text, so these are the same rows.
    """
    return _silver(spark, "fact_reviews", lambda: R.valid_reviews(_src(spark, source_dir, "reviews")))


def _dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, "dim_restaurants", lambda: D.dim_restaurants(_src(spark, source_dir, "restaurants")))


def _dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, "dim_customers", lambda: D.dim_customers(
        _src(spark, source_dir, "customers"), _src(spark, source_dir, "customer_changes")))


def _sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.sales_summary(_fact_orders(spark, source_dir))


def _restaurant_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.restaurant_reviews(_fact_reviews(spark, source_dir), _dim_restaurants(spark, source_dir))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared work folder and read it back.

    Used where a job reads the same silver table in several branches: the
    raw feeds are decoded once, the branches read only the columns they
    need, and the lineage ends at the stored files (so a lost executor
    re-reads files instead of recomputing the decode).
    """
    path = f"{run_folder(spark, name)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store ``df`` as the current version of table ``name`` and return the stored rows."""
    return write_version(df, f"{root or run_folder(spark, name)}/{name}").select(*df.columns)


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table that the last job run with this ``root`` has stored under ``name``."""
    return read_version(spark, f"{root}/{name}")


# ---- bronze -----------------------------------------------------------------

def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both order feeds as one bronze table with a ``feed`` column."""
    return _bronze(spark, source_dir)


def load_order_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Batch-load the order history export (explicit schema) and append it to bronze orders."""
    path = f"{root or run_folder(spark, 'bronze')}/bronze/history_load"
    B.bronze_from_history(_src(spark, source_dir, "order_history")).write.mode("append").parquet(path)
    return spark.read.schema(Live.BRONZE_SCHEMA).parquet(path)


# ---- silver -----------------------------------------------------------------

def _silver_streams(spark: SparkSession, source_dir: str, root: str, facts: tuple[str, ...]) -> None:
    """History and topic into per-feed bronze folders, then the requested silver fact streams."""
    ensure_utc(spark)
    run_until_idle(Live.ingest_history_files(spark, Src.stream_glob(table_path(source_dir, "order_history")),
                                             f"{root}/bronze/history", f"{root}/checkpoints/history",
                                             max_files_per_trigger=FILES_PER_TRIGGER))
    run_until_idle(Live.ingest_order_events(_topic_stream(spark, source_dir), f"{root}/bronze/live",
                                            f"{root}/checkpoints/live"))
    for query in Live.stream_bronze_to_silver(spark, [f"{root}/bronze/history", f"{root}/bronze/live"],
                                              f"{root}/fact_orders", f"{root}/fact_order_items",
                                              f"{root}/checkpoints", facts=facts,
                                              max_files_per_trigger=FILES_PER_TRIGGER):
        run_until_idle(query)


def silver_fact_orders(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Both feeds streamed through bronze into the stored silver order fact (with its
    ingestion timestamp and per-rule failure counts); returns the stored fact columns."""
    root = root or run_folder(spark, "silver")
    _silver_streams(spark, source_dir, root, ("orders",))
    return _read_facts(spark, f"{root}/fact_orders", S.FACT_ORDER_COLUMNS)


def silver_fact_order_items(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Both feeds streamed through bronze into the stored silver order line fact."""
    root = root or run_folder(spark, "silver")
    _silver_streams(spark, source_dir, root, ("items",))
    return _read_facts(spark, f"{root}/fact_order_items", S.FACT_ORDER_ITEM_COLUMNS)


def silver_fact_reviews(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Reviews streamed through the classifier into the stored silver review fact."""
    ensure_utc(spark)
    root = root or run_folder(spark, "silver-reviews")
    reviews = Src.file_stream(spark, Src.stream_glob(table_path(source_dir, "reviews")), REVIEWS)
    run_until_idle(Rev.stream_reviews_to_silver(reviews, f"{root}/fact_reviews", f"{root}/checkpoints/reviews"))
    return _read_facts(spark, f"{root}/fact_reviews", R.FACT_REVIEW_COLUMNS)


def dim_restaurants(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The silver restaurant dimension, replaced on each run."""
    return publish(spark, _dim_restaurants(spark, source_dir), "dim_restaurants", root)


def dim_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The silver customer dimension (snapshot plus change log), replaced on each run."""
    return publish(spark, _dim_customers(spark, source_dir), "dim_customers", root)


def dim_menu_items(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The silver menu dimension (snapshot plus change log), replaced on each run."""
    dim = D.dim_menu_items(_src(spark, source_dir, "menu_items"), _src(spark, source_dir, "menu_changes"))
    return publish(spark, dim, "dim_menu_items", root)


# ---- gold -------------------------------------------------------------------

def gold_sales_summary(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily sales summary over the silver order fact, stored as the gold table."""
    return publish(spark, _sales_summary(spark, source_dir), "sales_summary", root)


def gold_customer_360(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Customer profiles as of PROFILE_AS_OF over stored silver facts, stored as the gold table."""
    orders = _fact_orders(spark, source_dir)
    profile = G.customer_360(
        _dim_customers(spark, source_dir),
        _dim_restaurants(spark, source_dir),
        orders if spark.conf.get(LAKEHOUSE_CONF, None) else stored(spark, orders, "fact_orders"),  # read by three branches
        _fact_items(spark, source_dir),
        _rated_reviews(spark, source_dir),
        PROFILE_AS_OF,
    )
    return publish(spark, profile, "customer_360", root)


def gold_restaurant_reviews(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per-restaurant review summary, stored as the gold table."""
    return publish(spark, _restaurant_reviews(spark, source_dir), "restaurant_reviews", root)


def build_lakehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bronze, silver and gold below one root, each layer from the stored one before; rows per stored table."""
    house = Lakehouse(spark, root or run_folder(spark, "lakehouse"))
    house.build(source_dir)
    return house.inventory()


# ---- dashboards ---------------------------------------------------------------

def sales_kpis(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return Dash.sales_kpis(stored(spark, _fact_orders(spark, source_dir).select(*Dash.KPI_COLUMNS), "fact_orders"), start, end)


def daily_sales(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return Dash.daily_sales(_sales_summary(spark, source_dir), start, end)


def best_selling_items(spark: SparkSession, source_dir: str, start=None, end=None, k: int = 10) -> DataFrame:
    return Dash.best_selling_items(_fact_items(spark, source_dir), k, start, end)


def orders_by_weekday(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return Dash.orders_by_weekday(_fact_orders(spark, source_dir), start, end)


def peak_hour_heatmap(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return Dash.peak_hour_heatmap(_fact_orders(spark, source_dir), start, end)


def revenue_by_order_type(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return Dash.revenue_by_order_type(_fact_orders(spark, source_dir), start, end)


def revenue_by_category(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return Dash.revenue_by_category(_fact_items(spark, source_dir), start, end)


def _scoped_reviews(spark: SparkSession, source_dir: str, restaurant_name: str | None, reviews=_fact_reviews) -> DataFrame:
    return Dash.restaurant_filter(reviews(spark, source_dir),
                                  _dim_restaurants(spark, source_dir), restaurant_name)


def review_volume(spark: SparkSession, source_dir: str, grain: str = "day",
                  restaurant_name: str | None = None) -> DataFrame:
    return Dash.review_volume(_scoped_reviews(spark, source_dir, restaurant_name, _rated_reviews), grain)


def restaurant_rating(spark: SparkSession, source_dir: str, restaurant_name: str | None = None) -> DataFrame:
    reviews = R.restaurant_reviews(_rated_reviews(spark, source_dir), _dim_restaurants(spark, source_dir))
    return Dash.restaurant_rating(reviews, restaurant_name)


def sentiment_counts(spark: SparkSession, source_dir: str, restaurant_name: str | None = None) -> DataFrame:
    return Dash.sentiment_counts(_scoped_reviews(spark, source_dir, restaurant_name))


def sentiment_trend(spark: SparkSession, source_dir: str, grain: str = "day",
                    restaurant_name: str | None = None) -> DataFrame:
    return Dash.sentiment_trend(_scoped_reviews(spark, source_dir, restaurant_name), grain)


def rating_distribution(spark: SparkSession, source_dir: str, restaurant_name: str | None = None) -> DataFrame:
    return Dash.rating_distribution(_scoped_reviews(spark, source_dir, restaurant_name, _rated_reviews))


def issue_categories(spark: SparkSession, source_dir: str, restaurant_name: str | None = None) -> DataFrame:
    return Dash.issue_categories(_scoped_reviews(spark, source_dir, restaurant_name))


def recent_review_feed(spark: SparkSession, source_dir: str, restaurant_name: str | None = None,
                       k: int = 10) -> DataFrame:
    return Dash.recent_review_feed(_scoped_reviews(spark, source_dir, restaurant_name), k)


# ---- run log --------------------------------------------------------------------

def run_log_planning(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return RunLog.run_log_planning(_src(spark, source_dir, "run_log"), k)


def flow_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return RunLog.flow_latest_status(_src(spark, source_dir, "run_log"))


# ---- quality and reconciliation ---------------------------------------------------

def order_quality_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Rep.order_quality_rule_counts(_bronze(spark, source_dir))


def rejected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze orders the silver rules drop, with their failed rules, stored as a quarantine table."""
    return publish(spark, Rep.rejected_orders(_bronze(spark, source_dir)), "rejected_orders")


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return Rep.order_total_reconciliation(_bronze(spark, source_dir))


def lines_of_rejected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return Rep.lines_of_rejected_orders(_fact_orders(spark, source_dir), _fact_items(spark, source_dir))


def orphan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return Rep.orphan_reviews(_src(spark, source_dir, "reviews"), _bronze(spark, source_dir))


def undecodable_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic messages that cannot be decoded, stored as a quarantine table."""
    return publish(spark, Rep.undecodable_order_events(_src(spark, source_dir, "order_events")),
                   "undecodable_order_events")


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return Rep.late_order_arrivals(_src(spark, source_dir, "order_events"))


# ---- analytics ----------------------------------------------------------------------

def rating_by_order_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.rating_by_order_type(_rated_reviews(spark, source_dir), _fact_orders(spark, source_dir))


def delivery_rating_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.delivery_rating_gap(_rated_reviews(spark, source_dir), _fact_orders(spark, source_dir))


def restaurant_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.restaurant_scorecard(_dim_restaurants(spark, source_dir), _fact_orders(spark, source_dir),
                                   _rated_reviews(spark, source_dir))


def city_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.city_monthly_sales(_fact_orders(spark, source_dir), _dim_restaurants(spark, source_dir))


def restaurant_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.restaurant_daily_sales(_fact_orders(spark, source_dir))


def item_sales_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.item_sales_by_restaurant(_fact_items(spark, source_dir))


def approx_unique_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.approx_unique_customers_daily(_fact_orders(spark, source_dir))


def approx_restaurant_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.approx_restaurant_reach(_fact_orders(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.customer_cohort_retention(_fact_orders(spark, source_dir))


def restaurant_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return An.restaurant_hourly_load(_fact_orders(spark, source_dir))


def review_issue_trend(spark: SparkSession, source_dir: str, restaurant_name: str | None = None) -> DataFrame:
    return An.review_issue_trend(_scoped_reviews(spark, source_dir, restaurant_name))


def dishes_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return Bask.dishes_bought_together(_fact_items(spark, source_dir))


def dish_review_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Bask.dish_review_mentions(_rated_reviews(spark, source_dir), _fact_items(spark, source_dir))


def active_customers_rolling(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Different customers in the day, week, month, quarter and year up to each date, from stored customer days.

    ``plans.customers.unique_customers`` answers for any range of dates from the same store.
    """
    path = f"{root or run_folder(spark, 'customer-days')}/customer_days"
    Cust.add_customer_days(_fact_orders(spark, source_dir), path)
    return Cust.active_customers_rolling(spark.read.parquet(path))


def customer_churn_scores(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """How likely each customer is to stay away for 90 days from ``cutoff``, and whether they did."""
    orders = _fact_orders(spark, source_dir).select("customer_id", "order_id", "order_date", "total_amount")
    return Cust.customer_churn_scores(stored(spark, orders, "fact_orders"), cutoff)


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind each customer account, by shared emails and phones."""
    return Ident.customer_identities(_dim_customers(spark, source_dir), lambda table, name: stored(spark, table, name))


def restaurant_demand_forecast(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2025, 9, 1)) -> DataFrame:
    """Expected orders per restaurant and day for the four weeks from ``cutoff``, beside what happened."""
    daily = stored(spark, Demand.daily_orders(_fact_orders(spark, source_dir)), "daily_orders")
    return Demand.restaurant_demand_forecast(daily, cutoff)


# ---- the menu over time ---------------------------------------------------------------

# End of the order data, up to which the effect of a price change can be seen.
ORDERS_UNTIL = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _menu_log(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return _src(spark, source_dir, "menu_items"), _src(spark, source_dir, "menu_changes")


def menu_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return Menu.menu_price_history(*_menu_log(spark, source_dir))


def menu_price_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    return Menu.menu_price_compliance(_fact_items(spark, source_dir), *_menu_log(spark, source_dir))


def ingredient_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return Menu.ingredient_demand(_fact_items(spark, source_dir), *_menu_log(spark, source_dir))


def price_change_effect(spark: SparkSession, source_dir: str, until: dt.datetime = ORDERS_UNTIL) -> DataFrame:
    return Menu.price_change_effect(_fact_items(spark, source_dir), *_menu_log(spark, source_dir), until)


# ---- preparation --------------------------------------------------------------------

def order_event_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """History orders encoded as topic messages and written to a folder for replay."""
    return publish(spark, P.order_event_encode(_src(spark, source_dir, "order_history")), "order_messages")


def nest_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.nest_order_lines(_fact_items(spark, source_dir))


def menu_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.menu_by_restaurant(_src(spark, source_dir, "menu_items"))


def load_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.load_profile(_bronze(spark, source_dir))


def order_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return P.order_sample(_fact_orders(spark, source_dir), fraction, seed)


def deduplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.deduplicate_orders(_src(spark, source_dir, "order_events"), _src(spark, source_dir, "order_history"))


def csv_export_roundtrip(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the history as headered CSV in time order and read it back."""
    path = out_dir or f"{run_folder(spark, 'csv-export')}/order_history"
    Csv.csv_export(_src(spark, source_dir, "order_history"), path, "timestamp", "order_id")
    return Csv.csv_scan(spark, path, ORDER_HISTORY)


def review_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review with the prompt a language model would get and the default classifier's answer."""
    reviews = _src(spark, source_dir, "reviews")
    return classify_reviews(reviews.select("review_id", "review_text")).select(
        "review_id", review_prompt("review_text").alias("prompt"), "analysis_json")


def source_snapshot_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy each source table as an initial snapshot and report rows per table.

    Against a live database use ``larder.sources.jdbc.jdbc_snapshot``; here
    the source folder stands in for the database, read as parallel splits.
    """
    root = out_dir or run_folder(spark, "snapshot")
    return snapshot_tables(spark, {name: _src(spark, source_dir, name) for name in SNAPSHOT_TABLES}, root)


# Commit time at which ``customer_state_as_of`` reconstructs the dimension by default.
CUSTOMER_STATE_AS_OF = dt.datetime(2025, 8, 15, tzinfo=dt.timezone.utc)


def customer_state_as_of(spark: SparkSession, source_dir: str, as_of=CUSTOMER_STATE_AS_OF) -> DataFrame:
    """The customer dimension as it stood at commit time ``as_of``."""
    return D.customers_as_of(_src(spark, source_dir, "customers"), _src(spark, source_dir, "customer_changes"),
                             as_of)


# ---- streams and incremental jobs -------------------------------------------------

# Files of a captured topic taken per micro-batch (the replay's counterpart of the offset cap).
TOPIC_FILES_PER_TRIGGER = 100


def _topic_stream(spark: SparkSession, source_dir: str, max_files: int | None = TOPIC_FILES_PER_TRIGGER) -> DataFrame:
    ensure_utc(spark)
    return Src.topic_file_stream(spark, Src.stream_glob(table_path(source_dir, "order_events")), max_files)


def _read_facts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def ingest_order_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the captured order topic into bronze orders; returns the stored bronze rows."""
    root = root or run_folder(spark, "ingest-order-events")
    run_until_idle(Live.ingest_order_events(_topic_stream(spark, source_dir), f"{root}/bronze",
                                            f"{root}/checkpoints/bronze"))
    return spark.read.schema(Live.BRONZE_SCHEMA).parquet(f"{root}/bronze")


def stream_orders_to_silver(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Topic to bronze to both silver facts, each a checkpointed stream; returns fact_orders."""
    root = root or run_folder(spark, "orders-to-silver")
    run_until_idle(Live.ingest_order_events(_topic_stream(spark, source_dir), f"{root}/bronze",
                                            f"{root}/checkpoints/bronze"))
    for q in Live.stream_bronze_to_silver(spark, f"{root}/bronze", f"{root}/fact_orders",
                                          f"{root}/fact_order_items", f"{root}/checkpoints"):
        run_until_idle(q)
    return _read_facts(spark, f"{root}/fact_orders", S.FACT_ORDER_COLUMNS)


def stream_rule_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Checked and failed rows per quality rule of the silver streams over the live topic and the reviews."""
    root = root or run_folder(spark, "rule-counts")
    stream_orders_to_silver(spark, source_dir, root)
    silver_fact_reviews(spark, source_dir, root)
    return Checked.stored_rule_counts(spark, {
        "fact_orders": (S.order_rules(), f"{root}/fact_orders"),
        "fact_order_items": (S.order_line_rules(), f"{root}/fact_order_items"),
        "fact_reviews": (R.review_rules(), f"{root}/fact_reviews"),
    })


def order_stream_dedup(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Live orders with redeliveries removed across micro-batches; one row per order id."""
    root = root or run_folder(spark, "order-stream-dedup")
    run_until_idle(Live.stream_deduplicate_orders(spark, _topic_stream(spark, source_dir), f"{root}/orders",
                                                  f"{root}/checkpoints/dedup"))
    return Live.deduplicated_orders(spark, f"{root}/orders").select(*B.BRONZE_ORDER_COLUMNS)


def customer_cdc_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the customer change feed as a stream onto the snapshot; returns the dimension."""
    root = root or run_folder(spark, "customer-cdc")
    state = f"{root}/state"
    Chg.initialize_state(spark, state, _src(spark, source_dir, "customers"), D.CUSTOMER_KEYS,
                         D.DIM_CUSTOMER_COLUMNS)
    changes = Src.file_stream(spark, Src.stream_glob(table_path(source_dir, "customer_changes")),
                              CUSTOMER_CHANGES, "parquet", max_files_per_trigger)
    run_until_idle(Chg.stream_changes(spark, changes, state, f"{root}/checkpoints/changes",
                                      D.CUSTOMER_KEYS, D.DIM_CUSTOMER_COLUMNS))
    return Chg.current_dimension(spark, state, D.CUSTOMER_KEYS, D.DIM_CUSTOMER_COLUMNS)


def _live_facts(spark: SparkSession, source_dir: str, root: str) -> None:
    run_until_idle(Live.ingest_order_events(_topic_stream(spark, source_dir), f"{root}/bronze",
                                            f"{root}/checkpoints/bronze"))
    for q in Live.stream_bronze_to_silver(spark, f"{root}/bronze", f"{root}/fact_orders",
                                          f"{root}/fact_order_items", f"{root}/checkpoints", facts=("orders",)):
        run_until_idle(q)


def live_hourly_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Orders and revenue per restaurant and hour of order time from the live topic, kept
    current per micro-batch; late orders update their old window."""
    root = root or run_folder(spark, "live-hourly-revenue")
    _live_facts(spark, source_dir, root)
    facts_path, out = f"{root}/fact_orders", f"{root}/hourly_revenue"
    run_until_idle(Ref.stream_refresh(
        spark, Live.fact_stream(spark, facts_path), lambda: spark.read.parquet(facts_path),
        Ref.hourly_revenue, out, "order_date", f"{root}/checkpoints/hourly_revenue", Live.FACT_PARTITION))
    return spark.read.parquet(out).select("restaurant_id", "window_start", "orders", "revenue")


def refresh_sales_summary_incremental(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the history once, then the live topic, refreshing only the summary dates each
    batch touches; returns the stored summary."""
    root = root or run_folder(spark, "sales-summary-refresh")
    facts_path, out = f"{root}/fact_orders", f"{root}/sales_summary"

    def refresh():
        bronze = [f"{root}/bronze/history", f"{root}/bronze/live"]
        for q in Live.stream_bronze_to_silver(spark, bronze, facts_path, f"{root}/fact_order_items",
                                              f"{root}/checkpoints", facts=("orders",)):
            run_until_idle(q)
        run_until_idle(Ref.stream_refresh(
            spark, Live.fact_stream(spark, facts_path), lambda: spark.read.parquet(facts_path),
            G.sales_summary, out, "order_date", f"{root}/checkpoints/sales_summary", Live.FACT_PARTITION))

    ensure_utc(spark)
    Live.prepare_bronze_folder(spark, f"{root}/bronze/live")
    run_until_idle(Live.ingest_history_files(spark, Src.stream_glob(table_path(source_dir, "order_history")),
                                             f"{root}/bronze/history", f"{root}/checkpoints/history"))
    refresh()
    run_until_idle(Live.ingest_order_events(_topic_stream(spark, source_dir), f"{root}/bronze/live",
                                            f"{root}/checkpoints/live"))
    refresh()
    return spark.read.parquet(out).select(*SALES_SUMMARY_COLUMNS)
