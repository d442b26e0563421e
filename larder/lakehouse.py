"""All layers of stored tables below one root.

Bronze takes in the source feeds, silver refines stored bronze, and gold
summarises stored silver.  Every feed and fact is a checkpointed stream, so each
layer goes on where it stopped and a run costs what has arrived since the last.
Dimensions and gold tables are small next to the facts and are stored anew, as
versions that appear when complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.plans import dimensions as D, gold as G, reviews as R, silver as S
from larder.schemas import REVIEWS
from larder.session import ensure_utc
from larder.sources.tables import read_source, table_path
from larder.streaming import live as Live
from larder.streaming.reviews import stream_reviews_to_silver
from larder.streaming.sinks import append_stream, read_version, run_until_idle, table_exists, write_version
from larder.streaming.sources import file_stream, stream_glob, topic_file_stream

LAYERS = {
    "bronze": ["orders", "reviews"],
    "silver": ["fact_orders", "fact_order_items", "fact_reviews", "dim_customers", "dim_restaurants", "dim_menu_items"],
    "gold": ["sales_summary", "customer_360", "restaurant_reviews"],
}
# Columns of the stored facts; they also carry batch id, order month and ingestion time.
FACT_COLUMNS = {"fact_orders": S.FACT_ORDER_COLUMNS, "fact_order_items": S.FACT_ORDER_ITEM_COLUMNS,
                "fact_reviews": R.FACT_REVIEW_COLUMNS}
# Source tables that are read file by file, each file once.
FEEDS = ["order_history", "order_events", "reviews"]
# Reference date of the customer profile's at-risk flag.
PROFILE_AS_OF = dt.date(2025, 10, 1)
FILES_PER_TRIGGER = 1000


class Lakehouse:
    """The tables below ``root``: ``build`` brings them up to date, ``read`` returns one.

    New rows arrive as new files of the source tables.  If a file that was already
    taken in has changed, or the sources lie in another folder than last time, all
    layers are built again beside the old ones, which stay readable until then.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def build(self, source_dir: str) -> None:
        """Take in what is new in the source tables and carry it through all layers."""
        ensure_utc(self.spark)
        number = self._open(source_dir)
        home = self._home(number)
        self._load_bronze(home, source_dir)
        self._refine(home, source_dir)
        self._summarise(home)
        if number != self._latest("finished"):
            self._note(self.spark.range(1).select(F.lit(number).alias("build")), "finished")

    def refresh_gold(self) -> None:
        """Store the gold tables anew from the stored silver tables alone."""
        ensure_utc(self.spark)
        self._summarise(self._home(self._latest("finished")))

    def read(self, layer: str, table: str) -> DataFrame:
        """The rows of a stored table, with the columns that define it."""
        if table not in LAYERS[layer]:
            raise ValueError(f"no table {table} in layer {layer}")
        return self._read(self._finished_home(), layer, table)

    def inventory(self) -> DataFrame:
        """(layer, table_name, rows) of every stored table."""
        home = self._finished_home()
        counts = [self._read(home, layer, table).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "rows")
                  for layer, tables in LAYERS.items() for table in tables]
        result = counts[0]
        for more in counts[1:]:
            result = result.unionByName(more)
        return result

    # ---- layers ---------------------------------------------------------------

    def _load_bronze(self, home: str, source_dir: str) -> None:
        spark, orders = self.spark, f"{home}/bronze/orders"
        source = lambda name: stream_glob(table_path(source_dir, name))
        queries = [
            Live.ingest_history_files(spark, source("order_history"), f"{orders}/feed=history", f"{home}/progress/history",
                                      max_files_per_trigger=FILES_PER_TRIGGER),
            Live.ingest_order_events(topic_file_stream(spark, source("order_events"), FILES_PER_TRIGGER),
                                     f"{orders}/feed=live", f"{home}/progress/live"),
            append_stream(file_stream(spark, source("reviews"), REVIEWS, "parquet", FILES_PER_TRIGGER),
                          f"{home}/bronze/reviews", f"{home}/progress/reviews"),
        ]
        for query in queries:
            run_until_idle(query)

    def _refine(self, home: str, source_dir: str) -> None:
        spark, silver = self.spark, f"{home}/silver"
        feeds = [f"{home}/bronze/orders/feed={feed}" for feed in ("history", "live")]
        queries = [
            *Live.stream_bronze_to_silver(spark, feeds, f"{silver}/fact_orders", f"{silver}/fact_order_items",
                                          f"{home}/progress", max_files_per_trigger=FILES_PER_TRIGGER),
            stream_reviews_to_silver(file_stream(spark, f"{home}/bronze/reviews", REVIEWS, "parquet", FILES_PER_TRIGGER),
                                     f"{silver}/fact_reviews", f"{home}/progress/fact_reviews"),
        ]
        source = lambda name: read_source(spark, source_dir, name)
        write_version(D.dim_customers(source("customers"), source("customer_changes")), f"{silver}/dim_customers")
        write_version(D.dim_restaurants(source("restaurants")), f"{silver}/dim_restaurants")
        write_version(D.dim_menu_items(source("menu_items"), source("menu_changes")), f"{silver}/dim_menu_items")
        for query in queries:
            run_until_idle(query)

    def _summarise(self, home: str) -> None:
        silver = {table: self._read(home, "silver", table) for table in LAYERS["silver"]}
        tables = {
            "sales_summary": G.sales_summary(silver["fact_orders"]),
            "customer_360": G.customer_360(silver["dim_customers"], silver["dim_restaurants"], silver["fact_orders"],
                                           silver["fact_order_items"], silver["fact_reviews"], PROFILE_AS_OF),
            "restaurant_reviews": R.restaurant_reviews(silver["fact_reviews"], silver["dim_restaurants"]),
        }
        for name, table in tables.items():
            write_version(table, f"{home}/gold/{name}")

    def _read(self, home: str, layer: str, table: str) -> DataFrame:
        path = f"{home}/{layer}/{table}"
        if (layer, table) == ("bronze", "orders"):
            feeds = [self.spark.read.schema(Live.BRONZE_SCHEMA).parquet(f"{path}/feed={feed}").withColumn("feed", F.lit(feed))
                     for feed in ("live", "history")]
            return feeds[0].unionByName(feeds[1])
        if layer == "bronze":
            return self.spark.read.schema(REVIEWS).parquet(path)
        if table in FACT_COLUMNS:
            return self.spark.read.parquet(path).select(*FACT_COLUMNS[table])
        rows = read_version(self.spark, path)
        return rows.drop("version")

    # ---- builds ---------------------------------------------------------------

    def _home(self, number: int) -> str:
        return f"{self.root}/build={number:04d}"

    def _finished_home(self) -> str:
        """The folder of the newest complete build; finding it takes jobs of its own."""
        number = self._latest("finished")
        if not number:
            raise ValueError(f"no finished build below {self.root}")
        return self._home(number)

    def _note(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{name}")

    def _latest(self, name: str) -> int:
        path = f"{self.root}/{name}"
        return self.spark.read.parquet(path).agg(F.max("build")).first()[0] if table_exists(self.spark, path) else 0

    def _open(self, source_dir: str) -> int:
        """The build to go on with: the latest one, or a new one if its sources are no longer what it has read."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load([table_path(source_dir, name) for name in FEEDS])
                 .select("path", "length", "modificationTime", F.lit(source_dir.rstrip("/")).alias("source")))
        number = self._latest("sources")
        if number:
            known = self.spark.read.parquet(f"{self.root}/sources").filter(F.col("build") == number)
            other = known.select("path", *[F.col(c).alias(f"_{c}") for c in ("length", "modificationTime")])
            differs = (F.col("length") != F.col("_length")) | (F.col("modificationTime") != F.col("_modificationTime"))
            moved = known.filter(F.col("source") != source_dir.rstrip("/")).limit(1).count()
            if moved or files.join(other, "path").filter(differs).limit(1).count():
                number += 1
            else:
                files = files.join(known.select("path"), "path", "left_anti")
        self._note(files.withColumn("build", F.lit(max(number, 1))), "sources")
        return max(number, 1)
