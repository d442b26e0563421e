"""The live order path: topic to bronze, bronze to the silver facts, history files
to bronze, and redelivery removal.

Each hop is its own checkpointed query appending to a Parquet table, so a
restart resumes exactly where the last committed micro-batch ended, and the
hops can run, stop and restart independently.  Late orders are appended like
any other; nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.plans.bronze import bronze_from_history, bronze_from_topic
from larder.plans.silver import order_fact_columns, order_line_columns, order_line_rules, order_rules
from larder.schemas import ORDER_HISTORY
from larder.streaming.checked import append_checked
from larder.streaming.keyed import pick_per_key
from larder.streaming.sinks import append_stream, foreach_batch, table_exists, write_batch_partition
from larder.streaming.sources import file_stream

BRONZE_SCHEMA = "order_id string, order_timestamp string, restaurant_id string, customer_id string, " \
                "order_type string, items string, total_amount double, payment_method string, order_status string"


def ingest_order_events(topic_stream: DataFrame, bronze_path: str, checkpoint: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append every topic message, decoded into the nine bronze fields, to bronze orders."""
    return append_stream(bronze_from_topic(topic_stream), bronze_path, checkpoint,
                         processing_time=processing_time)


def ingest_history_files(spark: SparkSession, landing_path: str, bronze_path: str, checkpoint: str,
                         fmt: str = "parquet", max_files_per_trigger: int | None = None,
                         **read_options) -> StreamingQuery:
    """Append the rows of each newly landed history file to bronze orders, once per file."""
    files = file_stream(spark, landing_path, ORDER_HISTORY, fmt, max_files_per_trigger, **read_options)
    return append_stream(bronze_from_history(files), bronze_path, checkpoint)


def prepare_bronze_folder(spark: SparkSession, path: str) -> None:
    """Create an empty bronze feed folder so readers can subscribe before its writer first runs.

    The placeholder holds no rows; once the feed's stream sink commits, readers
    follow the sink's commit log, which never lists the placeholder.
    """
    if not table_exists(spark, path):
        spark.createDataFrame([], BRONZE_SCHEMA).write.mode("append").parquet(path)


def bronze_stream(spark: SparkSession, bronze_paths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to bronze orders since the reader's last committed batch.

    Bronze keeps one folder per feed (each stream sink owns its folder and
    commit log); the reader takes the bag union of the feeds it is given.
    """
    paths = [bronze_paths] if isinstance(bronze_paths, str) else list(bronze_paths)
    streams = [file_stream(spark, p, BRONZE_SCHEMA, "parquet", max_files_per_trigger) for p in paths]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


FACT_PARTITION = "order_month"


def with_order_month(df: DataFrame) -> DataFrame:
    """Add the storage partition column of the facts: the first day of the order's month."""
    return df.withColumn(FACT_PARTITION, F.trunc("order_date", "month"))


def stream_bronze_to_silver(spark: SparkSession, bronze_path, fact_orders_path: str,
                            fact_items_path: str, checkpoint_root: str,
                            processing_time: str | None = None,
                            facts: tuple[str, ...] = ("orders", "items"),
                            max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, ...]:
    """Two independent readers of bronze: the order fact and the order line fact.

    Both facts are partitioned by order month, so date-scoped refreshes and
    dashboard filters read only the months they need.  Each micro-batch stores how
    many rows it checked and how many failed each rule along with its facts.
    """
    chosen = {
        "orders": ("fact_orders", fact_orders_path, order_fact_columns, order_rules),
        "items": ("fact_order_items", fact_items_path, order_line_columns, order_line_rules),
    }
    queries = []
    for name, path, columns, rules in (chosen[fact] for fact in chosen if fact in facts):
        rows = with_order_month(columns(bronze_stream(spark, bronze_path, max_files_per_trigger)))
        queries.append(append_checked(rows, rules(), path, f"{checkpoint_root}/{name}", [FACT_PARTITION], processing_time))
    return tuple(queries)


def fact_stream(spark: SparkSession, fact_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a stored order fact (partitioned by order_date) since the last batch."""
    schema = spark.read.parquet(fact_path).schema
    return file_stream(spark, fact_path, schema, "parquet", max_files_per_trigger or 1000)


DEDUP_ORDER = ["_broker_ts", "_partition", "_offset"]


def stream_deduplicate_orders(spark: SparkSession, topic_stream: DataFrame, table_path: str, checkpoint: str,
                              processing_time: str | None = None) -> StreamingQuery:
    """Keep, per decoded order id, the message first by (broker time, partition, offset).

    The best delivery per id lives in the stream's state store (keyed lookups,
    so work per micro-batch follows the batch, not the history), with no
    lateness bound: a redelivery any time later is still removed.  Each batch
    appends only the ids whose best delivery changed, as its own partition of
    the table, so a retried batch replaces just its own rows.
    """
    decoded = bronze_from_topic(topic_stream, keep=["timestamp", "partition", "offset"]).filter(
        F.col("order_id").isNotNull())
    fields = [c for c in decoded.columns if c not in ("order_id", "timestamp", "partition", "offset")]
    best = decoded.groupBy("order_id").agg(F.min(F.struct(
        F.col("timestamp").alias("_broker_ts"), F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"), *fields)).alias("_best"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.select("order_id", "_best.*"), table_path, batch_id)

    return foreach_batch(best, handle, checkpoint, processing_time, output_mode="update")


def deduplicated_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The deduplicated live orders (bronze columns): the best delivery logged per order id."""
    log = spark.read.parquet(table_path).drop("_batch")
    return pick_per_key(log, ["order_id"], DEDUP_ORDER, "min").drop(*DEDUP_ORDER)
