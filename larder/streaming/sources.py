"""Stream sources: the order topic (Kafka protocol) and file-based streams.

Broker address, topic and credentials are read from Spark configuration
(``larder.orders.*``), never from code.  For replays and tests, a captured
topic stored as Parquet files with the same ``key``/``value``/offset columns
can be streamed instead; files are taken once each, in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import ORDER_TOPIC

CONF_PREFIX = "larder.orders."
# Consumer settings of the live order topic.
ORDER_TOPIC_DEFAULTS = {
    "kafka.sasl.mechanism": "PLAIN",
    "kafka.security.protocol": "SASL_SSL",
    "kafka.request.timeout.ms": "60000",
    "kafka.session.timeout.ms": "30000",
    "maxOffsetsPerTrigger": "50000",
    "failOnDataLoss": "true",
    "startingOffsets": "earliest",
}


def order_topic_options(spark: SparkSession) -> dict[str, str]:
    """Kafka source options: defaults above, plus bootstrap servers, topic and SASL login
    from ``larder.orders.bootstrapServers``, ``.topic``, ``.username`` and ``.password``."""
    conf = spark.conf
    user = conf.get(CONF_PREFIX + "username", None)
    password = conf.get(CONF_PREFIX + "password", None)
    options = dict(ORDER_TOPIC_DEFAULTS)
    options["kafka.bootstrap.servers"] = conf.get(CONF_PREFIX + "bootstrapServers")
    options["subscribe"] = conf.get(CONF_PREFIX + "topic")
    if user is not None and password is not None:
        options["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{user}" password="{password}";')
    max_offsets = conf.get(CONF_PREFIX + "maxOffsetsPerTrigger", None)
    if max_offsets:
        options["maxOffsetsPerTrigger"] = max_offsets
    return options


def order_topic_stream(spark: SparkSession, options: dict[str, str] | None = None) -> DataFrame:
    """The live order topic as a stream of (key, value, topic, partition, offset, timestamp, ...)."""
    return spark.readStream.format("kafka").options(**(options or order_topic_options(spark))).load()


# Files count as new whatever their date.  Spark's own default would skip a newly
# landed file that is dated a week before the newest one read.
KEEP_FILES = "36500d"


def stream_glob(path: str) -> str:
    """A glob matching ``path`` itself, so a single file can feed a file stream."""
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, max_file_age: str = KEEP_FILES, **options) -> DataFrame:
    """Files under ``path`` as a stream: each file is read once, oldest first.

    ``max_file_age`` lets the stream forget, and skip, files dated longer before
    the newest one; shorten it only where files land in the order of their dates.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(**options).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def topic_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured order topic stored as Parquet files, replayed as a stream."""
    return file_stream(spark, path, ORDER_TOPIC, "parquet", max_files_per_trigger)
