"""Message topics: the broker envelope, Kafka stream options and topic dumps.

Every topic row carries the Kafka envelope ``key, value, topic, partition, offset, timestamp``.
A message is identified by ``(topic, partition, offset)``; a consumer that restarts can deliver the
same offsets twice, and those rows are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(df: DataFrame) -> DataFrame:
    """Keep each (topic, partition, offset) once.

    Call it after projecting to the columns a job needs, so the shuffle carries only those. The key
    is near-unique, so this shuffle is never skewed, whatever the hot account or name.
    """
    return df.dropDuplicates(MESSAGE_ID)


def kafka_options(bootstrap_servers: str, topics: str | None = None, pattern: str | None = None,
                  starting: str = "earliest", starting_timestamp_ms: int | None = None,
                  extra: dict | None = None) -> dict:
    """Options for Spark's Kafka source: a topic list or a name pattern, and where to start.

    ``starting`` is ``earliest`` or ``latest``; a start time (epoch milliseconds) starts each
    partition at its first offset at or after that time. Consumer-group offsets are replaced by
    the streaming checkpoint.
    """
    if (topics is None) == (pattern is None):
        raise ValueError("give exactly one of topics or pattern")
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topics is not None:
        opts["subscribe"] = topics
    else:
        opts["subscribePattern"] = pattern
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp_ms))
    else:
        opts["startingOffsets"] = starting
    opts.update(extra or {})
    return opts


def read_kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    """Streaming envelope rows from Kafka (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def read_kafka_batch(spark: SparkSession, options: dict) -> DataFrame:
    """Bounded envelope rows from Kafka, e.g. to backfill from a start time."""
    opts = dict(options)
    if "startingTimestamp" in opts:
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    return spark.read.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)


def read_envelope_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope rows dumped as Parquet files, read as a stream (a replayable stand-in for a topic)."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", file_glob) \
        .option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def replay_from_time(messages: DataFrame, pattern: str, start) -> DataFrame:
    """Messages of topics whose whole name matches ``pattern``, at or after broker time ``start``,
    with key and value decoded as UTF-8 text; each message once.

    On a live broker the same selection is ``kafka_options(pattern=..., starting_timestamp_ms=...)``.
    """
    anchored = f"^(?:{pattern})$"
    start_col = F.lit(start).cast("timestamp") if not hasattr(start, "_jc") else start
    picked = (messages
              .where(F.col("topic").rlike(anchored) & (F.col("timestamp") >= start_col))
              .select("topic", "partition", "offset", "timestamp",
                      F.col("key").cast("string").alias("key_text"),
                      F.col("value").cast("string").alias("value_text")))
    return distinct_messages(picked)


def json_stream(messages: DataFrame, schema, computed: dict | None = None, watermark: tuple[str, str] | None = None,
                view: str | None = None) -> DataFrame:
    """Declare a typed table over JSON message values: decode with ``schema`` (fields read as
    strings are safest), add ``computed`` columns (name -> Column), and optionally set a watermark
    ``(column, delay)`` and register the result as a temporary view for SQL. Batch or stream."""
    decoded = messages.select(F.from_json(F.col("value").cast("string"), schema).alias("_j"), "timestamp") \
        .select("_j.*", F.col("timestamp").alias("broker_time"))
    for name, expr in (computed or {}).items():
        decoded = decoded.withColumn(name, expr)
    if watermark:
        decoded = decoded.withWatermark(*watermark)
    if view:
        decoded.createOrReplaceTempView(view)
    return decoded


def stream_sql(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register a (streaming) DataFrame under ``view`` and return the result of a SQL query over it,
    itself a stream when the input is one."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
