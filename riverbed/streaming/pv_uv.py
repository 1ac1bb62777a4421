"""Page views and distinct ages per name and event-time window, as a restartable stream.

A message that arrives after its window has closed is dropped, judged against everything that came
before it, message by message. Spark's own watermark moves only between micro-batches and would keep
more. So each micro-batch applies the rule itself and merges its counts into the windows still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.event_time import drop_late, window_end
from riverbed.operators.messages import decode_person_events
from riverbed.streaming.deliveries import first_deliveries
from riverbed.streaming.runner import run_available

#: Views of one age in a window that is still open after ``batch``. ``latest`` is the greatest event time so far.
OPEN_WINDOWS = "name string, end_us bigint, age string, views bigint, latest bigint, batch bigint"


def _slot(store: str, batch_id: int) -> str:
    """Where a batch leaves its open windows: two places take turns, so a replay still finds those before it."""
    return f"{store}/open/slot={batch_id % 2}"


def _per_window(ages: DataFrame, size_seconds: int) -> DataFrame:
    totals = ages.groupBy("name", "end_us").agg(F.sum("views").alias("pv"), F.count("age").alias("uv"))
    return totals.select("name", F.timestamp_micros(F.col("end_us") - size_seconds * 1_000_000).alias("window_start"),
                         F.timestamp_micros("end_us").alias("window_end"), "pv", "uv")


def person_event_stream(messages: DataFrame) -> DataFrame:
    """The topic as a typed stream of readable messages with a computed event time, each once."""
    return first_deliveries(decode_person_events(messages)).where("valid").drop("valid")


def window_counts(messages: DataFrame, store: str, checkpoint: str, size_seconds: int = 5, delay_seconds: int = 5) -> None:
    """Count all waiting messages of a stream and write each window to ``store`` once it has closed.

    Micro-batches must follow broker time, as those of a topic do. ``pv`` counts the non-null ages
    and ``uv`` the distinct ones. ``store`` and ``checkpoint`` belong together.
    """
    delay = delay_seconds * 1_000_000

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        before = spark.read.schema(OPEN_WINDOWS).parquet(_slot(store, batch_id - 1)) if batch_id else spark.createDataFrame([], OPEN_WINDOWS)
        known = before.agg(F.max("latest")).first()[0]
        latest = max((t for t in (known, batch.agg(F.max(F.unix_micros("event_time"))).first()[0]) if t is not None), default=None)
        end = window_end("event_time", size_seconds)
        in_time = batch if known is None else batch.where(end > known - delay)
        fresh = (drop_late(in_time, "event_time", size_seconds, delay_seconds)
                 .groupBy("name", end.alias("end_us"), "age").agg(F.count("age").alias("views")))
        ages = (before.where("end_us IS NOT NULL").select("name", "end_us", "age", "views").union(fresh)
                .groupBy("name", "end_us", "age").agg(F.sum("views").alias("views")))
        closed = F.col("end_us") <= F.lit(None if latest is None else latest - delay)
        _per_window(ages.where(closed), size_seconds).write.mode("overwrite").parquet(f"{store}/closed/batch_id={batch_id}")
        # one row without a window keeps the latest time, also when no window is open
        clock = spark.createDataFrame([(None, None, None, None, latest, batch_id)], OPEN_WINDOWS)
        (ages.where(~F.coalesce(closed, F.lit(False)))
         .select("*", F.lit(latest).cast("bigint").alias("latest"), F.lit(batch_id).cast("bigint").alias("batch")).union(clock)
         .write.mode("overwrite").parquet(_slot(store, batch_id)))
        batch.unpersist()

    run_available(person_event_stream(messages).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))


def closed_windows(spark: SparkSession, store: str) -> DataFrame:
    """All windows that have closed, each once."""
    return spark.read.parquet(f"{store}/closed").drop("batch_id")


def open_windows(spark: SparkSession, store: str, size_seconds: int = 5) -> DataFrame:
    """The windows that nothing has closed yet. After the end of a topic they are its last results."""
    slots = spark.read.schema(f"{OPEN_WINDOWS}, slot int").parquet(f"{store}/open")
    newest = slots.agg(F.max_by("slot", "batch")).first()[0]
    return _per_window(slots.where((F.col("slot") == newest) & F.col("end_us").isNotNull()), size_seconds)
