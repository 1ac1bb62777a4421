"""Daily item-view counts as a native streaming aggregation.

Views are deduplicated and grouped by UTC+8 calendar day (a one-day window shifted by -8 hours)
and item, with a watermark on event time; update output emits the new count of every (day, item) that changed in a
micro-batch, and state for a day is dropped once the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.messages import ITEM_VIEW_UTC_OFFSET, decode_item_views


def unique_views(messages: DataFrame, delay: str) -> DataFrame:
    """Valid views with their day window ``w``, each (topic, partition, offset) once. Copies share
    their day, so a view counts as long as its day is open, and Spark drops a day's keys when it ends."""
    views = decode_item_views(messages).where("valid").withWatermark("event_time", delay)
    return (views.withColumn("w", F.window("event_time", "1 day", "1 day", f"-{ITEM_VIEW_UTC_OFFSET} hours"))
            .dropDuplicates(["topic", "partition", "offset", "w"]))


def _day(window_start):
    return F.to_date(window_start + F.expr(f"INTERVAL {ITEM_VIEW_UTC_OFFSET} HOURS"))


def daily_item_counts_stream(messages: DataFrame, delay: str = "15 seconds") -> DataFrame:
    counts = unique_views(messages, delay).groupBy("w", "item") \
        .agg(F.count(F.lit(1)).alias("count"))
    return counts.select(_day(F.col("w.start")).alias("day"), "item", "count")


def daily_totals_stream(messages: DataFrame, delay: str = "15 seconds") -> DataFrame:
    """Unkeyed views per UTC+8 day so far (update output, one row per changed day)."""
    totals = unique_views(messages, delay).groupBy("w").agg(F.count(F.lit(1)).alias("visits"))
    return totals.select(_day(F.col("w.start")).alias("day"), "visits")


def top_items_stream(messages: DataFrame, n: int, store_dir: str, checkpoint: str, delay: str = "15 seconds",
                     timeout_seconds: float | None = None):
    """Keep the daily top-``n`` items of a stream of views.

    Each micro-batch carries the new totals of the (day, item) keys it changed. They are merged into
    the stored totals of the previous batch (``store_dir/totals/v=<batch>``), and the top ``n`` per
    day is ranked from the merged totals (``store_dir/rankings/v=<batch>``). A replayed batch reads
    the same previous version and rewrites its own, so replays do not double-count.
    """
    from riverbed.operators.topn import group_top_n
    from riverbed.streaming.runner import run_available

    counts = daily_item_counts_stream(messages, delay)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select("day", "item", F.col("count").alias("views"))
        merged = changed
        if batch_id > 0:
            previous = spark.read.parquet(f"{store_dir}/totals/v={batch_id - 1}")
            merged = previous.join(changed, ["day", "item"], "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{store_dir}/totals/v={batch_id}")
        totals = spark.read.parquet(f"{store_dir}/totals/v={batch_id}")
        top = group_top_n(totals, ["day"], [F.col("views").desc(), F.col("item")], n)
        top.select("day", F.col("rank").cast("int"), "item", "views") \
            .write.mode("overwrite").parquet(f"{store_dir}/rankings/v={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    return run_available(writer, timeout_seconds)


def latest_ranking(spark, store_dir: str) -> DataFrame:
    """The ranking written by the most recent micro-batch."""
    versions = spark.read.parquet(f"{store_dir}/rankings")
    last = versions.agg(F.max("v")).scalar()
    return versions.where(F.col("v") == last).drop("v")
