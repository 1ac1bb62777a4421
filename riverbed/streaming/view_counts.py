"""Running view counts per day and item, one update per view, as a restartable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.event_time import ARRIVAL_ORDER
from riverbed.operators.messages import ITEM_VIEW_UTC_OFFSET
from riverbed.operators.sequence import running_aggregate
from riverbed.plans.item_views import DAY_DELAY_SECONDS, DAY_SECONDS, kept_views
from riverbed.streaming.archive import not_stored
from riverbed.streaming.runner import run_available

UPDATE_SCHEMA = "partition int, offset bigint, day date, item string, count bigint, event_time timestamp, batch_id bigint"
TOTAL_SCHEMA = "day date, item string, views bigint, seen timestamp, batch_id bigint"


def running_view_counts(messages: DataFrame, updates_dir: str, totals_dir: str, checkpoint: str,
                        delay_seconds: int = DAY_DELAY_SECONDS) -> DataFrame:
    """Write ``partition, offset, day, item, count`` for each view of the stream, and return all updates so far.

    Each message counts once. A view is dropped once its UTC+8 day has closed, ``delay_seconds`` after
    the greatest event time before it. Messages should come in order of broker time, as from a
    topic; then the updates do not depend on how they are cut into batches. A batch adds to the totals
    that earlier batches stored, and one that runs again after a stop replaces its own files.
    """
    spark = messages.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = kept_views(not_stored(batch, batch_id, updates_dir, ["partition", "offset"]), delay_seconds)
        before = None
        if batch_id:
            totals = spark.read.schema(TOTAL_SCHEMA).parquet(totals_dir).where(F.col("batch_id") < batch_id)
            seen = totals.agg(F.unix_seconds(F.max("seen"))).first()[0]
            if seen is not None:
                # the last closed day ends at or before the greatest event time less the delay
                closed = (seen - delay_seconds + ITEM_VIEW_UTC_OFFSET * 3600) // DAY_SECONDS - 1
                still_open = F.col("day") > F.date_from_unix_date(F.lit(closed))
                kept = kept.where(still_open)
                before = totals.where(still_open).groupBy("day", "item").agg(F.sum("views").alias("before"))
        counted = running_aggregate(kept, ARRIVAL_ORDER, F.lit(1), "count", "count", keys=["day", "item"])
        if before is not None:
            counted = (counted.join(before, ["day", "item"], "left")
                       .withColumn("count", F.col("count") + F.coalesce("before", F.lit(0))))
        path = f"{updates_dir}/batch_id={batch_id}"
        counted.select("partition", "offset", "day", "item", "count", "event_time").write.mode("overwrite").parquet(path)
        (spark.read.parquet(path).groupBy("day", "item").agg(F.count("*").alias("views"), F.max("event_time").alias("seen"))
         .write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}"))

    run_available(messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return spark.read.schema(UPDATE_SCHEMA).parquet(updates_dir).select("partition", "offset", "day", "item", "count")
