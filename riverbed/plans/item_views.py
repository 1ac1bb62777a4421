"""Daily item-view jobs over the item-views topic (``y/M/d H:m:s,item`` at UTC+8 wall time).

The streaming form of these jobs keys state by UTC+8 day and item, with a 15-second watermark;
a view arriving after its day has closed (watermark past next midnight at UTC+8) is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.event_time import ARRIVAL_ORDER, drop_late
from riverbed.operators.messages import ITEM_VIEW_UTC_OFFSET, decode_item_views, valid_item_views
from riverbed.operators.sequence import micros, running_aggregate, running_aggregates
from riverbed.operators.topn import group_top_n
from riverbed.plans import sql_fragments as q
from riverbed.sources.tables import read_table
from riverbed.sources.topics import distinct_messages

DAY_DELAY_SECONDS = 15
DAY_SECONDS = 24 * 3600

_VIEWS = f"(SELECT * FROM {q.item_views()} WHERE valid)"
_KEPT = f"""(SELECT * FROM (
  SELECT *, max(event_time) OVER (ORDER BY "timestamp", partition, "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 SECOND AS wm
  FROM {_VIEWS}) WHERE wm IS NULL OR (day + 1)::TIMESTAMP - INTERVAL 8 HOUR > wm)"""

# Views per UTC+8 day and item, every valid view counted.
DAILY_ITEM_TOTALS_SQL = f"SELECT day, item, count(*)::BIGINT AS views FROM {_VIEWS} GROUP BY ALL"

# Exact distinct items per UTC+8 day.
DAILY_UNIQUE_ITEMS_SQL = f"SELECT day, count(DISTINCT item)::BIGINT AS distinct_items FROM {_VIEWS} GROUP BY ALL"

# Day-item keys 'yyyy/MM/dd-item' of valid views.
ITEM_DAY_KEYS_SQL = f"""
SELECT partition, "offset", event_time, strftime(day, '%Y/%m/%d') || '-' || item AS day_key FROM {_VIEWS}
"""

# Running count per day and item in arrival order, late views dropped.
DAILY_ITEM_RUNNING_COUNT_SQL = f"""
SELECT partition, "offset", day, item,
       count(*) OVER (PARTITION BY day, item ORDER BY "timestamp", partition, "offset" ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM {_KEPT}
"""

# Kept views per day.
DAILY_TOTAL_VISITS_SQL = f"SELECT day, count(*)::BIGINT AS visits FROM {_KEPT} GROUP BY ALL"

# Top three items per day by kept views.
DAILY_TOP_ITEMS_SQL = f"""
SELECT day, rank, item, views FROM (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY views DESC, item)::INTEGER AS rank, item, views
  FROM (SELECT day, item, count(*)::BIGINT AS views FROM {_KEPT} GROUP BY ALL)
) WHERE rank <= 3
"""

# Running count per day and item that restarts after a 6 h gap between kept views.
ITEM_COUNT_TTL_SQL = f"""
WITH g AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY day, item ORDER BY "timestamp", partition, "offset") AS prev_ts
  FROM {_KEPT}
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NOT NULL AND "timestamp" - prev_ts >= INTERVAL 6 HOUR THEN 1 ELSE 0 END)
           OVER (PARTITION BY day, item ORDER BY "timestamp", partition, "offset" ROWS UNBOUNDED PRECEDING) AS seg
  FROM g
)
SELECT partition, "offset", day, item,
       count(*) OVER (PARTITION BY day, item, seg ORDER BY "timestamp", partition, "offset" ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM s
"""


def view_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_views")


def daily_item_totals(msgs: DataFrame) -> DataFrame:
    """Backfill: views per day and item, however late they arrived."""
    return valid_item_views(msgs).groupBy("day", "item").agg(F.count(F.lit(1)).alias("views"))


def daily_item_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_item_totals(view_messages(spark, tables_dir))


def daily_unique_items(msgs: DataFrame) -> DataFrame:
    """Exact distinct items per day (a leading space makes a different item)."""
    return valid_item_views(msgs).groupBy("day").agg(F.countDistinct("item").alias("distinct_items"))


def daily_unique_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_unique_items(view_messages(spark, tables_dir))


def daily_unique_items_approx(msgs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct items per day with a HyperLogLog++ sketch: state per day is a few KB no
    matter how many items there are, and sketches merge across tasks before the shuffle.

    The standard error is ``relative_error``; the default keeps estimates well inside 5%.
    """
    return valid_item_views(msgs).groupBy("day").agg(
        F.approx_count_distinct("item", rsd=relative_error).cast("double").alias("distinct_items"))


def daily_unique_items_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_unique_items_approx(view_messages(spark, tables_dir))


def item_day_keys(msgs: DataFrame) -> DataFrame:
    """The key 'yyyy/MM/dd-item' (UTC+8 date) for every valid view."""
    views = valid_item_views(msgs)
    return views.select("partition", "offset", "event_time",
                        F.concat(F.date_format("day", "yyyy/MM/dd"), F.lit("-"), F.col("item")).alias("day_key"))


def item_day_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_day_keys(view_messages(spark, tables_dir))


def kept_views(msgs: DataFrame, delay_seconds: int = DAY_DELAY_SECONDS) -> DataFrame:
    """Valid views that arrive before their UTC+8 day closes under the watermark."""
    views = decode_item_views(msgs).where("valid").drop("valid")
    return distinct_messages(drop_late(views, "event_time", DAY_SECONDS, delay_seconds, ITEM_VIEW_UTC_OFFSET * 3600))


def daily_item_running_count(msgs: DataFrame) -> DataFrame:
    """For every kept view, the view count of its day and item so far (one update per view).

    The per-(day, item) running count is a segmented scan over range partitions, so a hot item's
    views are spread over many tasks instead of one.
    """
    kept = kept_views(msgs)
    counted = running_aggregate(kept, ARRIVAL_ORDER, F.lit(1), "count", "count", keys=["day", "item"])
    return counted.select("partition", "offset", "day", "item", "count")


def daily_item_running_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_item_running_count(view_messages(spark, tables_dir))


def daily_total_visits(msgs: DataFrame) -> DataFrame:
    """Kept views per day (the final value of the unkeyed running daily total)."""
    return kept_views(msgs).groupBy("day").agg(F.count(F.lit(1)).alias("visits"))


def daily_total_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_total_visits(view_messages(spark, tables_dir))


def daily_top_items(msgs: DataFrame, n: int) -> DataFrame:
    """Top ``n`` items per day by kept views, ties by item."""
    counts = kept_views(msgs).groupBy("day", "item").agg(F.count(F.lit(1)).alias("views"))
    top = group_top_n(counts, ["day"], [F.col("views").desc(), F.col("item")], n)
    return top.select("day", F.col("rank").cast("int"), "item", "views")


def daily_top_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_top_items(view_messages(spark, tables_dir), 3)


def item_count_ttl(msgs: DataFrame, ttl_hours: int = 6) -> DataFrame:
    """Running count per day and item whose state expires after ``ttl_hours`` without a write;
    broker time stands in for processing time, so the next view after the gap starts again at 1.

    One ordered pass gives each view its position in its (day, item) and the previous view's broker
    time; a second gives the position of the latest restart; the count is the distance between.
    """
    kept = kept_views(msgs).withColumn("_ts_us", micros("timestamp"))
    keys = ["day", "item"]
    first = running_aggregates(kept, ARRIVAL_ORDER, [(F.lit(1), "count", "_pos", True),
                                                     ("_ts_us", "max", "_prev_us", False)], keys=keys)
    gap_us = int(ttl_hours) * 3600 * 1_000_000
    restart = F.col("_prev_us").isNull() | ((F.col("_ts_us") - F.col("_prev_us")) >= gap_us)
    marked = first.withColumn("_start", F.when(restart, F.col("_pos")).otherwise(F.lit(1)))
    second = running_aggregate(marked, ARRIVAL_ORDER, "_start", "max", "_last_start", keys=keys)
    count = F.col("_pos") - F.col("_last_start") + 1
    return second.select("partition", "offset", "day", "item", count.alias("count"))


def item_count_ttl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_count_ttl(view_messages(spark, tables_dir))



# Valid, kept and late views per day.
ITEM_VIEW_LATENESS_SQL = f"""
SELECT v.day, v.views, coalesce(k.kept, 0)::BIGINT AS kept, (v.views - coalesce(k.kept, 0))::BIGINT AS late,
       (v.views - coalesce(k.kept, 0)) / v.views AS late_share
FROM (SELECT day, count(*)::BIGINT AS views FROM {_VIEWS} GROUP BY day) v
LEFT JOIN (SELECT day, count(*)::BIGINT AS kept FROM {_KEPT} GROUP BY day) k USING (day)
"""


def item_view_lateness(msgs: DataFrame, delay_seconds: int = DAY_DELAY_SECONDS) -> DataFrame:
    """Per UTC+8 day: valid views, views a streaming job keeps, views it drops as late, and the
    late share - how much a daily report loses to the watermark."""
    kept = kept_views(msgs, delay_seconds)
    all_days = valid_item_views(msgs).groupBy("day").agg(F.count(F.lit(1)).alias("views"))
    kept_days = kept.groupBy("day").agg(F.count(F.lit(1)).alias("kept"))
    out = all_days.join(kept_days, "day", "left").fillna(0, ["kept"])
    return out.select("day", "views", "kept", (F.col("views") - F.col("kept")).alias("late"),
                      ((F.col("views") - F.col("kept")) / F.col("views")).alias("late_share"))


def item_view_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_view_lateness(view_messages(spark, tables_dir))
