"""Page views (PV) and unique visitors (UV) from the person-events topic.

PV counts non-null ages and UV counts distinct non-null ages, per person name and event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.event_time import drop_late
from riverbed.operators.messages import decode_person_events
from riverbed.plans import sql_fragments as q
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table, table_stream
from riverbed.sources.topics import ENVELOPE_SCHEMA, distinct_messages
from riverbed.streaming.pv_uv import closed_windows, open_windows, window_counts

# PV/UV per name and UTC hour, every decoded message counted.
PV_UV_HOURLY_SQL = f"""
SELECT name, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(age)::BIGINT AS pv, count(DISTINCT age)::BIGINT AS uv
FROM {q.person_events()} WHERE valid GROUP BY ALL
"""

# PV/UV per name and 5 s window, dropping messages whose window closed before they arrived.
PV_UV_TUMBLING_SQL = f"""
WITH e AS (
  SELECT *, to_timestamp(floor(epoch(event_time) / 5) * 5) AT TIME ZONE 'UTC' AS window_start
  FROM {q.person_events()} WHERE valid
), w AS (
  SELECT *, max(event_time) OVER (ORDER BY "timestamp", partition, "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS wm
  FROM e
)
SELECT name, window_start, window_start + INTERVAL 5 SECOND AS window_end,
       count(age)::BIGINT AS pv, count(DISTINCT age)::BIGINT AS uv
FROM w WHERE wm IS NULL OR window_start + INTERVAL 5 SECOND > wm
GROUP BY ALL
"""

# The same windows as a changelog of additions.
PV_UV_CHANGELOG_SQL = f"SELECT true AS is_add, * FROM ({PV_UV_TUMBLING_SQL})"


def person_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_events")


def decoded_events(msgs: DataFrame) -> DataFrame:
    return distinct_messages(decode_person_events(msgs)).where("valid").drop("valid")


def pv_uv(events: DataFrame, size: str) -> DataFrame:
    """PV and UV per name and tumbling event-time window (a NULL name is its own group)."""
    agg = events.groupBy("name", F.window("event_time", size).alias("w")).agg(
        F.count("age").alias("pv"), F.countDistinct("age").alias("uv"))
    return agg.select("name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pv", "uv")


def pv_uv_hourly(msgs: DataFrame) -> DataFrame:
    """Backfill: every decoded message counts, however late."""
    return pv_uv(decoded_events(msgs), "1 hour")


def pv_uv_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv_uv_hourly(person_messages(spark, tables_dir))


def pv_uv_tumbling(msgs: DataFrame, size_seconds: int = 5, delay_seconds: int = 5) -> DataFrame:
    """What the stream emits, from a whole topic at once: windows of ``size_seconds`` with a ``delay_seconds`` watermark,
    where a message arriving after its window closed is dropped."""
    events = decode_person_events(msgs).where("valid").drop("valid")
    kept = distinct_messages(drop_late(events, "event_time", size_seconds, delay_seconds))
    return pv_uv(kept, f"{int(size_seconds)} seconds")


def pv_uv_tumbling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream to its end. Its files don't follow broker time, so they make one micro-batch."""
    store = scratch_path(spark, "person-windows")
    topic = table_stream(spark, tables_dir, "person_events", ENVELOPE_SCHEMA, max_files_per_trigger=2**31 - 1)
    window_counts(topic, f"{store}/windows", f"{store}/checkpoint")
    return closed_windows(spark, f"{store}/windows").union(open_windows(spark, f"{store}/windows"))


def as_changelog(result: DataFrame) -> DataFrame:
    """Append-only results as ``(is_add, row)`` pairs: closed windows only ever add."""
    return result.select(F.lit(True).alias("is_add"), *result.columns)


def pv_uv_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_changelog(pv_uv_tumbling(person_messages(spark, tables_dir)))
