"""Heartbeat jobs over the heartbeats topic (JSON ``{"NAME", "HEARTBEAT"}``).

A message is valid when NAME is a non-null string and HEARTBEAT an integer (a JSON number or a
string holding one). Broker time is the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.event_time import silences, tick_totals
from riverbed.operators.messages import decode_heartbeats
from riverbed.plans import sql_fragments as q
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table, table_stream
from riverbed.sources.topics import ENVELOPE_SCHEMA, distinct_messages
from riverbed.streaming.heartbeats import relay_by_broker_time

IDLE_GAP_SECONDS = 60
TICK_FIRST_MS = 500
TICK_PERIOD_MS = 5000

_VALID = f"(SELECT * FROM {q.heartbeats()} WHERE valid)"

# Even beats above five, every row kept.
HEARTBEAT_VALUE_FILTER_SQL = f"""
SELECT partition, "offset", name, beat FROM {q.heartbeats(distinct=False)} WHERE beat > 5 AND beat % 2 = 0
"""

# Valid beats per name with first and last broker time.
HEARTBEAT_TOTALS_SQL = f"""
SELECT name, count(*)::BIGINT AS beats, min("timestamp") AT TIME ZONE 'UTC' AS first_seen,
       max("timestamp") AT TIME ZONE 'UTC' AS last_seen
FROM {_VALID} GROUP BY name
"""

# Silences of more than 60 s per name, with lifetime counts.
HEARTBEAT_IDLE_TIMEOUT_SQL = f"""
WITH t AS (SELECT name, "timestamp" AT TIME ZONE 'UTC' AS ts, count(*) AS n FROM {_VALID} GROUP BY ALL),
c AS (
  SELECT name, ts, sum(n) OVER (PARTITION BY name ORDER BY ts ROWS UNBOUNDED PRECEDING) AS cnt,
         lead(ts) OVER (PARTITION BY name ORDER BY ts) AS next_ts
  FROM t
)
SELECT name, ts AS last_seen, ts + INTERVAL 60 SECOND AS fires_at, cnt::BIGINT AS count
FROM c WHERE next_ts IS NULL OR next_ts - ts > INTERVAL 60 SECOND
"""

# Valid beats of each watched name.
WATCHED_TOTALS_SQL = f"""
SELECT name, count(*)::BIGINT AS count FROM {_VALID} WHERE name IN (SELECT name FROM heartbeat_watch) GROUP BY name
"""

# Running totals of the most active name on the 5 s tick grid.
HEARTBEAT_RELAY_SQL = f"""
WITH v AS (SELECT name, epoch_us("timestamp") AS us FROM {_VALID}),
b AS (SELECT min(us) AS s, max(us) AS e FROM v),
w AS (SELECT name FROM v GROUP BY name ORDER BY count(*) DESC, name LIMIT 1),
f AS (SELECT v.name, min(v.us) AS first_us FROM v JOIN w USING (name) GROUP BY v.name),
ticks AS (
  SELECT f.name, b.s + 500000 + k * 5000000 AS tick_us, f.first_us
  FROM f, b, range(0, (b.e - b.s - 500000) // 5000000 + 1) r(k)
  WHERE b.e - b.s >= 500000
)
SELECT ticks.name, make_timestamp(tick_us) AS tick,
       (SELECT count(*) FROM v WHERE v.name = ticks.name AND v.us <= tick_us)::BIGINT AS count
FROM ticks WHERE tick_us >= first_us
"""


def beat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "heartbeats")


def valid_beats(msgs: DataFrame) -> DataFrame:
    return distinct_messages(decode_heartbeats(msgs)).where("valid").drop("valid")


def heartbeat_value_filter(msgs: DataFrame) -> DataFrame:
    """Rows whose beat is even and above five (a row filter; batch or stream, copies kept)."""
    dec = decode_heartbeats(msgs, keep=("partition", "offset"))
    return dec.where((F.col("beat") > 5) & (F.col("beat") % 2 == 0)).select("partition", "offset", "name", "beat")


def heartbeat_value_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heartbeat_value_filter(beat_messages(spark, tables_dir))


def heartbeat_totals(msgs: DataFrame) -> DataFrame:
    """Valid beats per name with the first and last broker time."""
    return valid_beats(msgs).groupBy("name").agg(
        F.count(F.lit(1)).alias("beats"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def heartbeat_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heartbeat_totals(beat_messages(spark, tables_dir))


def heartbeat_idle_timeout(msgs: DataFrame, gap_seconds: int = IDLE_GAP_SECONDS) -> DataFrame:
    """A row whenever a name falls silent for more than ``gap_seconds``, with its lifetime count."""
    return silences(valid_beats(msgs), "name", "timestamp", gap_seconds)


def heartbeat_idle_timeout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heartbeat_idle_timeout(beat_messages(spark, tables_dir))


def most_active_names(beats: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` names with the most valid beats (ties by name): a default watch list."""
    counts = beats.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("name")).limit(n).select("name")


def heartbeat_relay(msgs: DataFrame, watch: DataFrame | None = None) -> DataFrame:
    """Watched names' running totals at 0.5 s after the first message and every 5 s after that.

    Without a watch list, the most active name is watched.
    """
    beats = valid_beats(msgs)
    watch_list = watch if watch is not None else most_active_names(beats)
    return tick_totals(beats, "name", "timestamp", watch_list, TICK_FIRST_MS, TICK_PERIOD_MS)


def heartbeat_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of the most active name, with the topic read as a stream to its end and each report published.

    The files of the table don't follow broker time, so they make one micro-batch.
    """
    store = scratch_path(spark, "heartbeat-relay")
    watch = most_active_names(valid_beats(beat_messages(spark, tables_dir))).checkpoint()
    topic = table_stream(spark, tables_dir, "heartbeats", ENVELOPE_SCHEMA, max_files_per_trigger=2**31 - 1)
    return relay_by_broker_time(topic, watch, f"{store}/reports", f"{store}/totals", f"{store}/checkpoint", TICK_FIRST_MS, TICK_PERIOD_MS)
