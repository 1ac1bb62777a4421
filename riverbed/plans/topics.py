"""Jobs over all four topics at once: merging envelopes and replaying from a broker time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.json import one_object, variant_kind
from riverbed.plans import sql_fragments as q
from riverbed.sources.tables import read_table
from riverbed.sources.topics import ENVELOPE_COLUMNS, distinct_messages, replay_from_time

TOPIC_TABLES = ["txn_messages", "person_events", "item_views", "heartbeats"]

# Every envelope row of the four topics.
TOPIC_UNION_SQL = " UNION ALL ".join(
    f'SELECT key, value, topic, partition, "offset", "timestamp" AT TIME ZONE \'UTC\' AS "timestamp" FROM {t}'
    for t in TOPIC_TABLES)

# Messages of topics matching 'person_events|heartbeats' from 2026-03-02 00:00 UTC, as text.
TOPIC_REPLAY_FROM_TIME_SQL = f"""
SELECT DISTINCT topic, partition, "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM ({TOPIC_UNION_SQL})
WHERE regexp_full_match(topic, 'person_events|heartbeats') AND "timestamp" >= TIMESTAMP '2026-03-02 00:00:00'
"""


def union_topics(frames: list[DataFrame]) -> DataFrame:
    """Merge topics of one envelope type, keeping every row (batch or stream)."""
    return reduce(lambda a, b: a.unionByName(b), [f.select(*ENVELOPE_COLUMNS) for f in frames])


def topic_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_topics([read_table(spark, tables_dir, t) for t in TOPIC_TABLES])


def topic_replay_from_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_from_time(topic_union_job(spark, tables_dir), "person_events|heartbeats", "2026-03-02 00:00:00")


# Copies per topic partition.
TOPIC_REDELIVERY_REPORT_SQL = f"""
SELECT topic, partition, count(*)::BIGINT AS rows, count(DISTINCT "offset")::BIGINT AS messages,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS redelivered,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM ({TOPIC_UNION_SQL}) GROUP BY topic, partition
"""


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct messages and the copies a consumer restart added.

    Counting per (topic, partition, offset) first is a partial aggregate, so the shuffle carries one
    row per message, never the payload.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("messages"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def topic_redelivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery_report(topic_union_job(spark, tables_dir))


JSON_TOPIC_TABLES = ["txn_messages", "person_events", "heartbeats"]


def _profile_sql(table: str) -> str:
    return f"""
SELECT topic, field, type, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT topic, "timestamp", field, CASE WHEN field IS NULL THEN 'unreadable' ELSE
        CASE json_type(s, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END END AS type
      FROM (SELECT *, unnest(CASE WHEN obj THEN list_distinct(json_keys(s)) ELSE [NULL] END) AS field
            FROM {q.json_object_source(table)}))
GROUP BY topic, field, type"""


# Fields of the JSON topics with their types.
TOPIC_FIELD_PROFILE_SQL = "\nUNION ALL".join(map(_profile_sql, JSON_TOPIC_TABLES))


def field_profile(messages: DataFrame) -> DataFrame:
    """Which top-level fields JSON messages hold, with which types, how often, and when first and last.

    Each message counts once. One that is no complete JSON object counts as ``unreadable``, with a
    null field. If an object repeats a name, its first value counts.
    """
    fields = one_object("value", "map<string,variant>")
    kind = lambda value: F.regexp_extract(variant_kind(value), "^[A-Z]+", 0)
    read = distinct_messages(messages.select("topic", "partition", "offset", "timestamp", "value")) \
        .select("topic", "timestamp", F.map_entries(fields).alias("fields"))
    names = F.transform("fields", lambda f: f["key"])
    first = F.filter("fields", lambda f, i: F.array_position(names, f["key"]) == i + 1)
    found = (read.where("fields IS NOT NULL").select("topic", "timestamp", F.explode(first).alias("f"))
             .select("topic", "timestamp", F.col("f.key").alias("field"), kind(F.col("f.value")).alias("kind"))
             .withColumn("type", F.when(F.col("kind").isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower("kind"))
                         .when(F.col("kind") == "VOID", "null").otherwise("number")))
    unreadable = read.where("fields IS NULL").select("topic", "timestamp", F.lit(None).cast("string").alias("field"),
                                                     F.lit("unreadable").alias("type"))
    return (found.select("topic", "timestamp", "field", "type").union(unreadable).groupBy("topic", "field", "type")
            .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def topic_field_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_profile(union_topics([read_table(spark, tables_dir, t) for t in JSON_TOPIC_TABLES]))
