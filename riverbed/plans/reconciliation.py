"""Jobs that compare two stores holding the same facts: transactions with flow records, and the
key-value store's user names with the users cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.numbers import parse_double, parse_long
from riverbed.operators.cells import latest_cells
from riverbed.operators.messages import decode_transactions
from riverbed.plans import sql_fragments as q
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table
from riverbed.sources.topics import distinct_messages

# The key of a user's name is NAME_KEY_START + id + NAME_KEY_END.
NAME_KEY_START, NAME_KEY_END = "userInfo:userId:", ":userName"

# Number and total of each account's transactions on both sides.
TXN_FLOW_RECONCILIATION_SQL = f"""
SELECT id, coalesce(topic_count, 0) AS topic_count, coalesce(topic_total, 0) AS topic_total,
       coalesce(flow_count, 0)::BIGINT AS flow_count, coalesce(flow_total, 0) AS flow_total,
       (coalesce(topic_count, 0) - coalesce(flow_count, 0))::BIGINT AS count_gap
FROM (SELECT id, count(*) AS topic_count, sum(amount) AS topic_total FROM {q.transactions()}
      WHERE obj AND id IS NOT NULL GROUP BY id)
FULL JOIN (
  SELECT khtybh AS id,
         sum(CASE WHEN regexp_full_match(jycs, '{q.INTEGER_RE}') THEN TRY_CAST(jycs AS BIGINT) END) AS flow_count,
         sum(CASE WHEN regexp_full_match(ljjyje, '{q.DECIMAL_RE}') THEN TRY_CAST(ljjyje AS DOUBLE) END) AS flow_total
  FROM flow_records WHERE khtybh IS NOT NULL GROUP BY khtybh) USING (id)
"""

# Changes that bring the stored user names in line with the users cells.
USER_NAME_CACHE_SYNC_SQL = f"""
SELECT key, CASE WHEN wanted IS NULL THEN 'remove' WHEN least_value IS NULL THEN 'add' ELSE 'replace' END AS action,
       wanted AS value
FROM (SELECT '{NAME_KEY_START}' || substr(row_key, 6) || '{NAME_KEY_END}' AS key, arg_max(value, version) AS wanted
      FROM wide_cells WHERE table_name = 'users' AND family = 'information' AND qualifier = 'username'
        AND starts_with(row_key, 'user-') GROUP BY row_key)
FULL JOIN (SELECT key, min(value) AS least_value, max(value) AS greatest_value FROM kv_entries
           WHERE kind = 'string' AND starts_with(key, '{NAME_KEY_START}') AND ends_with(key, '{NAME_KEY_END}')
             AND length(key) >= {len(NAME_KEY_START + NAME_KEY_END)} GROUP BY key) USING (key)
WHERE wanted IS NULL OR least_value IS NULL OR least_value <> wanted OR greatest_value <> wanted
"""


def txn_flow_reconciliation(txns: DataFrame, flows: DataFrame) -> DataFrame:
    """Per account: how many transactions the topic and the flow records hold, and their totals.

    Each side is reduced to one row per account before they meet. What a side lacks, or cannot be
    read as a number, adds 0.
    """
    decoded = decode_transactions(txns, keep=("topic", "partition", "offset"))
    topic = (distinct_messages(decoded.select("topic", "partition", "offset", "id", "amount")).where("id IS NOT NULL")
             .groupBy("id").agg(F.count("*").alias("topic_count"), F.sum("amount").alias("topic_total")))
    flow = (flows.where("khtybh IS NOT NULL").groupBy(F.col("khtybh").alias("id"))
            .agg(F.sum(parse_long("jycs")).alias("flow_count"), F.sum(parse_double("ljjyje")).alias("flow_total")))
    both = topic.join(flow, "id", "full").fillna(0, ["topic_count", "topic_total", "flow_count", "flow_total"])
    return both.withColumn("count_gap", F.col("topic_count") - F.col("flow_count"))


def txn_flow_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return txn_flow_reconciliation(read_table(spark, tables_dir, "txn_messages"), read_table(spark, tables_dir, "flow_records"))


def user_name_changes(cells: DataFrame, kv: DataFrame) -> DataFrame:
    """``key, action, value``: what to add, replace or remove so that each user with a name cell has
    exactly that name in the key-value store, and nobody else has one."""
    named = cells.where("table_name = 'users' AND family = 'information' AND qualifier = 'username'"
                        " AND startswith(row_key, 'user-')")
    user = F.expr("substr(row_key, length('user-') + 1)")
    wanted = latest_cells(named).select(F.concat(F.lit(NAME_KEY_START), user, F.lit(NAME_KEY_END)).alias("key"),
                                        F.struct("value").alias("wanted"))
    stored = (kv.where((F.col("kind") == "string") & F.col("key").startswith(NAME_KEY_START) & F.col("key").endswith(NAME_KEY_END)
                       & (F.length("key") >= len(NAME_KEY_START + NAME_KEY_END)))
              .groupBy("key").agg(F.struct(F.min("value").alias("least"), F.max("value").alias("greatest")).alias("stored")))
    value = F.col("wanted.value")
    right = value.eqNullSafe(F.col("stored.least")) & value.eqNullSafe(F.col("stored.greatest"))
    action = (F.when(F.col("wanted").isNull(), "remove").when(F.col("stored").isNull(), "add")
              .when(~right, "replace"))
    return (wanted.join(stored, "key", "full").select("key", action.alias("action"), value.alias("value"))
            .where("action IS NOT NULL"))


def apply_name_changes(kv: DataFrame, changes: DataFrame) -> DataFrame:
    """The key-value store after ``changes``; hashes, sets and other keys stay as they are."""
    changed = changes.select("key", F.lit("string").alias("kind"))
    new = changes.where("action <> 'remove'").select(
        "key", F.lit("string").alias("kind"), F.lit(None).cast("string").alias("field"), "value")
    return kv.join(changed, ["key", "kind"], "left_anti").select("key", "kind", "field", "value").union(new)


def user_name_cache_sync(cells: DataFrame, kv: DataFrame, changes_path: str, store_path: str) -> DataFrame:
    """Write the changes to user names and the store's new content, and return the changes."""
    spark = kv.sparkSession
    user_name_changes(cells, kv).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    apply_name_changes(kv, changes).write.parquet(store_path)
    return changes


def user_name_cache_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_name_cache_sync(read_table(spark, tables_dir, "wide_cells"), read_table(spark, tables_dir, "kv_entries"),
                                scratch_path(spark, "name_changes"), scratch_path(spark, "kv_entries"))
