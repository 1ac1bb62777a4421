"""What customers did and who they were: a funnel over pages, payments that arrived, profiles over time, and lookup gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.messages import decode_transactions
from riverbed.operators.sequence import running_aggregate
from riverbed.plans import sql_fragments as q
from riverbed.plans.lookups import parse_clicks
from riverbed.session import checkpoint_dir
from riverbed.sources.tables import read_table
from riverbed.sources.topics import distinct_messages

FUNNEL_PAGES = ("home", "search", "detail", "cart", "pay")
SETTLEMENT_MS = 30 * 60 * 1000

#: Columns of a profile: name, family and qualifier.
PROFILE_CELLS = (("username", "information", "username"), ("age", "information", "age"), ("gender", "information", "gender"),
                 ("phone", "contact", "phone"), ("email", "contact", "email"))

_REACHED = ",\n".join(
    f"s{k} AS (SELECT s.id, min(c.time) AS time FROM s{k - 1} s JOIN clicks c ON c.id = s.id AND c.user_click = '{page}' AND c.time > s.time GROUP BY s.id)"
    for k, page in enumerate(FUNNEL_PAGES[1:], 2))

# Users who reach each page of the funnel.
CLICK_FUNNEL_SQL = f"""
WITH clicks AS {q.clicks()}, s1 AS (SELECT id, min(time) AS time FROM clicks WHERE user_click = '{FUNNEL_PAGES[0]}' GROUP BY id),
{_REACHED}
SELECT step, page, users, users / nullif((SELECT count(*) FROM s1), 0) AS share FROM (
{" UNION ALL ".join(f"SELECT {k} AS step, '{page}' AS page, count(*) AS users FROM s{k}" for k, page in enumerate(FUNNEL_PAGES, 1))})
"""

# Clicks on 'pay' with the first transaction of the next 30 minutes.
PAY_CLICK_SETTLEMENT_SQL = f"""
SELECT c.id, c.time AS click_time, t.partition, t."offset", t.event_time AS txn_time
FROM (SELECT *, row_number() OVER () AS n FROM {q.clicks()} WHERE user_click = 'pay') c
LEFT JOIN (SELECT * FROM {q.transactions()} WHERE id IS NOT NULL AND event_time IS NOT NULL) t
  ON t.id = c.id AND epoch_ms(t.event_time)::HUGEINT BETWEEN c.time AND c.time::HUGEINT + {SETTLEMENT_MS}
QUALIFY row_number() OVER (PARTITION BY c.n ORDER BY t.event_time, t.partition, t."offset") = 1
"""

# Profiles at every version of any of their cells, less those that repeat the one before.
USER_PROFILE_HISTORY_SQL = f"""
WITH cells AS (SELECT DISTINCT row_key, family || ':' || qualifier AS cell, value, version FROM wide_cells WHERE table_name = 'users'
               AND (family, qualifier) IN ({", ".join(f"('{family}', '{qualifier}')" for _, family, qualifier in PROFILE_CELLS)})),
moments AS (
  SELECT m.row_key, m.version, {", ".join(f"arg_max(c.value, c.version) FILTER (c.cell = '{family}:{qualifier}') AS {name}" for name, family, qualifier in PROFILE_CELLS)}
  FROM (SELECT DISTINCT row_key, version FROM cells) m JOIN cells c ON c.row_key = m.row_key AND c.version <= m.version GROUP BY ALL),
changes AS (
  SELECT * FROM moments
  QUALIFY row(username, age, gender, phone, email) IS DISTINCT FROM lag(row(username, age, gender, phone, email)) OVER (PARTITION BY row_key ORDER BY version))
SELECT row_key, version AS valid_from, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to, username, age, gender, phone, email
FROM changes
"""

# Accounts that a lookup store lacks, and stores that hold them under another zero-padding.
ACCOUNT_LOOKUP_GAPS_SQL = f"""
WITH accounts AS (SELECT id, count(*) AS messages FROM {q.transactions()} WHERE id IS NOT NULL GROUP BY id),
keys AS (SELECT DISTINCT table_name AS store, row_key AS key FROM wide_cells WHERE table_name IN ('amounts', 'customers')
         UNION SELECT 'names', key FROM kv_entries WHERE kind = 'hash' AND field = 'name'
         UNION SELECT 'phones', id FROM phones WHERE id IS NOT NULL),
gaps AS (SELECT a.id, a.messages, s.store FROM accounts a, (VALUES ('amounts'), ('customers'), ('names'), ('phones')) s(store)
         WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.store = s.store AND k.key = a.id))
SELECT id, messages, list(store ORDER BY store) AS missing,
       coalesce(list(store ORDER BY store) FILTER (EXISTS (SELECT 1 FROM keys k WHERE k.store = gaps.store AND ltrim(k.key, '0') = ltrim(gaps.id, '0'))), []) AS padded
FROM gaps GROUP BY id, messages
"""


def click_funnel(lines: DataFrame, pages: tuple[str, ...] = FUNNEL_PAGES) -> DataFrame:
    """``step, page, users, share``: how many users reach each page after the pages before it.

    A user goes on from the earliest click that completes a step, which leaves most time for the
    next. Each step keeps one row per user, and a page's clicks are reduced as they meet it.
    """
    clicks = parse_clicks(lines)
    users = clicks.where(F.col("user_click") == pages[0]).groupBy("id").agg(F.min("time").alias("at")).withColumn("reached", F.lit(1))
    for step, page in enumerate(pages[1:], 2):
        later = clicks.where(F.col("user_click") == page).select(F.col("id").alias("other"), "time")
        goes_on = (F.col("id") == F.col("other")) & (F.col("time") > F.col("at")) & (F.col("reached") == step - 1)
        users = (users.join(later, goes_on, "left").groupBy("id", "at", "reached").agg(F.min("time").alias("next"))
                 .select("id", F.coalesce("next", "at").alias("at"), F.when(F.col("next").isNull(), F.col("reached")).otherwise(step).alias("reached")))
    counts = users.agg(*[F.count(F.when(F.col("reached") >= k, 1)).alias(f"n{k}") for k in range(1, len(pages) + 1)])
    steps = [F.struct(F.lit(k).alias("step"), F.lit(page).alias("page"), F.col(f"n{k}").alias("users"),
                      (F.col(f"n{k}") / F.nullif("n1", F.lit(0))).alias("share")) for k, page in enumerate(pages, 1)]
    return counts.select(F.inline(F.array(*steps)))


def click_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_funnel(read_table(spark, tables_dir, "click_lines"))


def pay_click_settlement(lines: DataFrame, txns: DataFrame, page: str = "pay", within_ms: int = SETTLEMENT_MS) -> DataFrame:
    """Every click on ``page`` with its user's earliest transaction within ``within_ms``, or nulls.

    A busy account may have many clicks and transactions close together, so they are not paired.
    Only transactions from a stretch of time in which a click of their account may find them are kept.
    One ordered pass from the latest time to the earliest gives each click the next transaction time.
    """
    checkpoint_dir(txns.sparkSession)
    clicks = parse_clicks(lines).where(F.col("user_click") == page).select("id", F.col("time").alias("click_time"))
    # a stretch is as long as the limit or longer, so a click's transaction lies in the same one or the next
    stretch = lambda millis: F.expr(f"{millis} div {max(within_ms, 1000)}L")
    awaited = (clicks.select(F.col("id").alias("click_id"), stretch("click_time").alias("at"))
               .select("click_id", F.explode(F.array("at", F.col("at") + 1)).alias("click_stretch")).distinct())
    decoded = decode_transactions(txns, keep=("partition", "offset")).select(
        "id", "partition", "offset", F.col("event_time").alias("txn_time"), stretch("unix_millis(event_time)").alias("stretch"))
    # Clicks have no null ids or times, so transactions with one drop out. With "=", Spark would test for nulls
    # in a filter below the decoding, which parses every message many times.
    near = decoded.join(awaited, F.col("id").eqNullSafe(F.col("click_id")) & F.col("stretch").eqNullSafe(F.col("click_stretch")))
    first = (near.groupBy("id", F.unix_millis("txn_time").alias("txn_ms"))
             .agg(F.min(F.struct("partition", "offset", "txn_time")).alias("txn")).checkpoint())
    times = (first.select("id", F.col("txn_ms").alias("time"), "txn_ms")
             .union(clicks.distinct().select("id", "click_time", F.lit(None).cast("bigint"))))
    # at equal times the transaction comes first; the complement turns the order round without overflow
    following = running_aggregate(times, [F.bitwise_not("time"), F.col("txn_ms").isNull()], "txn_ms", "min", "next_ms", keys=["id"])
    in_time = F.col("next_ms").cast("decimal(20,0)") - F.col("time").cast("decimal(20,0)") <= within_ms
    matched = (following.where(F.col("txn_ms").isNull() & in_time).select("id", F.col("time").alias("click_time"), F.col("next_ms").alias("txn_ms"))
               .join(first, ["id", "txn_ms"]).select("id", "click_time", "txn.*"))
    return clicks.join(matched, ["id", "click_time"], "left").select("id", "click_time", "partition", "offset", "txn_time")


def pay_click_settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay_click_settlement(read_table(spark, tables_dir, "click_lines"), read_table(spark, tables_dir, "txn_messages"))


def user_profile_history(cells: DataFrame) -> DataFrame:
    """Each user's profile with the time it was valid, from the versions of the users cells.

    A period starts when any value changes; ``valid_to`` is null for the last. The windows run over
    the versions of one user's five cells.
    """
    names = [name for name, _, _ in PROFILE_CELLS]
    value = {name: F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value"))).alias(name)
             for name, family, qualifier in PROFILE_CELLS}
    wanted = F.struct("family", "qualifier").isin(*[F.struct(F.lit(family), F.lit(qualifier)) for _, family, qualifier in PROFILE_CELLS])
    by_time = Window.partitionBy("row_key").orderBy("valid_from")
    moments = (cells.where((F.col("table_name") == "users") & wanted).groupBy("row_key", F.col("version").alias("valid_from")).agg(*value.values())
               .select("row_key", "valid_from", *[F.last(name, ignorenulls=True).over(by_time).alias(name) for name in names]))
    profile = F.struct(*names)
    changes = moments.withColumn("before", F.lag(profile).over(by_time)).where(~profile.eqNullSafe(F.col("before")))
    return changes.select("row_key", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), *names)


def user_profile_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_profile_history(read_table(spark, tables_dir, "wide_cells"))


def account_lookup_gaps(txns: DataFrame, cells: DataFrame, kv: DataFrame, phones: DataFrame) -> DataFrame:
    """Accounts of transactions that a lookup store lacks: ``id, messages, missing, padded``.

    ``padded`` names the missing stores that hold the account once leading zeros are removed. Stores
    are reduced to one row per key before they meet the accounts.
    """
    keys = (cells.where(F.col("table_name").isin("amounts", "customers")).select(F.col("table_name").alias("store"), F.col("row_key").alias("key"))
            .union(kv.where("kind = 'hash' AND field = 'name'").select(F.lit("names"), "key"))
            .union(phones.where("id IS NOT NULL").select(F.lit("phones"), "id")))
    bare = lambda key: F.ltrim(key, F.lit("0"))
    exact = keys.groupBy(F.col("key").alias("id")).agg(F.collect_set("store").alias("found"))
    alike = keys.groupBy(bare(F.col("key")).alias("bare")).agg(F.collect_set("store").alias("alike"))
    accounts = (distinct_messages(decode_transactions(txns, keep=("topic", "partition", "offset")).select("topic", "partition", "offset", "id"))
                .where("id IS NOT NULL").groupBy("id").agg(F.count("*").alias("messages")))
    none = F.array().cast("array<string>")
    stores = F.array(*map(F.lit, ("amounts", "customers", "names", "phones")))
    return (accounts.join(exact, "id", "left").withColumn("missing", F.array_except(stores, F.coalesce("found", none))).where(F.size("missing") > 0)
            .join(alike, bare(F.col("id")) == F.col("bare"), "left")
            .select("id", "messages", "missing", F.array_intersect("missing", F.coalesce("alike", none)).alias("padded")))


def account_lookup_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_lookup_gaps(*[read_table(spark, tables_dir, t) for t in ("txn_messages", "wide_cells", "kv_entries", "phones")])
