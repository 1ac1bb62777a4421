"""Jobs over the comma-separated feeds: typed loads with a choice for bad lines, and visits from clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.numbers import parse_int, parse_long
from riverbed.operators.keyvalue import lookup_current, strings
from riverbed.plans.lookups import parse_clicks
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

#: Field names and types of the two feeds.
CLICK_FIELDS = {"id": "string", "user_click": "string", "time": "bigint"}
STUDENT_FIELDS = {"id": "bigint", "name": "string", "age": "int"}

#: Idle time between two visits.
IDLE_GAP_MS = 30 * 60 * 1000


def _loaded_sql(table: str, feed: str, integers: dict[int, str]) -> str:
    def field(n: int) -> str:
        text = f"f[{n}]"
        if n not in integers:
            return text
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST({text} AS {integers[n]}) AS VARCHAR) END"

    good = " AND ".join(["len(f) = 3", *[f"field{n} IS NOT NULL" for n in integers]])
    return f"""
SELECT '{feed}' AS feed, on_error, field1, field2, field3
FROM (SELECT f, {field(1)} AS field1, {field(2)} AS field2, {field(3)} AS field3
      FROM (SELECT string_split(line, ',') AS f FROM {table})), (VALUES ('drop'), ('null')) choice(on_error)
WHERE on_error = 'null' OR ({good})"""


# Both feeds, loaded without bad lines and again with nulls for what cannot be read.
FEEDS_LOAD_ON_ERROR_SQL = (_loaded_sql("click_lines", "clicks", {3: "BIGINT"}) + "\nUNION ALL"
                           + _loaded_sql("student_lines", "students", {1: "BIGINT", 3: "INTEGER"}))

# Clicks of one user less than 30 minutes apart, with the user's name.
CLICK_VISITS_SQL = f"""
WITH clicks AS (
  SELECT f[1] AS id, f[2] AS user_click, TRY_CAST(f[3] AS BIGINT) AS time
  FROM (SELECT string_split(line, ',') AS f FROM click_lines)
  WHERE len(f) = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN time::HUGEINT - lag(time) OVER (PARTITION BY id ORDER BY time, user_click) < {IDLE_GAP_MS} THEN 0 ELSE 1 END AS first
  FROM clicks),
numbered AS (
  SELECT *, sum(first) OVER (PARTITION BY id ORDER BY time, user_click, first DESC ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
names AS (SELECT key, max(value) AS value FROM kv_entries WHERE kind = 'string' GROUP BY key)
SELECT id, min(time) AS visit_start, max(time) AS visit_end, count(*) AS clicks,
       list(user_click ORDER BY time, user_click) AS path, any_value(n.value) AS user_name
FROM numbered LEFT JOIN names n ON n.key = 'userInfo:userId:' || id || ':userName'
GROUP BY id, visit
"""


def read_feed(lines: DataFrame, fields: dict[str, str], on_error: str = "fail") -> DataFrame:
    """Comma-separated ``line`` rows as typed columns; ``fields`` maps names to string, int or bigint.

    A line is bad if its number of fields differs or an integer cannot be read. ``on_error`` says what
    becomes of bad lines: ``fail`` raises a ValueError that shows one, ``drop`` leaves them out, and
    ``null`` keeps every line, with null for each missing or unreadable field.
    """
    if on_error not in ("fail", "drop", "null"):
        raise ValueError(f"on_error must be fail, drop or null, not {on_error!r}")
    parse = {"string": lambda text: text, "int": parse_int, "bigint": parse_long}
    parts = F.split(F.col("line"), ",", -1)
    columns = {name: parse[kind](F.get(parts, F.lit(i))) for i, (name, kind) in enumerate(fields.items())}
    good = F.size(parts) == len(fields)
    for column in columns.values():
        good &= column.isNotNull()
    if on_error == "fail":
        bad = lines.where(~F.coalesce(good, F.lit(False))).select("line").first()
        if bad:
            raise ValueError(f"cannot read line {bad.line!r}")
    kept = lines if on_error == "null" else lines.where(good)
    return kept.select(*[column.alias(name) for name, column in columns.items()])


def load_feed(lines: DataFrame, fields: dict[str, str], path: str, on_error: str = "fail") -> DataFrame:
    """Write a feed as a typed table at ``path``, which must not exist, and return that table.

    With ``fail``, lines are checked before anything is written.
    """
    read_feed(lines, fields, on_error).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def feeds_load_on_error_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and students, loaded with ``drop`` and with ``null``, one row per line kept."""
    loaded = None
    for feed, table, fields in (("clicks", "click_lines", CLICK_FIELDS), ("students", "student_lines", STUDENT_FIELDS)):
        for on_error in ("drop", "null"):
            rows = load_feed(read_table(spark, tables_dir, table), fields, scratch_path(spark, feed, on_error), on_error)
            texts = [F.col(name).cast("string").alias(f"field{i}") for i, name in enumerate(fields, 1)]
            rows = rows.select(F.lit(feed).alias("feed"), F.lit(on_error).alias("on_error"), *texts)
            loaded = rows if loaded is None else loaded.union(rows)
    return loaded


def _slot(time: Column, width: int) -> Column:
    """Number of the time slot; slots are ``width`` long, also before zero."""
    return F.expr(f"time div {width}") - F.when(time % width < 0, 1).otherwise(0)


def click_visits(lines: DataFrame, kv: DataFrame, gap_ms: int = IDLE_GAP_MS) -> DataFrame:
    """Each user's clicks grouped into visits: a click ``gap_ms`` or more after the last starts a new one.

    Clicks in one slot of ``gap_ms`` always share a visit, so only the first and last time of each slot
    are put in order per user. A busy user thus costs one row per slot there, however many the clicks.
    """
    clicks = parse_clicks(lines).withColumn("slot", _slot(F.col("time"), gap_ms))
    by_time = Window.partitionBy("id").orderBy("slot")
    slots = clicks.groupBy("id", "slot").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    idle = F.col("first").cast("decimal(20,0)") - F.lag("last").over(by_time).cast("decimal(20,0)")
    visits = (slots.withColumn("idle", idle)
              .withColumn("start", F.when(F.col("idle").isNull() | (F.col("idle") >= gap_ms), F.col("first")))
              .select("id", "slot", F.last("start", ignorenulls=True).over(by_time).alias("visit_start")))
    path = F.transform(F.array_sort(F.collect_list(F.struct("time", "user_click"))), lambda click: click["user_click"])
    found = (clicks.join(visits, ["id", "slot"]).groupBy("id", "visit_start")
             .agg(F.max("time").alias("visit_end"), F.count("*").alias("clicks"), path.alias("path")))
    key = F.concat(F.lit("userInfo:userId:"), F.col("id"), F.lit(":userName"))
    return lookup_current(found, strings(kv), key, "user_name")


def click_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_visits(read_table(spark, tables_dir, "click_lines"), read_table(spark, tables_dir, "kv_entries"))
