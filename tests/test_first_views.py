"""First views per item and day from a stream in several pieces, against all views at once."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from riverbed.operators.messages import valid_item_views
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table
from riverbed.sources.topics import ENVELOPE_SCHEMA, read_envelope_stream
from riverbed.streaming.first_views import report_first_views


def true_first_views(views):
    order = Window.partitionBy("day", "item").orderBy("timestamp", "partition", "offset")
    first = valid_item_views(views).withColumn("n", F.row_number().over(order)).where("n = 1")
    return {(r.partition, r.offset, r.day, r.item) for r in first.collect()}


def run_in_parts(spark, parts):
    inbox, store, ckpt = scratch_path(spark, "inbox"), scratch_path(spark, "store"), scratch_path(spark, "ckpt")
    for i, part in enumerate(parts):
        part.write.parquet(f"{inbox}/d{i}")
        found = report_first_views(read_envelope_stream(spark, inbox), store, ckpt)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def assert_few_missing(found, expected):
    assert found <= expected
    for day in {r[2] for r in expected}:
        of_day = lambda rows: sum(r[2] == day for r in rows)
        assert of_day(expected) - of_day(found) <= -(-3 * of_day(expected) // 100)


def test_first_views_in_three_deliveries(spark, mid_dir):
    views = read_table(spark, mid_dir, "item_views")
    low, high = views.select(F.percentile_approx(F.unix_micros("timestamp"), [0.3, 0.6])).first()[0]
    us = F.unix_micros("timestamp")
    # the last delivery repeats the first
    found = run_in_parts(spark, [views.where(us < low), views.where((us >= low) & (us < high)), views.where((us >= high) | (us < low))])
    assert_few_missing(found, true_first_views(views))


def test_filters_grow_with_their_days(spark):
    # made-up views: 60,000 items on one day, each seen again in the next delivery, which adds as many
    start = dt.datetime(2026, 3, 1, 4)
    text = F.concat(F.lit("2026/3/1 12:0:0,item"), F.col("id").cast("string"))
    rows = lambda first, last, shift: spark.range(first, last).select(
        F.lit(None).cast("binary").alias("key"), text.cast("binary").alias("value"), F.lit("item_views").alias("topic"),
        F.lit(0).alias("partition"), (F.col("id") + shift).alias("offset"), F.lit(start + dt.timedelta(seconds=shift)).alias("timestamp"))
    parts = [rows(0, 2000, 0), rows(0, 60_000, 1_000_000), rows(30_000, 120_000, 2_000_000)]
    assert [f.name for f in parts[0].schema] == ENVELOPE_SCHEMA.names
    found = run_in_parts(spark, parts)
    expected = true_first_views(parts[0].union(parts[1]).union(parts[2]))
    assert len(expected) == 120_000
    assert_few_missing(found, expected)
    assert len(expected) - len(found) < 600
