"""Small hand-checked cases for single operators, on rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from riverbed.operators.joins import join_with_fill, lookup_default
from riverbed.operators.topn import group_top_n
from riverbed.plans import item_views as iv
from riverbed.plans import person_events as pe
from riverbed.sources.topics import ENVELOPE_SCHEMA


def _env(spark, values, times, topic="t"):
    rows = [(None, v.encode() if isinstance(v, str) else v, topic, 0, i, t) for i, (v, t) in enumerate(zip(values, times))]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_joins_fill_missing_rows_only(spark):
    # a repeated key on both sides, a matched null, a null key on each side, and keys of one side only
    left = spark.createDataFrame([("k", "l1"), ("k", "l2"), ("null", "l3"), ("left", "l4"), (None, "l5")], "id string, a string")
    right = spark.createDataFrame([("k", "r1"), ("k", "r2"), ("null", None), ("right", "r3"), (None, "r4")], "id string, b string")
    rows = {how: join_with_fill(left, right, "id", how).collect() for how in ["inner", "left", "right", "full"]}
    assert {how: len(r) for how, r in rows.items()} == {"inner": 5, "left": 7, "right": 7, "full": 9}
    full = {(r.a, r.b) for r in rows["full"]}
    assert full == {("l1", "r1"), ("l1", "r2"), ("l2", "r1"), ("l2", "r2"), ("l3", None), ("l4", "-"), ("l5", "-"),
                    ("-", "r3"), ("-", "r4")}


def test_lookup_default_marks_missing_rows(spark):
    ids = spark.createDataFrame([("1",), ("2",), ("3",)], "id string")
    # made-up phone numbers
    phones = spark.createDataFrame([("1", "555"), ("2", None), (None, "999")], "id string, phone string")
    got = {r.id: (r.matched, r.phone) for r in lookup_default(ids, phones, "id", "phone", "0000").collect()}
    assert got == {"1": (True, "555"), "2": (True, None), "3": (False, "0000")}


def test_top_two_per_group(spark):
    # a tie at the cut settled by the second column, a group with fewer rows, and a null group
    rows = [("full", 9, "a"), ("full", 5, "c"), ("full", 5, "b"), ("small", 1, "a"), (None, 3, "a"), (None, 2, "a"), (None, 1, "a")]
    df = spark.createDataFrame(rows, "grp string, score int, name string")
    top = group_top_n(df, ["grp"], [F.col("score").desc(), F.col("name")], 2)
    assert {(r.grp, r.score, r.name) for r in top.collect()} == {
        ("full", 9, "a"), ("full", 5, "b"), ("small", 1, "a"), (None, 3, "a"), (None, 2, "a")}


def test_day_boundary_at_utc_plus_eight(spark):
    texts = ["2026/3/1 23:59:58,item", "2026/3/1 23:59:59,item", "2026/3/2 0:0:0,item"]
    times = [dt.datetime(2026, 3, 1, 15, 59, 58) + dt.timedelta(seconds=i) for i in range(3)]
    got = sorted((r.offset, r["count"]) for r in iv.daily_item_running_count(_env(spark, texts, times)).collect())
    assert got == [(0, 1), (1, 2), (2, 1)]


def test_tumbling_pv_uv_skips_null_ages(spark):
    base = 1772323200000
    vals = [json.dumps({"name": "a", "age": age, "ts": base + ms})
            for age, ms in (("20", 0), ("20", 1000), (None, 4999), ("30", 5000))]
    times = [dt.datetime(2026, 3, 1, 0, 0, 0) + dt.timedelta(seconds=i) for i in range(4)]
    got = sorted((r.window_start.second, r.pv, r.uv) for r in pe.pv_uv_tumbling(_env(spark, vals, times)).collect())
    assert got == [(0, 2, 1), (5, 1, 1)]


def test_late_row_dropped_only_after_its_window_closed(spark):
    base = 1772323200000
    seconds = [50, 1, 70, 2]
    vals = [json.dumps({"name": "a", "age": "1", "ts": base + s * 1000}) for s in seconds]
    times = [dt.datetime(2026, 3, 1, 1, 0, i) for i in range(4)]
    kept = pe.pv_uv_tumbling(_env(spark, vals, times), size_seconds=60, delay_seconds=5)
    got = {r.window_start.minute: r.pv for r in kept.collect()}
    # second 1 arrives while [0, 60) is open (watermark 45 s); second 2 after second 70 closed it
    assert got == {0: 2, 1: 1}
