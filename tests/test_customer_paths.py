"""Funnel, settlement, profile history and lookup gaps against SQL and on small made-up rows, and small sources and helpers."""

import datetime as dt
import json

import pytest

from riverbed.operators.aggregates import group_reduce
from riverbed.plans import customer_paths as paths
from riverbed.sources.topics import ENVELOPE_SCHEMA, kafka_options
from tests.oracle import assert_same, duckdb_over

CASES = [
    (paths.click_funnel_job, paths.CLICK_FUNNEL_SQL, ["step", "page", "users", "share"]),
    (paths.pay_click_settlement_job, paths.PAY_CLICK_SETTLEMENT_SQL, ["id", "click_time", "partition", "offset", "txn_time"]),
    (paths.user_profile_history_job, paths.USER_PROFILE_HISTORY_SQL,
     ["row_key", "valid_from", "valid_to", "username", "age", "gender", "phone", "email"]),
    (paths.account_lookup_gaps_job, paths.ACCOUNT_LOOKUP_GAPS_SQL, ["id", "messages", "missing", "padded"]),
]


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, columns, tables):
    folder = small_dir if tables == "small" else odd_dir
    assert_same(job(spark, folder), duckdb_over(folder), sql, columns)


def test_funnel_takes_steps_in_order_and_at_later_times(spark):
    lines = ["a,home,1", "a,pay,2", "a,home,3", "b,pay,1", "b,home,1", "c,home,5", "c,home,6", "c,pay,6", "d,home,x", "e,pay,9"]
    clicks = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [tuple(r) for r in paths.click_funnel(clicks, ("home", "pay", "home")).orderBy("step").collect()] == [
        (1, "home", 3, 1.0), (2, "pay", 2, 2 / 3), (3, "home", 1, 1 / 3)]
    assert [r.share for r in paths.click_funnel(clicks, ("cart", "pay")).collect()] == [None, None]


def test_settlement_bounds_ties_and_extreme_times(spark):
    base = 1772323200000  # 2026-03-01 00:00:00 UTC in epoch milliseconds
    # made-up transactions: two at one time, one just in time, one too late
    times = [(0, 9, base), (0, 5, base), (1, 6, base + 1000), (1, 7, base + 5000)]
    rows = [(None, json.dumps({"id": "u", "massage_timestamp": t}).encode(), "t", p, o, dt.datetime(2026, 3, 1)) for p, o, t in times]
    clicks = [f"u,pay,{base}", f"u,pay,{base}", f"u,pay,{base + 1}", f"u,pay,{base + 1001}", f"v,pay,{base}", f"u,pay,{-2**63}", f"u,pay,{2**63 - 1}"]
    found = paths.pay_click_settlement(spark.createDataFrame([(c,) for c in clicks], "line string"),
                                       spark.createDataFrame(rows, ENVELOPE_SCHEMA), within_ms=999)
    got = sorted((r.id, r.click_time - base, r.offset) for r in found.collect() if abs(r.click_time) < 2**62)
    assert got == [("u", 0, 5), ("u", 0, 5), ("u", 1, 6), ("u", 1001, None), ("v", 0, None)] and found.count() == 7


def test_group_reduce_names_columns_after_their_source(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 3), (None, 7, None)], "k string, n int, m int")
    assert {tuple(r) for r in group_reduce(rows, ["k"], {"n": "sum", "m": "min"}).collect()} == {("a", 3, 3), (None, 7, None)}


def test_kafka_options_choose_topics_and_start():
    assert kafka_options("b:9092", topics="t") == {"kafka.bootstrap.servers": "b:9092", "subscribe": "t", "startingOffsets": "earliest"}
    assert kafka_options("b:9092", pattern="t.*", starting_timestamp_ms=5, extra={"failOnDataLoss": "false"}) == {
        "kafka.bootstrap.servers": "b:9092", "subscribePattern": "t.*", "startingTimestamp": "5", "failOnDataLoss": "false"}
    for wrong in ({}, {"topics": "t", "pattern": "t"}):
        with pytest.raises(ValueError):
            kafka_options("b:9092", **wrong)
