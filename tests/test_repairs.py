"""Late messages, odd numbers and times, and incomplete cell rows."""

import datetime as dt
import json
import threading
import time

import pytest
from pyspark.sql import functions as F

from riverbed.functions.numbers import parse_int
from riverbed.functions.sql_functions import register_range_sum
from riverbed.functions.text import split_dropping_trailing
from riverbed.functions.times import DASHED_SECONDS, day_at_offset, epoch_millis_to_time, parse_time
from riverbed.operators.remote import TimedCalls
from riverbed.sources.topics import ENVELOPE_SCHEMA

CELLS = "table_name string, row_key string, family string, qualifier string, value string, version long"


def _deliver(spark, inbox, number, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{inbox}/d{number}")


def test_numbers_and_items_end_where_the_text_does(spark):
    df = spark.createDataFrame([("20",), ("20\r",), ("20\n",)], "t string")
    assert [r[0] for r in df.select(parse_int("t")).collect()] == [20, None, None]
    items = spark.createDataFrame([("a,b,,\r",)], "t string").select(split_dropping_trailing("t")).first()[0]
    assert items == ["a", "b", "", "\r"]


def test_nanosecond_epochs_are_null_and_times_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([("2026-03-01 20:00:00", 1_772_323_200_000_000_000)], "t string, n long")
        row = df.select(F.unix_seconds(parse_time("t", DASHED_SECONDS)), epoch_millis_to_time("n"),
                        day_at_offset(parse_time("t", DASHED_SECONDS), 8).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (1_772_395_200, None, "2026-03-02")


def test_range_functions_over_an_empty_table(spark):
    spark.createDataFrame([("1",), (None,)], "id string").createOrReplaceTempView("two_probes")
    register_range_sum(spark, spark.createDataFrame([], "row_key string, value decimal(38,18)"), "3", "sum_of_none")
    assert {r.id: r.total for r in spark.sql("SELECT id, sum_of_none(id) AS total FROM two_probes").collect()} == {"1": 0.0, None: None}


def test_late_calls_keep_their_slot_and_every_key_is_called():
    running, most, called, lock = [0], [0], [], threading.Lock()

    def fetch(key):
        with lock:
            running[0] += 1
            most[0] = max(most[0], running[0])
            called.append(key)
        time.sleep(0.6 if key % 3 == 0 else 0)
        with lock:
            running[0] -= 1
        return key

    calls = TimedCalls(fetch, capacity=2, timeout_seconds=0.3, fallback="late")
    answers = calls.resolve(list(range(9)))
    calls.close()
    assert answers == {k: "late" if k % 3 == 0 else k for k in range(9)}
    assert most[0] <= 2 and sorted(called) == list(range(9))


def test_errors_of_a_remote_store_are_raised():
    def fetch(key):
        raise ConnectionError(key)

    with pytest.raises(ConnectionError):
        TimedCalls(fetch, 2, 5, "late").resolve(["a"])
