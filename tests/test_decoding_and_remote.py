"""What counts as a JSON object, and how remote lookups spread over tasks."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from riverbed.operators.messages import decode_heartbeats, decode_person_events, decode_transactions
from riverbed.operators.remote import lookup_remote
from riverbed.plans.topics import field_profile
from riverbed.sources.topics import ENVELOPE_SCHEMA

TIME = dt.datetime(2026, 3, 1)

#: What stands in place of, or around, a message's object (made up for the test), and whether one complete object is left.
SHAPES = [("%s", True), (" %s\n", True), ("%s tail", False), ("%s%s", False), ("%s,%s", False), ("%s} x", False), ("%s] x", False),
          ("[%s]", False), ('{"more": NaN, "inner": %s}', False), ("null", False), ("7", False), ("", False), ("{", False)]


def messages(spark, text):
    values = [shape.replace("%s", text) for shape, _ in SHAPES] + [text.replace('"', "'"), text[:-1], None]
    rows = [(None, v if v is None else v.encode(), "t", 0, i, TIME) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@pytest.mark.parametrize("decode, text, good", [
    (decode_transactions, '{"id":"1","amount":2}', "is_object"), (decode_heartbeats, '{"NAME":"A","HEARTBEAT":1}', "valid"),
    (decode_person_events, '{"name":"A","ts":5}', "valid")])
def test_only_one_complete_object_counts(spark, decode, text, good):
    rows = decode(messages(spark, text)).where(good).collect()
    assert sorted(r.offset for r in rows) == [i for i, (_, fits) in enumerate(SHAPES) if fits]
    profile = {r.type: r.messages for r in field_profile(messages(spark, text)).collect() if r.field in (None, "id", "NAME", "name")}
    assert profile == {"string": 2, "unreadable": len(SHAPES) + 1}


def test_remote_lookups_run_in_several_tasks(spark):
    def fetch(key):
        time.sleep(0.02)
        return str(os.getpid())

    rows = spark.range(400).select((F.col("id") % 100).cast("string").alias("key"))
    found = lookup_remote(rows, "key", "worker", fetch).collect()
    # tasks that run side by side have a worker process each
    assert len(found) == 400 and len({r.worker for r in found}) > 1


def test_remote_lookups_of_one_place_follow_each_other(spark):
    last = [None]

    def fetch(key):
        place, last[0] = last[0], int(key) % 40
        return f"{os.getpid()} {'same' if place == last[0] else 'other'}"

    rows = spark.range(2000).select(F.col("id").cast("string").alias("key"))
    found = [r.seen.split() for r in lookup_remote(rows, "key", "seen", fetch, capacity=1, num_partitions=4,
                                                   near=F.col("key").cast("int") % 40).collect()]
    # each of 4 tasks begins with a new place, which another task may have had as well
    assert len(found) == 2000 and 40 <= sum(seen == "other" for _, seen in found) <= 44
    assert len({worker for worker, _ in found}) > 1
