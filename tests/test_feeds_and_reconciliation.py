"""Feed loads, visits, store comparisons, field profiles and replays, against SQL and on small made-up rows."""

import datetime as dt
import os

import pytest
from riverbed.plans import feeds, reconciliation, replays, topics
from tests.oracle import assert_same, duckdb_over

CASES = [
    (feeds.feeds_load_on_error_job, feeds.FEEDS_LOAD_ON_ERROR_SQL, ["feed", "on_error", "field1", "field2", "field3"]),
    (feeds.click_visits_job, feeds.CLICK_VISITS_SQL, ["id", "visit_start", "visit_end", "clicks", "path", "user_name"]),
    (reconciliation.txn_flow_reconciliation_job, reconciliation.TXN_FLOW_RECONCILIATION_SQL,
     ["id", "topic_count", "topic_total", "flow_count", "flow_total", "count_gap"]),
    (reconciliation.user_name_cache_sync_job, reconciliation.USER_NAME_CACHE_SYNC_SQL, ["key", "action", "value"]),
    (topics.topic_field_profile_job, topics.TOPIC_FIELD_PROFILE_SQL,
     ["topic", "field", "type", "messages", "first_seen", "last_seen"]),
    (replays.txn_replay_enrichment_job, replays.TXN_REPLAY_ENRICHMENT_SQL,
     ["partition", "offset", "id", "arrived", "customer_name", "sex", "age", "amount_cell"]),
]
CELLS = "table_name string, row_key string, family string, qualifier string, value string, version bigint"
STORE = "key string, kind string, field string, value string"
ENVELOPE = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, columns, tables):
    folder = small_dir if tables == "small" else odd_dir
    assert_same(job(spark, folder), duckdb_over(folder), sql, columns)


def test_bad_line_stops_the_load_before_anything_is_written(spark, tmp_path):
    lines = spark.createDataFrame([("7,ann,20",), ("+08,bo,x",), ("",), ("9,cy,30,more",)], "line string")
    with pytest.raises(ValueError):
        feeds.load_feed(lines, feeds.STUDENT_FIELDS, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")
    rows = lambda choice: sorted(map(tuple, feeds.read_feed(lines, feeds.STUDENT_FIELDS, choice).collect()), key=str)
    assert rows("drop") == [(7, "ann", 20)]
    assert rows("null") == [(7, "ann", 20), (8, "bo", None), (9, "cy", 30), (None, None, None)]


def test_visits_split_at_the_idle_gap_exactly(spark):
    lines = spark.createDataFrame([(f"u,{page},{time}",) for page, time in
                                   [("c", 1500), ("a", -5), ("b", 994), ("d", 2500), ("e", 3499), ("e", 3499)]], "line string")
    found = feeds.click_visits(lines, spark.createDataFrame([], STORE), gap_ms=1000).orderBy("visit_start").collect()
    assert [(r.visit_start, r.visit_end, r.clicks, r.path) for r in found] == \
        [(-5, 1500, 3, ["a", "b", "c"]), (2500, 3499, 3, ["d", "e", "e"])]


def test_applied_name_changes_leave_nothing_to_change(spark):
    cells = spark.createDataFrame([("users", "user-1", "information", "username", "old", 1), ("users", "user-1", "information", "username", "new", 2),
                                   ("users", "user-2", "information", "username", "", 1), ("users", "x-3", "information", "username", "c", 1)], CELLS)
    name = "userInfo:userId:{}:userName".format
    store = spark.createDataFrame([(name(1), "string", None, "new"), (name(1), "string", None, "old"), (name(9), "string", None, "gone"),
                                   (name(9), "hash", "f", "stays"), ("other", "string", None, "stays")], STORE)
    changes = reconciliation.user_name_changes(cells, store)
    assert sorted(map(tuple, changes.collect())) == [(name(1), "replace", "new"), (name(2), "add", ""), (name(9), "remove", None)]
    after = reconciliation.apply_name_changes(store, changes)
    assert reconciliation.user_name_changes(cells, after).count() == 0
    assert after.where("value = 'stays'").count() == 2


def test_profile_tells_types_and_unreadable_messages(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    values = [b'{"a": 1, "b": "1", "c": null}', b'{"a": 1.5, "A": [1], "d": {"x": true}}', b'{"a": tr', None, b"[1]", b'{"a": 2, "a": 3}']
    rows = [("t", 0, i, noon, v) for i, v in enumerate(values)]
    found = topics.field_profile(spark.createDataFrame(rows + rows[:1], ENVELOPE)).collect()
    assert {(r.field, r.type): r.messages for r in found} == {
        ("a", "number"): 3, ("b", "string"): 1, ("c", "null"): 1, ("A", "array"): 1, ("d", "object"): 1, (None, "unreadable"): 3}


def test_replay_sees_only_cells_written_before_arrival(spark):
    at = lambda ms: dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
    cells = spark.createDataFrame([("customers", "7", "info", "sex", "f", 2000), ("customers", "7", "info", "sex", "", 3000),
                                   ("amounts", "7", "info", "c0", "5", 2500), ("customers", "7", "other", "sex", "x", 1)], CELLS)
    txns = spark.createDataFrame([("t", 0, i, at(ms), b'{"id": "7"}') for i, ms in enumerate([1999, 2000, 2999, 3000])]
                                 + [("t", 0, 9, at(1), b'{"id": "8"}'), ("t", 0, 10, at(1), b'{"id": 8}')], ENVELOPE)
    found = replays.enrich_as_of_arrival(txns, cells).orderBy("offset").collect()
    assert [(r.offset, r.sex, r.amount_cell) for r in found] == [(0, None, None), (1, "f", None), (2, "f", "5"), (3, "", "5"), (9, None, None)]
