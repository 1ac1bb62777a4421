import pytest

from riverbed.plans import heartbeats as hb
from riverbed.plans import item_views as iv
from riverbed.plans import person_events as pe
from riverbed.plans import topics as tp
from tests.oracle import assert_same

CASES = [
    (pe.pv_uv_hourly_job, pe.PV_UV_HOURLY_SQL, ["name", "window_start", "window_end", "pv", "uv"]),
    (pe.pv_uv_tumbling_job, pe.PV_UV_TUMBLING_SQL, ["name", "window_start", "window_end", "pv", "uv"]),
    (pe.pv_uv_changelog_job, pe.PV_UV_CHANGELOG_SQL, ["is_add", "name", "window_start", "window_end", "pv", "uv"]),
    (iv.daily_item_totals_job, iv.DAILY_ITEM_TOTALS_SQL, ["day", "item", "views"]),
    (iv.daily_unique_items_job, iv.DAILY_UNIQUE_ITEMS_SQL, ["day", "distinct_items"]),
    (iv.item_day_keys_job, iv.ITEM_DAY_KEYS_SQL, ["partition", "offset", "event_time", "day_key"]),
    (iv.daily_item_running_count_job, iv.DAILY_ITEM_RUNNING_COUNT_SQL, ["partition", "offset", "day", "item", "count"]),
    (iv.daily_total_visits_job, iv.DAILY_TOTAL_VISITS_SQL, ["day", "visits"]),
    (iv.daily_top_items_job, iv.DAILY_TOP_ITEMS_SQL, ["day", "rank", "item", "views"]),
    (iv.item_count_ttl_job, iv.ITEM_COUNT_TTL_SQL, ["partition", "offset", "day", "item", "count"]),
    (hb.heartbeat_value_filter_job, hb.HEARTBEAT_VALUE_FILTER_SQL, ["partition", "offset", "name", "beat"]),
    (hb.heartbeat_totals_job, hb.HEARTBEAT_TOTALS_SQL, ["name", "beats", "first_seen", "last_seen"]),
    (hb.heartbeat_idle_timeout_job, hb.HEARTBEAT_IDLE_TIMEOUT_SQL, ["name", "last_seen", "fires_at", "count"]),
    (hb.heartbeat_relay_job, hb.HEARTBEAT_RELAY_SQL, ["name", "tick", "count"]),
    (tp.topic_union_job, tp.TOPIC_UNION_SQL, ["key", "value", "topic", "partition", "offset", "timestamp"]),
    (iv.item_view_lateness_job, iv.ITEM_VIEW_LATENESS_SQL, ["day", "views", "kept", "late", "late_share"]),
    (tp.topic_redelivery_report_job, tp.TOPIC_REDELIVERY_REPORT_SQL,
     ["topic", "partition", "rows", "messages", "redelivered", "first_offset", "last_offset"]),
    (tp.topic_replay_from_time_job, tp.TOPIC_REPLAY_FROM_TIME_SQL,
     ["topic", "partition", "offset", "timestamp", "key_text", "value_text"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, con, job, sql, cols):
    assert_same(job(spark, mid_dir), con, sql, cols)


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, odd_con, job, sql, cols):
    assert_same(job(spark, odd_dir), odd_con, sql, cols)


def test_unique_items_estimate_within_five_percent(spark, mid_dir):
    exact = {r.day: r.distinct_items for r in iv.daily_unique_items_job(spark, mid_dir).collect()}
    approx = {r.day: r.distinct_items for r in iv.daily_unique_items_approx_job(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
