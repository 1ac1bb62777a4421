import datetime as dt
import json

from pyspark.sql import functions as F

from riverbed.session import scratch_path
from riverbed.sources.tables import read_table
from riverbed.sources.topics import ENVELOPE_SCHEMA, read_envelope_stream
from riverbed.streaming.heartbeats import heartbeat_reports, publish_reports, relay_by_broker_time, run_until_reported

T0 = dt.datetime(2026, 3, 1)


def envelopes(spark, values, first=0):
    """Made-up messages of one partition, one second apart."""
    return spark.createDataFrame([(None, v.encode(), "heartbeats", 0, first + i, T0 + dt.timedelta(seconds=i))
                                  for i, v in enumerate(values)], ENVELOPE_SCHEMA)


def test_reports_tick_while_idle_and_survive_a_restart_with_redelivery(spark):
    beat = lambda name, n=1: json.dumps({"NAME": name, "HEARTBEAT": n})
    first = [beat("LISI"), beat("LISI", "2"), beat("ZHAO"), beat("OTHER"), beat("zhao"), '{"NAME":"LISI","HEA', '{"name":"LISI","HEARTBEAT":1}']
    inbox, topic, ckpt = scratch_path(spark, "inbox"), scratch_path(spark, "topic"), scratch_path(spark, "ckpt")

    def run():
        reports = heartbeat_reports(read_envelope_stream(spark, inbox), ["LISI", "ZHAO", "NOBODY"], first_ms=200, period_ms=1000)
        run_until_reported(publish_reports(reports, topic, ckpt, every="200 milliseconds"))

    envelopes(spark, first).write.parquet(f"{inbox}/d0")
    run()
    before = spark.read.parquet(topic).collect()
    assert before and {(r.name, r["count"]) for r in before} == {("LISI", 2), ("ZHAO", 1)}
    # the second delivery repeats the first and adds two beats
    envelopes(spark, [*first, beat("LISI"), beat("ZHAO")]).write.parquet(f"{inbox}/d1")
    run()
    rows = sorted(spark.read.parquet(topic).collect(), key=lambda r: r.tick)
    assert {(r.name, r["count"]) for r in rows[-2:]} == {("LISI", 3), ("ZHAO", 2)}
    for name in ("LISI", "ZHAO"):
        own = [r for r in rows if r.name == name]
        assert [r["count"] for r in own] == sorted(r["count"] for r in own)
        assert all((b.tick - a.tick).total_seconds() % 1 == 0 for a, b in zip(own, own[1:]))
        assert own[0].value.decode() == f"{name} {own[0].tick:%Y-%m-%d %H:%M:%S}.{own[0].tick.microsecond // 1000:03d} {own[0]['count']}"


def test_relay_by_broker_time_equals_the_replay_after_restarts(spark, small_dir):
    from riverbed.plans.heartbeats import heartbeat_relay
    topic = read_table(spark, small_dir, "heartbeats")
    watch = read_table(spark, small_dir, "heartbeat_watch")
    cuts = topic.select(F.percentile_approx(F.unix_micros("timestamp"), [0.3, 0.7])).first()[0]
    us = F.unix_micros("timestamp")
    inbox, store = scratch_path(spark, "inbox"), scratch_path(spark, "store")
    # the last delivery brings the first one again
    for i, part in enumerate([us < cuts[0], (us >= cuts[0]) & (us < cuts[1]), (us >= cuts[1]) | (us < cuts[0])]):
        topic.where(part).write.parquet(f"{inbox}/d{i}")
        got = relay_by_broker_time(read_envelope_stream(spark, inbox), watch, f"{store}/reports", f"{store}/totals", f"{store}/ckpt")
    expected = heartbeat_relay(topic, watch)
    assert got.count() == expected.count() > 0 and got.exceptAll(expected).count() == 0
