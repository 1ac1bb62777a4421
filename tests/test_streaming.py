import datetime as dt
import json
import os

from pyspark.sql import functions as F

from riverbed.operators.aggregates import word_count
from riverbed.plans import person_events as pe
from riverbed.session import scratch_path
from riverbed.sources.topics import ENVELOPE_SCHEMA, read_envelope_stream
from riverbed.streaming.pv_uv import closed_windows, open_windows, window_counts
from riverbed.streaming.word_counts import stream_file_word_count, topic_word_count_history


def _envelopes(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_file_stream_word_count_equals_batch(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    texts = [["The cat, the hat.", "CAT"], ["", "hat hat café"], ["a_b don't"]]
    for i, lines in enumerate(texts):
        (folder / f"f{i}.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    stream = spark.readStream.option("maxFilesPerTrigger", "1").text(str(folder)).withColumnRenamed("value", "line")
    got = stream_file_word_count(spark, stream, scratch_path(spark, "out"), scratch_path(spark, "ckpt"))
    batch = word_count(spark.read.text(str(folder)).withColumnRenamed("value", "line"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    assert dict(map(tuple, got.collect()))["hat"] == 3


def test_windows_of_a_restarted_stream_equal_the_replay(spark, mid_dir):
    topic = pe.person_messages(spark, mid_dir)
    cuts = topic.select(F.percentile_approx(F.unix_micros("timestamp"), [0.3, 0.7])).first()[0]
    us = F.unix_micros("timestamp")
    inbox, store, ckpt = scratch_path(spark, "inbox"), scratch_path(spark, "store"), scratch_path(spark, "ckpt")
    closed = []
    # the last delivery brings the first one again
    for i, part in enumerate([us < cuts[0], (us >= cuts[0]) & (us < cuts[1]), (us >= cuts[1]) | (us < cuts[0])]):
        topic.where(part).write.parquet(f"{inbox}/d{i}")
        window_counts(read_envelope_stream(spark, inbox), store, ckpt)
        closed.append(closed_windows(spark, store).count())
    assert 0 < closed[0] < closed[1] < closed[2] and open_windows(spark, store).count() > 0
    got = closed_windows(spark, store).union(open_windows(spark, store))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, pe.pv_uv_tumbling(topic).collect()))


def test_streaming_top_items_equal_batch_ranking(spark, mid_dir):
    from riverbed.plans.item_views import daily_item_totals, view_messages
    from riverbed.operators.topn import group_top_n
    from riverbed.streaming.daily_counts import latest_ranking, top_items_stream
    views = view_messages(spark, mid_dir)
    # replay the topic in three deliveries cut by broker time, in order, with nothing late
    lo = views.select(F.percentile_approx(F.unix_micros("timestamp"), 0.33)).scalar()
    hi = views.select(F.percentile_approx(F.unix_micros("timestamp"), 0.66)).scalar()
    inbox, store, ckpt = scratch_path(spark, "inbox"), scratch_path(spark, "store"), scratch_path(spark, "ckpt")
    us = F.unix_micros("timestamp")
    for i, cond in enumerate([us < lo, (us >= lo) & (us < hi), us >= hi]):
        views.where(cond).write.parquet(f"{inbox}/d{i}")
    top_items_stream(read_envelope_stream(spark, inbox, max_files_per_trigger=1), 3, store, ckpt,
                     delay="100 days")
    got = sorted(tuple(r) for r in latest_ranking(spark, store).collect())
    totals = daily_item_totals(views)
    want = group_top_n(totals, ["day"], [F.col("views").desc(), F.col("item")], 3) \
        .select("day", F.col("rank").cast("int"), "item", "views")
    assert got == sorted(tuple(r) for r in want.collect())
