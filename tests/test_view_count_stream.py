"""Running view counts as a stream, on rows made up for the test."""

import datetime as dt

from riverbed.sources.topics import ENVELOPE_SCHEMA, read_envelope_stream
from riverbed.streaming.view_counts import running_view_counts


def test_counts_go_on_after_a_restart(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 15, 0)  # an hour before the UTC+8 day ends
    deliveries = [
        [(0, 0, "2026/3/2 23:00:00,a"), (0, 1, "2026/3/2 23:00:01,a"), (0, 2, "junk")],
        # a redelivered copy, a view of the day before that is still open, one that closes it, and a late one
        [(0, 1, "2026/3/2 23:00:01,a"), (0, 3, "2026/3/2 23:59:59,a"), (0, 4, "2026/3/3 00:00:15,a"), (0, 5, "2026/3/2 23:59:59,a")],
        [(0, 6, "2026/3/2 23:59:59,b"), (0, 7, "2026/3/3 00:00:16,a")],
    ]
    for n, rows in enumerate(deliveries):
        messages = [(None, value.encode(), "t", partition, offset, start + dt.timedelta(seconds=offset)) for partition, offset, value in rows]
        spark.createDataFrame(messages, ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"inbox/{n}"))
        counts = running_view_counts(read_envelope_stream(spark, str(tmp_path / "inbox")), str(tmp_path / "updates"),
                                     str(tmp_path / "totals"), str(tmp_path / "checkpoint"))
    assert sorted((r.offset, r.day.day, r.item, r["count"]) for r in counts.collect()) == \
        [(0, 2, "a", 1), (1, 2, "a", 2), (3, 2, "a", 3), (4, 3, "a", 1), (7, 3, "a", 2)]
