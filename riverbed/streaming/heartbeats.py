"""Heartbeat reports on a wall-clock grid and silences by broker time, as stateful streams."""

from __future__ import annotations

import datetime as dt
import time
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from riverbed.operators.messages import decode_heartbeats
from riverbed.operators.sequence import from_micros, running_aggregate
from riverbed.sinks.topics import publish, publish_stream
from riverbed.streaming.deliveries import first_deliveries, prepare_state
from riverbed.streaming.runner import run_available

REPORT_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("tick", T.TimestampType()),
                              T.StructField("count", T.LongType())])
COUNT_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])


def _per_name(beats: pd.DataFrame) -> pd.DataFrame:
    """Number of valid beats per watched name; those of other names count under no name."""
    counts = beats.loc[beats["valid"], "name"].value_counts(dropna=False)
    return pd.DataFrame({"name": counts.index.astype(object), "n": counts.to_numpy("int64")})


class TickingCounter(StatefulProcessor):
    """Counts per name, reported together on one repeating processing-time timer.

    The first valid message of any name starts the clock. Ticks missed while the stream was down or
    busy are skipped; the grid stays.
    """

    def __init__(self, first_ms: int, period_ms: int):
        self.first_ms, self.period_ms = first_ms, period_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getMapState("counts", T.StructType([T.StructField("name", T.StringType())]),
                                         T.StructType([T.StructField("n", T.LongType())]))
        self.started = handle.getValueState("started", T.StructType([T.StructField("ms", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for name, n in frame.groupby("name")["n"].sum().items():
                before = self.counts.getValue((name,))[0] if self.counts.containsKey((name,)) else 0
                self.counts.updateValue((name,), (before + int(n),))
        if not self.started.exists():
            now = timerValues.getCurrentProcessingTimeInMs()
            self.started.update((now,))
            self.handle.registerTimer(now + self.first_ms)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due, now = expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentProcessingTimeInMs()
        missed = max(0, now - due) // self.period_ms
        self.handle.registerTimer(due + (missed + 1) * self.period_ms)
        tick = pd.Timestamp(dt.datetime.fromtimestamp((due + missed * self.period_ms) / 1000, dt.timezone.utc).replace(tzinfo=None))
        found = [(name[0], tick, n[0]) for name, n in self.counts.iterator()]
        if found:
            yield pd.DataFrame(found, columns=["name", "tick", "count"])

    def close(self) -> None:
        pass


def heartbeat_reports(messages: DataFrame, watch: list[str], first_ms: int = 500, period_ms: int = 5000) -> DataFrame:
    """A stream of ``name, tick, count``: every watched name seen so far with its number of valid beats.

    Reports go out ``first_ms`` after the first valid message arrives and every ``period_ms`` after
    that, also while nothing arrives. Each message counts once, however often it is delivered. The
    watch list is short, and beats are counted per name before they meet, so one task can report.
    """
    prepare_state(messages.sparkSession, __name__)
    beats = decode_heartbeats(messages, keep=("topic", "partition", "offset"))
    watched = F.when(F.col("name").isin(list(watch)), F.col("name"))
    counts = first_deliveries(beats.select("topic", "partition", "offset", F.coalesce("valid", F.lit(False)).alias("valid"),
                                           watched.alias("name")), _per_name, COUNT_SCHEMA)
    return counts.withColumn("clock", F.lit(0)).groupBy("clock").transformWithStateInPandas(
        TickingCounter(first_ms, period_ms), REPORT_SCHEMA, "Append", "ProcessingTime")


def _report_text() -> Column:
    return F.concat_ws(" ", "name", F.date_format("tick", "yyyy-MM-dd HH:mm:ss.SSS"), F.col("count").cast("string"))


def publish_reports(reports: DataFrame, topic: str, checkpoint: str, every: str = "1 second") -> StreamingQuery:
    """Start the reports as messages ``<name> <tick> <count>`` of an output topic, with a checkpoint at every trigger.

    The number of reports in each batch shows in the query's progress as ``observedMetrics``.
    """
    rows = reports.select(F.col("name").cast("binary").alias("key"), _report_text().cast("binary").alias("value"), "name", "tick", "count")
    return publish_stream(rows.observe("reports", F.count(F.lit(1)).alias("n")), topic, checkpoint).trigger(processingTime=every).start()


def run_until_reported(query: StreamingQuery, poll_seconds: float = 0.2) -> None:
    """Wait until all input has been read and a later batch has sent reports, then stop the query."""
    read = reported = -1
    try:
        while query.isActive and not (0 <= read < reported):
            time.sleep(poll_seconds)
            for progress in query.recentProgress:
                batch, sent = progress["batchId"], progress["observedMetrics"].get("reports")
                if progress["numInputRows"]:
                    read = max(read, batch)
                if sent and sent["n"]:
                    reported = max(reported, batch)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


SILENCE_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("last_seen", T.TimestampType()),
                               T.StructField("fires_at", T.TimestampType()), T.StructField("count", T.LongType())])


#: Beats of a watched name so far. The row without a name holds the first and last message time of any name.
TOTALS_SCHEMA = "name string, beats bigint, start_us bigint, latest_us bigint"


def relay_by_broker_time(messages: DataFrame, watch: DataFrame, topic: str, totals: str, checkpoint: str,
                         first_ms: int = 500, period_ms: int = 5000) -> DataFrame:
    """Publish watched names' running totals on a grid of broker time; returns ``name, tick, count`` of all reports.

    Reads all waiting messages of a stream, whose micro-batches must follow broker time. Ticks start
    ``first_ms`` after the first valid message; a name reports at every tick from its first message on,
    also when it sends nothing. Each message counts once. A batch takes up the totals of the one
    before it and replaces its own files when it runs again. ``watch`` is a short list of names.
    """
    spark = messages.sparkSession
    first_us, period_us = first_ms * 1000, period_ms * 1000
    slot = lambda batch_id: f"{totals}/slot={batch_id % 2}"

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("us", F.unix_micros("timestamp")).persist()
        before = spark.read.schema(TOTALS_SCHEMA).parquet(slot(batch_id - 1)) if batch_id else spark.createDataFrame([], TOTALS_SCHEMA)
        clock = before.where("name IS NULL").first()
        times = [*batch.agg(F.min("us"), F.max("us")).first(), *(clock[2:] if clock else ())]
        times = [t for t in times if t is not None]
        start, latest = (clock.start_us if clock and clock.start_us is not None else min(times), max(times)) if times else (0, 0)
        last_tick = lambda time: (time - start - first_us) // period_us
        due, done = last_tick(latest) if times else -1, last_tick(clock.latest_us) if clock and clock.latest_us is not None else -1
        watched = batch.join(F.broadcast(watch.select("name").distinct()), "name")
        tick = F.greatest(F.lit(done + 1), F.ceil((F.col("us") - start - first_us) / F.lit(period_us))).cast("bigint")
        # earlier beats count from the first tick that is still to come
        held = before.where("name IS NOT NULL").select("name", F.lit(done + 1).cast("bigint").alias("k"), F.col("beats").alias("n"))
        per_tick = (watched.groupBy("name", tick.alias("k")).agg(F.count("*").alias("n")).union(held)
                    .groupBy("name", "k").agg(F.sum("n").alias("n")))
        grid = (per_tick.groupBy("name").agg(F.min("k").alias("from")).where(F.col("from") <= due)
                .select("name", F.explode(F.sequence("from", F.lit(due).cast("bigint"))).alias("k")))
        counted = running_aggregate(grid.join(per_tick, ["name", "k"], "left"), ["k"], "n", "sum", "count", keys=["name"])
        reports = counted.select("name", from_micros(F.lit(start + first_us) + F.col("k") * period_us).alias("tick"), "count")
        publish(reports, _report_text(), key=F.col("name"), keep=["name", "tick", "count"], folder=f"{topic}/batch_id={batch_id}", mode="overwrite")
        row = (None, None, start, latest) if times else (None, None, None, None)
        (spark.createDataFrame([row], TOTALS_SCHEMA)
         .unionByName(per_tick.groupBy("name").agg(F.sum("n").alias("beats")), allowMissingColumns=True)
         .write.mode("overwrite").parquet(slot(batch_id)))
        batch.unpersist()

    beats = first_deliveries(decode_heartbeats(messages)).where("valid").select("name", "timestamp")
    run_available(beats.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))
    return spark.read.parquet(topic).select("name", "tick", "count")


def _runs(spans: np.ndarray, gap_ms: int) -> np.ndarray:
    """Merge ``first, last, messages`` rows that lie at most ``gap_ms`` apart, in order of time."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    starts = np.flatnonzero(np.append(True, spans[1:, 0] - reach[:-1] > gap_ms))
    return np.stack([spans[starts, 0], np.maximum.reduceat(spans[:, 1], starts), np.add.reduceat(spans[:, 2], starts)], axis=1)


class SilenceWatcher(StatefulProcessor):
    """Lifetime count per key and an event-time timer ``gap_ms`` after the key's latest message.

    Gaps inside one micro-batch, or between the previous batch and this one, are reported
    directly; the timer reports the silence after the last message once the watermark passes it.
    The state remembers that, so that the message which ends the silence does not report it again.
    Messages come in pieces and only the runs between silences are held.
    """

    def __init__(self, gap_ms: int):
        self.gap_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("seen", T.StructType([
            T.StructField("n", T.LongType()), T.StructField("last_ms", T.LongType()), T.StructField("reported", T.BooleanType())]))

    def _row(self, key, last_ms: int, n: int) -> dict:
        last = pd.Timestamp(last_ms, unit="ms")
        return {"name": key[0], "last_seen": last, "fires_at": last + pd.Timedelta(milliseconds=self.gap_ms),
                "count": n}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        runs = np.empty((0, 3), np.int64)
        for frame in rows:
            times = frame["event_ms"].to_numpy("int64")
            runs = _runs(np.concatenate([runs, np.stack([times, times, np.ones_like(times)], axis=1)]), self.gap_ms)
        n, last_ms, reported = self.state.get() if self.state.exists() else (0, None, True)
        out = []
        for first, last, count in runs.tolist():
            if not reported and first - last_ms > self.gap_ms:
                out.append(self._row(key, last_ms, n))
            # a message from before a reported silence counts, but does not end it
            if last_ms is None or last > last_ms:
                last_ms, reported = last, False
            n += count
        for old in self.handle.listTimers():
            self.handle.deleteTimer(old)
        if not reported:
            self.handle.registerTimer(last_ms + self.gap_ms)
        self.state.update((n, last_ms, reported))
        if out:
            yield pd.DataFrame(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        n, last_ms, reported = self.state.get()
        if not reported:
            self.state.update((n, last_ms, True))
            yield pd.DataFrame([self._row(key, last_ms, n)])

    def close(self) -> None:
        pass


def silence_reports(messages: DataFrame, gap_seconds: int = 60, delay: str = "10 seconds") -> DataFrame:
    """A stream of ``(name, last_seen, fires_at, count)`` whenever a name has been silent for more
    than ``gap_seconds`` of broker time; the count is the name's lifetime total and never resets.

    Each message counts once, however often it is delivered, and each silence is reported once.
    """
    prepare_state(messages.sparkSession, __name__)
    beats = first_deliveries(decode_heartbeats(messages)).where("valid") \
        .withWatermark("timestamp", delay) \
        .select("name", "timestamp", (F.unix_micros("timestamp") / 1000).cast("long").alias("event_ms"))
    return beats.groupBy("name").transformWithStateInPandas(
        statefulProcessor=SilenceWatcher(gap_seconds * 1000), outputStructType=SILENCE_SCHEMA,
        outputMode="Append", timeMode="EventTime")
