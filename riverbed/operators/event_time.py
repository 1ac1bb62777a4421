"""Event-time rules applied to a replayed topic: watermarks, late rows, gaps and tick grids.

A streaming job sees messages in arrival order and keeps a watermark (greatest event time seen,
minus a delay); a row whose window has closed by then is dropped. These operators compute exactly
that outcome over a whole table, so a backfill gives what an uninterrupted stream would have
given. Arrival order is broker time, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.sequence import from_micros, micros, running_aggregate, running_aggregates
from riverbed.session import checkpoint_dir

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def window_end(event_time: str, window_seconds: int, offset_seconds: int = 0) -> Column:
    """End (epoch microseconds) of the window that holds a time; see ``drop_late`` for the windows."""
    width, seen = int(window_seconds) * 1_000_000, micros(event_time)
    return seen - F.pmod(seen + int(offset_seconds) * 1_000_000, F.lit(width)) + width


def _closing_arrivals(ends: DataFrame) -> DataFrame:
    """``_end, _closed``: the earliest arrival ``_at`` among window ends from ``_end`` on.

    The ends are range-partitioned into blocks. Each block looks back from its own last end, and one
    row per block carries the earliest arrival of all later blocks.
    """
    checkpoint_dir(ends.sparkSession)
    placed = ends.repartitionByRange("_end").withColumn("_block", F.spark_partition_id()).checkpoint()
    from_here = lambda window, last: window.rowsBetween(Window.unboundedPreceding, last)
    later = from_here(Window.partitionBy(F.lit(0)).orderBy(F.desc("_block")), -1)
    carried = placed.groupBy("_block").agg(F.min("_at").alias("_at")).select("_block", F.min("_at").over(later).alias("_later"))
    own = from_here(Window.partitionBy("_block").orderBy(F.desc("_end")), Window.currentRow)
    return (placed.withColumn("_own", F.min("_at").over(own)).join(carried, "_block")
            .select("_end", F.least("_own", "_later").alias("_closed")))


def drop_late(df: DataFrame, event_time: str, window_seconds: int, delay_seconds: int, offset_seconds: int = 0,
              order: list = ARRIVAL_ORDER) -> DataFrame:
    """Keep rows whose window is still open when they arrive (window end after the watermark).

    Windows are ``window_seconds`` long and start at multiples of that length since the epoch, moved
    earlier by ``offset_seconds`` (8 hours for days at UTC+8). A window closes for good with the first
    arrival whose event time is at least its end plus the delay, so the rows reduce to one closing
    arrival per window, and a row is late when it arrives after that of its own window. Repeated
    copies of a row do not matter, so deduplicate afterwards. Rows without an event time are kept.
    """
    arrival = F.struct(*order)
    own_end = window_end(event_time, window_seconds, offset_seconds)
    # the latest window end that this row's event time moves the watermark past
    closes = window_end(F.col(event_time) - F.make_dt_interval(secs=F.lit(delay_seconds)), window_seconds, offset_seconds) \
        - int(window_seconds) * 1_000_000
    reached = df.where(F.col(event_time).isNotNull()).groupBy(own_end.alias("_own"), closes.alias("_closes")) \
        .agg(F.min(arrival).alias("_at"))
    ends = reached.select(F.explode(F.array(
        F.struct(F.col("_own").alias("_end"), F.when(F.lit(False), F.col("_at")).alias("_at")),
        F.struct(F.col("_closes").alias("_end"), F.col("_at")))).alias("_e")).select("_e.*")
    closed = _closing_arrivals(ends.groupBy("_end").agg(F.min("_at").alias("_at")))
    marked = df.withColumn("_end", own_end).join(closed, "_end", "left")
    return marked.where(F.col("_closed").isNull() | (arrival <= F.col("_closed"))).select(*df.columns)


def silences(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Per key, every moment after which no message follows within ``gap_seconds``.

    Messages at equal times count together. Returns ``key, last_seen, fires_at, count`` where
    ``count`` is the key's lifetime number of messages up to ``last_seen``. One ordered pass gives
    each distinct time the previous time and the count before it, so a gap is reported from the
    message that ends it; each key's final silence comes from a plain per-key aggregate.
    """
    per_time = df.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n")).withColumn("_us", micros(ts))
    scanned = running_aggregates(per_time, [ts], [("_us", "max", "_prev_us", False),
                                                  ("_n", "sum", "_before", False)], keys=[key])
    gap_us = int(gap_seconds) * 1_000_000
    inner = scanned.where(F.col("_prev_us").isNotNull() & ((F.col("_us") - F.col("_prev_us")) > gap_us)) \
        .select(key, from_micros(F.col("_prev_us")).alias("last_seen"), F.col("_before").alias("count"))
    final = per_time.groupBy(key).agg(F.max(ts).alias("last_seen"), F.sum("_n").alias("count"))
    both = inner.unionByName(final)
    return both.select(key, "last_seen",
                       (F.col("last_seen") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")).alias("fires_at"),
                       F.col("count").cast("bigint").alias("count"))


def tick_totals(df: DataFrame, key: str, ts: str, watch: DataFrame, first_offset_ms: int, period_ms: int) -> DataFrame:
    """Running message totals of watched keys on a tick grid, including ticks with no new messages.

    Ticks are ``s + first_offset + k * period`` up to ``e`` (the first and last message times of the
    whole input). Each watched key reports at every tick at or after its first message. ``watch``
    is a small table of keys (one column named like ``key``).
    """
    p_us, o_us = int(period_ms) * 1000, int(first_offset_ms) * 1000
    # first and last message times are scalar subqueries; the watch list is small by construction
    first_us, last_us = df.agg(F.min(micros(ts))).scalar(), df.agg(F.max(micros(ts))).scalar()
    watched = df.join(F.broadcast(watch.select(key).distinct()), key) \
        .withColumn("_s", first_us).withColumn("_e", last_us)
    tick_of = F.greatest(F.lit(0), F.ceil((micros(ts) - F.col("_s") - o_us) / F.lit(p_us))).cast("bigint")
    per_tick = watched.groupBy(key, tick_of.alias("_k")).agg(F.count(F.lit(1)).alias("_n"), F.first("_s").alias("_s"),
                                                           F.first("_e").alias("_e"))
    last_k = F.floor((F.col("_e") - F.col("_s") - o_us) / F.lit(p_us)).cast("bigint")
    firsts = per_tick.groupBy(key).agg(F.min("_k").alias("_k0"), F.first("_s").alias("_s"), F.first("_e").alias("_e")) \
        .where(F.col("_k0") <= last_k)
    grid = firsts.select(key, "_s", F.explode(F.sequence(F.col("_k0"), last_k)).alias("_k"))
    filled = grid.join(per_tick.select(key, "_k", "_n"), [key, "_k"], "left").fillna(0, ["_n"])
    totals = running_aggregate(filled, ["_k"], "_n", "sum", "count", keys=[key])
    tick = from_micros(F.col("_s") + F.lit(o_us) + F.col("_k") * F.lit(p_us))
    return totals.select(key, tick.alias("tick"), "count")
