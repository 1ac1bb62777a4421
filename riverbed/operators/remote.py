"""Lookups against stores that cannot be scanned: concurrent calls per task, bounded and timed.

Prefer a join whenever the store can be read as a table. This operator is for the rest: the
distinct keys are dealt to tasks, each task calls the store with up to ``capacity`` calls at a
time, and the answers are joined back to the rows. A call that has not answered within
``timeout_seconds`` gives ``fallback``, so every row is still emitted.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.session import ship_package


class TimedCalls:
    """Calls ``fetch`` for many keys with at most ``capacity`` calls running.

    A running call cannot be interrupted, so one past its deadline gives ``fallback`` but counts as
    running until it ends. An error of ``fetch`` within its time is raised.
    """

    def __init__(self, fetch: Callable, capacity: int, timeout_seconds: float, fallback):
        self.fetch, self.capacity, self.timeout, self.fallback = fetch, capacity, timeout_seconds, fallback
        self.pool = cf.ThreadPoolExecutor(max_workers=capacity)
        self.running: set = set()

    def resolve(self, keys: list) -> dict:
        answers, waiting, deadlines = {}, list(reversed(keys)), {}
        while waiting or deadlines:
            self.running = {call for call in self.running if not call.done()}
            while waiting and len(self.running) < self.capacity:
                key = waiting.pop()
                call = self.pool.submit(self.fetch, key)
                self.running.add(call)
                deadlines[call] = (key, time.monotonic() + self.timeout)
            patience = max(0.0, min(d for _, d in deadlines.values()) - time.monotonic()) if deadlines else None
            cf.wait(set(deadlines) | self.running, timeout=patience, return_when=cf.FIRST_COMPLETED)
            now = time.monotonic()
            for call, (key, deadline) in list(deadlines.items()):
                if call.done() or deadline <= now:
                    answers[key] = call.result() if call.done() else self.fallback
                    del deadlines[call]
        return answers

    def close(self) -> None:
        self.pool.shutdown(wait=False, cancel_futures=True)


def lookup_remote(df: DataFrame, key: str, out: str, fetch: Callable, capacity: int = 10,
                  timeout_seconds: float = 5.0, fallback=None, out_type: T.DataType = T.StringType(),
                  num_partitions: int | None = None, near: Column | None = None) -> DataFrame:
    """Add ``out = fetch(key)`` to every row, with at most ``capacity`` calls running per task.

    Each distinct key is looked up once, however many rows carry it; a NULL key is not looked up and
    gives NULL. The keys are spread over ``num_partitions`` tasks (default: the shuffle partition
    count). An error of ``fetch`` fails the task, which Spark then tries again.

    ``near`` tells from the key where the store keeps it, such as its file or region. A task then
    looks up the keys of one place after another, so that ``fetch`` can hold on to what it has read
    there. Places are cut where that is needed to give all tasks about as many keys.
    """
    spark = df.sparkSession
    ship_package(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    if near is None:
        # dealt by a hash: Spark would take a repartition by the key itself for a repeat of distinct() and merge small partitions
        keys = keys.repartition(n, F.xxhash64(key))
    else:
        keys = keys.repartitionByRange(n, near, key).sortWithinPartitions(near)

    def run(batches):
        calls = TimedCalls(fetch, capacity, timeout_seconds, fallback)
        try:
            for pdf in batches:
                answers = calls.resolve(pdf[key].tolist())
                yield pdf.assign(**{out: [answers[k] for k in pdf[key]]})
        finally:
            calls.close()

    answers = keys.mapInPandas(run, T.StructType([df.schema[key], T.StructField(out, out_type)]))
    return df.join(answers, key, "left").select(*df.columns, out)
