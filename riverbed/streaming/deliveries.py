"""Messages that a restarted consumer delivers again, recognised in a stream by their offsets.

Spark's own deduplication remembers every message for good, or forgets old ones. Here a block of
offsets is one key whose state is a compressed bitmap, about a dozen bytes once all its offsets
have come. However late a copy comes, it is recognised, and a busy partition is spread over tasks.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Offsets that share a state.
BLOCK = 1 << 14


def prepare_state(spark: SparkSession, module: str) -> None:
    """Let streams of this session keep keyed state, and send the code of ``module`` along with them.

    Workers of stateful streams don't see packages that were added to the session, so the classes of
    the module travel by value.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    cloudpickle.register_pickle_by_value(sys.modules[module])


class SeenOffsets(StatefulProcessor):
    """Hands on the rows of one block whose offsets have not come before."""

    def __init__(self, columns: list[str], reduce: Callable[[pd.DataFrame], pd.DataFrame] | None):
        self.columns, self.reduce = columns, reduce

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", T.StructType([T.StructField("bits", T.BinaryType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BLOCK, bool)
        if self.seen.exists():
            seen = np.unpackbits(np.frombuffer(zlib.decompress(self.seen.get()[0]), np.uint8)).astype(bool)
        for frame in rows:
            place = frame["offset"].to_numpy() % BLOCK
            fresh = ~seen[place] & ~pd.Series(place).duplicated().to_numpy()
            seen[place] = True
            if fresh.any():
                kept = frame.loc[fresh, self.columns]
                yield kept if self.reduce is None else self.reduce(kept)
        self.seen.update((zlib.compress(np.packbits(seen).tobytes()),))

    def close(self) -> None:
        pass


def first_deliveries(messages: DataFrame, reduce: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                     schema: T.StructType | None = None) -> DataFrame:
    """Each message of a stream once, by ``topic``, ``partition`` and ``offset``.

    ``reduce`` may shrink the rows that one task keeps before they are shuffled on, for example to
    counts; ``schema`` tells what it returns. Call this before rows are filtered: blocks whose
    offsets all come take least room.
    """
    prepare_state(messages.sparkSession, __name__)
    block = F.floor(F.col("offset") / BLOCK).alias("_block")
    return (messages.select("*", block).groupBy("topic", "partition", "_block")
            .transformWithStateInPandas(SeenOffsets(messages.columns, reduce), schema or messages.schema, "Append", "None"))
