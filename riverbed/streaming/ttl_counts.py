"""Running view counts per (day, item) whose state expires after a quiet period, as a stream.

The count lives in keyed value state with a processing-time TTL; every write renews it, so a key
that gets no view for ``ttl_ms`` starts again from one. Each view gets its own output row, counted
in arrival order (broker time, partition, offset) within its micro-batch. Expiry is checked
between micro-batches; the batch replay ``plans.item_views.item_count_ttl`` applies the same rule
to every gap exactly.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from riverbed.operators.messages import decode_item_views
from riverbed.streaming.deliveries import first_deliveries, prepare_state

OUTPUT_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                              T.StructField("day", T.DateType()), T.StructField("item", T.StringType()),
                              T.StructField("count", T.LongType())])


class ExpiringCounter(StatefulProcessor):
    """Per-key running count with one output row per input row; ``ttl_ms=None`` never expires."""

    def __init__(self, ttl_ms: int | None):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = T.StructType([T.StructField("n", T.LongType())])
        self.count = handle.getValueState("count", schema, self.ttl_ms) if self.ttl_ms else \
            handle.getValueState("count", schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        views = pd.concat(list(rows), ignore_index=True).sort_values(["timestamp", "partition", "offset"])
        base = self.count.get()[0] if self.count.exists() else 0
        counts = base + np.arange(1, len(views) + 1, dtype="int64")
        self.count.update((int(counts[-1]),))
        yield pd.DataFrame({"partition": views["partition"].astype("int32").to_numpy(),
                            "offset": views["offset"].astype("int64").to_numpy(),
                            "day": views["day"].to_numpy(), "item": views["item"].to_numpy(), "count": counts})

    def close(self) -> None:
        pass


def expiring_item_counts(messages: DataFrame, ttl_ms: int | None = 6 * 3600 * 1000) -> DataFrame:
    """One row per valid view, delivered copies aside, with its (day, item) count; state expires after ``ttl_ms`` of
    processing time without a view (never when ``ttl_ms`` is None)."""
    prepare_state(messages.sparkSession, __name__)
    views = first_deliveries(decode_item_views(messages)).where("valid").select("partition", "offset", "timestamp", "day", "item")
    return views.groupBy("day", "item").transformWithStateInPandas(
        statefulProcessor=ExpiringCounter(ttl_ms), outputStructType=OUTPUT_SCHEMA,
        outputMode="Append", timeMode="ProcessingTime")


def per_view_item_counts(messages: DataFrame) -> DataFrame:
    """The new (day, item) count for every view as it arrives (per-record output), never expiring."""
    return expiring_item_counts(messages, ttl_ms=None)
