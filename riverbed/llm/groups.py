"""Walk through the groups of a sorted partition without holding more than one group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def each_group(frames: Iterator[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of each run of equal ``key`` values; a run may span several frames."""
    held: list[dict[str, np.ndarray]] = []
    for frame in frames:
        columns = {c: frame[c].to_numpy() for c in frame.columns}
        keys = columns[key]
        if not len(keys):
            continue
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            piece = {c: v[start:end] for c, v in columns.items()}
            if held and held[-1][key][0] != piece[key][0]:
                yield _joined(held)
                held = []
            held.append(piece)
    if held:
        yield _joined(held)


def _joined(pieces: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return pieces[0] if len(pieces) == 1 else {c: np.concatenate([p[c] for p in pieces]) for c in pieces[0]}


def map_groups(rows: DataFrame, key: str, function: Callable[[dict[str, np.ndarray]], dict | None],
               schema: str, batch_rows: int = 20_000) -> DataFrame:
    """Apply ``function`` to the columns of each group of ``key`` and gather the columns it returns.

    Unlike ``groupBy().applyInPandas`` this makes no data frame per group, which matters where most
    of many groups hold two or three rows. Groups must fit into a task.
    """
    def run(frames):
        gathered, size = [], 0
        for group in each_group(frames, key):
            result = function(group)
            if result is None:
                continue
            gathered.append(result)
            size += len(next(iter(result.values())))
            if size >= batch_rows:
                yield pd.DataFrame(_joined(gathered))
                gathered, size = [], 0
        if gathered:
            yield pd.DataFrame(_joined(gathered))

    return rows.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)
