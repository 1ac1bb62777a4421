"""Membership tests against small files shipped to every task with ``SparkContext.addFile``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf

_LOADED: dict[str, frozenset] = {}


def _load(file_name: str) -> frozenset:
    """Read a shipped word list once per Python worker: trimmed, lower-cased, blank lines skipped."""
    if file_name not in _LOADED:
        from pyspark import SparkFiles
        with open(SparkFiles.get(file_name), encoding="utf-8") as fh:
            _LOADED[file_name] = frozenset(w.strip().lower() for w in fh if w.strip())
    return _LOADED[file_name]


def listed_in_side_file(file_name: str):
    """A vectorized UDF: is each value in the shipped word list?"""
    @pandas_udf("boolean")
    def listed(words: pd.Series) -> pd.Series:
        return words.isin(_load(file_name))
    return listed
