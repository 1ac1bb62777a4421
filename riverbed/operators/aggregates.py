"""Aggregations: word counts, grouped reductions, distinct rows, counts and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riverbed.functions.text import NON_WORD, word_array


def word_count(df: DataFrame, line: str = "line", pattern: str = NON_WORD) -> DataFrame:
    """Tokenize and count: one row ``(word, n)`` per distinct word.

    Counting is a partial (map-side) aggregate before the shuffle on ``word``, so a very frequent
    word costs one row per task in the shuffle, not one row per occurrence.
    """
    return (df.select(F.explode(word_array(line, pattern)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def group_reduce(df: DataFrame, keys: list[str], aggs: dict[str, str]) -> DataFrame:
    """Group by keys and reduce named columns, e.g. ``{"n_chars": "sum"}``."""
    return df.groupBy(*keys).agg(*[getattr(F, fn)(c).alias(c) for c, fn in aggs.items()])


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def count_rows(df: DataFrame, where: str | Column | None = None) -> DataFrame:
    """One row ``n``: the number of rows matching an optional predicate."""
    picked = df.where(where) if where is not None else df
    return picked.agg(F.count(F.lit(1)).alias("n"))


def observe_count(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Pass rows through and count them as a metric of whatever action runs next."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def running_sum(df: DataFrame, key: str, value: str, order: list[str], out: str = "running") -> DataFrame:
    """The key's new total after every row, in ``order`` (batch form of a per-record running count)."""
    from riverbed.operators.sequence import running_aggregate
    return running_aggregate(df, order, value, "sum", out, keys=[key])
