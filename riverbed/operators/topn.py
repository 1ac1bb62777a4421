"""First-N and top-N, overall and per group.

Ranking filters such as ``row_number() <= n`` are planned by Spark as a group limit: every task keeps
at most ``n`` rows per group before the shuffle, so a hot group costs ``n`` rows per task there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order`` (a top-k, merged from per-task top-k)."""
    return (df.orderBy(*order) if order else df).limit(n)


def group_top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key group in ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def dense_top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose dense rank in ``order`` is at most ``n``: exact copies share a rank, so a caller
    can drop copies from the small result instead of deduplicating the whole input first."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)
