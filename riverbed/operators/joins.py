"""Joins that mark a missing side with a filler value, and lookups with a default.

The filler marks a missing *row*: a matched row whose value is NULL keeps its NULL. Each side gets
a match marker column, so the test is on the marker and never on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_with_fill(left: DataFrame, right: DataFrame, key: str, how: str, fill: str = "-") -> DataFrame:
    """Equi-join on ``key`` (``inner``, ``left``, ``right`` or ``full``); every non-key column of a
    missing side becomes ``fill``. For a full join the key comes from whichever side exists."""
    lm = left.withColumn("_left_hit", F.lit(True)).alias("l")
    rm = right.withColumn("_right_hit", F.lit(True)).alias("r")
    joined = lm.join(rm, F.col(f"l.{key}") == F.col(f"r.{key}"), how)
    out = [F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key) if how == "full"
           else (F.col(f"r.{key}") if how == "right" else F.col(f"l.{key}")).alias(key)]
    for c in left.columns:
        if c != key:
            out.append(F.when(F.col("l._left_hit").isNull(), F.lit(fill)).otherwise(F.col(f"l.{c}")).alias(c))
    for c in right.columns:
        if c != key:
            out.append(F.when(F.col("r._right_hit").isNull(), F.lit(fill)).otherwise(F.col(f"r.{c}")).alias(c))
    return joined.select(*out)


def lookup_default(df: DataFrame, dim: DataFrame, key: str, value: str, default: str,
                   matched: str = "matched") -> DataFrame:
    """Add ``value`` from a dimension by ``key``, or ``default`` when no dimension row matches.

    The dimension is first reduced to one row per key (any of its values), so a duplicated key
    cannot multiply the input rows.
    """
    one = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(value).alias("_dim_value"),
                                                             F.max(F.lit(True)).alias("_dim_hit"))
    joined = df.join(one, key, "left")
    hit = F.coalesce(F.col("_dim_hit"), F.lit(False))
    return joined.withColumn(matched, hit) \
        .withColumn(value, F.when(hit, F.col("_dim_value")).otherwise(F.lit(default))) \
        .drop("_dim_value", "_dim_hit")
