"""Running totals over an order, computed in range-partitioned blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import checkpoint_dir


def running_total(rows: DataFrame, groups: list[str], order: list[str], value, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group (0 for the first).

    A plain SQL window would put a whole group into one task. Here the rows are range-partitioned on
    (group, order), each block sums its own rows, and a table of block totals (at most one row per
    block and group that meet) carries the sums forward. Rows that tie in ``order`` follow in any
    sequence; null groups form a group of their own. ``value`` is a whole-number column or
    expression. ``rows`` should hold narrow columns only, because it is checkpointed.
    """
    checkpoint_dir(rows.sparkSession)
    columns = rows.columns
    group = F.struct(*[F.col(c) for c in groups]) if groups else F.struct(F.lit(0).alias("all"))
    placed = (rows.withColumn("_value", F.lit(value).cast("long") if isinstance(value, int) else value.cast("long"))
              .repartitionByRange(*groups, *order)
              .withColumn("_block", F.spark_partition_id())
              .withColumn("_group", group)
              .checkpoint())
    earlier_blocks = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("_block", "_group").agg(F.sum("_value").alias("_sum"))
               .withColumn("_carried", F.coalesce(F.sum("_sum").over(earlier_blocks), F.lit(0)))
               .drop("_sum"))
    in_block = Window.partitionBy("_block", "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("_before", F.sum("_value").over(in_block) - F.col("_value"))
            .join(carried, ["_block", "_group"])
            .select(*columns, (F.col("_before") + F.col("_carried")).alias(name)))
