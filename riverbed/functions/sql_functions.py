"""Key-range lookups registered as SQL functions, for callers that write SQL.

``range_sum(id)`` is a scalar function and ``range_rows(id)`` a table function used with
``LATERAL``. The looked-up table is stored in key order as numbered blocks, and the functions are
plain SQL: the id gives its block number and the rows come from an equality join on it, so both work
for tables of any size. The number of blocks and of rows in each is about the square root of the
table's rows; only the first key of each block is held in the function.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.ranges import range_sum
from riverbed.operators.sequence import running_aggregate
from riverbed.session import scratch_path


def _text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _store_blocks(keyed: DataFrame, view: str) -> tuple[str, int]:
    """Store rows by ``row_key`` as blocks 1, 2, ... in ``view``.

    Returns SQL for the last block that starts before ``probe`` (at least 1), and the last block.
    """
    spark = keyed.sparkSession
    size = max(1, math.isqrt(keyed.count()))
    folder = scratch_path(spark, view)
    running_aggregate(keyed, ["row_key"], F.lit(1), "count", "_rank", inclusive=False) \
        .select((F.floor(F.col("_rank") / size) + 1).alias("_block"), *keyed.columns).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    blocks.createOrReplaceTempView(view)
    starts = [r.start for r in blocks.groupBy("_block").agg(F.min("row_key").alias("start")).orderBy("_block").collect()]
    listed = f"CAST(array({', '.join(map(_text_literal, starts))}) AS array<string>)"
    return f"greatest(1, size(filter({listed}, s -> s < probe)))", len(starts)


def register_range_sum(spark: SparkSession, keyed_values: DataFrame, stop: str, name: str = "range_sum") -> None:
    """Register ``name(id)``: the sum of the values over ``row_key`` in ``[id, stop)`` as a double.

    ``keyed_values`` is as for ``riverbed.operators.ranges.range_sum``; a NULL id gives NULL.
    """
    keys = keyed_values.where(F.col("row_key") < stop).select("row_key")
    block, _last = _store_blocks(range_sum(keys, keyed_values, stop, "row_key"), f"{name}_blocks")
    # the first key from the id on is in the id's block or starts the next one
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(probe STRING) RETURNS DOUBLE RETURN
        IF(probe IS NULL, NULL, coalesce((
            SELECT min_by(b.total, b.row_key)
            FROM (SELECT explode(sequence({block}, {block} + 1)) AS n) w JOIN {name}_blocks b ON b._block = w.n
            WHERE b.row_key >= probe), 0D))""")


def register_range_rows(spark: SparkSession, records: DataFrame, stop: str, name: str = "range_rows") -> None:
    """Register the table function ``name(id)``: every record with ``id <= row_key < stop``.

    ``records`` has ``row_key`` and other columns; the function returns all of them.
    """
    block, last = _store_blocks(records.where(F.col("row_key") < stop), f"{name}_blocks")
    returned = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema.fields)
    picked = ", ".join(f"b.`{c}`" for c in records.columns)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(probe STRING) RETURNS TABLE({returned}) RETURN
        SELECT {picked}
        FROM (SELECT explode(sequence({block}, greatest({last}, {block}))) AS n) w JOIN {name}_blocks b ON b._block = w.n
        WHERE b.row_key >= probe""")
