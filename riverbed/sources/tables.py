"""Input tables stored as one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema,
                 max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read one table, a Parquet file or a folder of them, as a stream (``max_files_per_trigger`` files per batch,
    or as many as hold ``max_bytes_per_trigger`` if given).

    Spark streams a single file only if it is named by a pattern, here one that fits just its name.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    return (spark.readStream.schema(schema).option(*map(str, limit))
            .parquet(table_path(tables_dir, f"[{name[0]}]{name[1:]}")))
