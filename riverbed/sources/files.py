"""Text and delimited file sources, batch and stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder (column ``value``)."""
    return spark.read.text(path)


def scan_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files of a folder as a stream of lines; run it with ``availableNow`` for a finite pass."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False,
             sep: str = ",") -> DataFrame:
    """Delimited files with an explicit schema (never inferred); a header line is skipped if present."""
    return spark.read.schema(schema).option("header", header).option("sep", sep).csv(path)
