"""File sinks: one line per record, or delimited records without a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, mode: str = "errorifexists", num_files: int | None = None) -> None:
    """Write a single string column as text lines. ``num_files`` sets the writer count."""
    if len(df.columns) != 1:
        raise ValueError("write_text takes exactly one string column")
    out = df.select(F.col(df.columns[0]).cast("string"))
    if num_files:
        out = out.repartition(num_files)
    out.write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = " ", line_sep: str = "\n",
                    mode: str = "errorifexists", num_files: int | None = None) -> None:
    """Delimited records without a header (the word-count output uses a space)."""
    out = df.repartition(num_files) if num_files else df
    out.write.mode(mode).option("header", False).option("sep", sep).option("lineSep", line_sep) \
        .option("quote", "\u0000").csv(path)


def write_text_counted(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write text lines and return how many were written, observed on the write itself.

    The count is a metric of the write job (``DataFrame.observe``), so the input is read once.
    """
    obs = Observation("written")
    write_text(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, mode)
    return int(obs.get["rows"])
