"""Running word counts over a stream of lines, with every count update written out.

Counting is Spark's stateful streaming aggregation in update mode: each micro-batch emits the
words whose totals changed, with their new totals. The per-record form of the same counts (one
update per input line) is the ordered running count in ``operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.aggregates import word_count
from riverbed.sinks.tables import replace_batch
from riverbed.streaming.runner import run_available


def write_count_updates_as_text(counts: DataFrame, out_dir: str, checkpoint: str, timeout_seconds: float | None = None):
    """Write each batch's count updates as ``word n`` text lines under ``out_dir/batch_id=<id>``.

    A replayed batch overwrites its own folder, so the text sink stays exactly-once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.format_string("%s %d", "word", "n").alias("value")) \
            .write.mode("overwrite").text(f"{out_dir}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    return run_available(writer, timeout_seconds)


def final_counts_from_text(spark: SparkSession, out_dir: str) -> DataFrame:
    """The greatest count written for each word: its total once the input is consumed."""
    lines = spark.read.text(out_dir)
    word = F.regexp_extract("value", r"^(\S+) ([0-9]+)$", 1)
    n = F.regexp_extract("value", r"^(\S+) ([0-9]+)$", 2).cast("bigint")
    return lines.select(word.alias("word"), n.alias("n")).groupBy("word").agg(F.max("n").alias("n"))


def stream_file_word_count(spark: SparkSession, lines_stream: DataFrame, out_dir: str, checkpoint: str,
                           line_col: str = "line") -> DataFrame:
    """Consume a finite stream of lines, write every count update, return the final counts."""
    write_count_updates_as_text(word_count(lines_stream, line_col), out_dir, checkpoint)
    return final_counts_from_text(spark, out_dir)


def append_count_history(counts: DataFrame, table: str, checkpoint: str, timeout_seconds: float | None = None):
    """Append every count update as ``word, counts, appendtime, batch_id`` to a catalog table.

    ``appendtime`` is the write time as 'yyyy-MM-dd HH:mm:ss' (24-hour clock). A batch that runs again
    after a stop replaces its own rows, so none are lost or repeated.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch.select("word", F.col("n").alias("counts"),
                                   F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("appendtime")), table, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    return run_available(writer, timeout_seconds)


def topic_word_count_history(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Running word counts of text messages appended to a history table; returns the greatest count per word."""
    lines = messages.select(F.col("value").cast("string").alias("line"))
    append_count_history(word_count(lines), table, checkpoint)
    return spark.table(table).groupBy("word").agg(F.max("counts").cast("bigint").alias("counts"))
