"""Streaming jobs that read an input table as a finite stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.plans.text_jobs import BATCH_WORD_COUNT_SQL
from riverbed.session import scratch_path
from riverbed.sources.tables import table_stream
from riverbed.streaming.word_counts import stream_file_word_count

TEXT_LINES_SCHEMA = "path string, line_no bigint, line string"
# Every micro-batch starts a task for each part of the counts, so a batch takes many small files at once.
BATCH_BYTES = 64 << 20

# Final running counts equal the batch word counts.
STREAM_FILE_WORD_COUNT_SQL = BATCH_WORD_COUNT_SQL


def stream_file_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table_stream(spark, tables_dir, "text_lines", TEXT_LINES_SCHEMA, max_bytes_per_trigger=BATCH_BYTES)
    return stream_file_word_count(spark, lines, scratch_path(spark, "word_updates"),
                                  scratch_path(spark, "word_updates_ckpt"))
