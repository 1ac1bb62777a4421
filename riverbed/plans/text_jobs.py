"""Jobs over text files read line by line (table ``text_lines``: path, line_no, line).

Words are the lower-cased line split at every character that is not an ASCII letter, digit or
underscore, with empty pieces dropped ('Café' gives 'caf', "don't" gives 'don' and 't').
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.text import format_record, split_dropping_trailing
from riverbed.operators.aggregates import word_count
from riverbed.operators.extensions import map_with_resource
from riverbed.session import scratch_path, ship_package
from riverbed.sinks.files import write_delimited, write_text, write_text_counted
from riverbed.sources.tables import read_table

WORDS_SQL = """
SELECT word FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines
) WHERE word <> ''
"""

# Word counts over every text line.
BATCH_WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM ({WORDS_SQL}) GROUP BY word"

# Word counts rendered as report lines.
WORD_FREQ_REPORT_SQL = f"""
SELECT word, count(*)::BIGINT AS freq, 'Word=' || word || ' freq=' || count(*)::VARCHAR AS line
FROM ({WORDS_SQL}) GROUP BY word
"""

# Number of text lines written.
COUNTED_TEXT_WRITE_SQL = "SELECT count(*)::BIGINT AS rows_written FROM text_lines"

# The 20 most frequent words, ties broken by word.
TOP_WORDS_SQL = f"""
SELECT rank, word, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word) ::INTEGER AS rank, word, n
  FROM (SELECT word, count(*)::BIGINT AS n FROM ({WORDS_SQL}) GROUP BY word)
) WHERE rank <= 20
"""

# Comma-separated items of every line, trailing empty items dropped.
TEXT_COMMA_SPLIT_SQL = """
WITH t AS (
  SELECT path, line_no, line, regexp_replace(line, ',+$', '') AS stripped FROM text_lines
), arr AS (
  SELECT path, line_no,
         CASE WHEN strpos(line, ',') = 0 THEN [line]
              WHEN stripped = '' THEN []::VARCHAR[]
              ELSE string_split(stripped, ',') END AS items
  FROM t
)
SELECT path, line_no, (i - 1)::INTEGER AS pos, items[i] AS item
FROM arr, range(1, len(items) + 1) r(i)
"""

# Every line passes through unchanged.
RESOURCE_SCOPED_MAP_SQL = "SELECT path, line_no, line FROM text_lines"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def batch_word_count(lines_df: DataFrame, out_path: str) -> DataFrame:
    """Count words and write ``word n`` lines (space-separated, no header); return what was written."""
    counts = word_count(lines_df)
    write_delimited(counts, out_path, sep=" ")
    spark = lines_df.sparkSession
    return spark.read.schema("word string, n bigint").option("sep", " ").csv(out_path)


def batch_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_word_count(lines(spark, tables_dir), scratch_path(spark, "word_count"))


def word_freq_report(lines_df: DataFrame, out_path: str, num_files: int | None = None,
                     overwrite: bool = True) -> DataFrame:
    """Write one ``Word=w freq=n`` line per word to a text folder, in ``num_files`` files."""
    counts = word_count(lines_df).withColumnRenamed("n", "freq")
    report = counts.withColumn("line", format_record("Word=%s freq=%d", "word", "freq"))
    write_text(report.select("line"), out_path, "overwrite" if overwrite else "errorifexists", num_files)
    back = lines_df.sparkSession.read.text(out_path).withColumnRenamed("value", "line")
    parsed = F.regexp_extract("line", r"^Word=(.*) freq=([0-9]+)$", 1)
    return back.select(parsed.alias("word"),
                       F.regexp_extract("line", r" freq=([0-9]+)$", 1).cast("bigint").alias("freq"), "line")


def word_freq_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_freq_report(lines(spark, tables_dir), scratch_path(spark, "word_freq"), num_files=2)


def counted_text_write(lines_df: DataFrame, out_path: str) -> DataFrame:
    """Copy every line to a text folder; return the number written, taken from the write's metrics."""
    n = write_text_counted(lines_df.select("line"), out_path)
    return lines_df.sparkSession.range(1).select(F.lit(n).cast("bigint").alias("rows_written"))


def counted_text_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counted_text_write(lines(spark, tables_dir), scratch_path(spark, "copied_lines"))


def top_words(lines_df: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent words, ranked by count then word.

    The global ranking is a top-k: Spark keeps the best ``n`` per task before merging, so no task
    ever holds more than ``n`` rows per input partition.
    """
    counts = word_count(lines_df)
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word"))))
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(lines(spark, tables_dir), 20)


def text_comma_split(lines_df: DataFrame, sep: str = ",") -> DataFrame:
    """One row per item of each line split at ``sep``, with trailing empty items dropped."""
    return lines_df.select("path", "line_no", F.posexplode(split_dropping_trailing("line", sep)).alias("pos", "item")) \
        .select("path", "line_no", F.col("pos").cast("int"), "item")


def text_comma_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_comma_split(lines(spark, tables_dir))


def flag_listed_words(lines_df: DataFrame, word_list_path: str) -> DataFrame:
    """Count words and flag those in a small word-list file shipped to every task.

    The file is distributed with ``SparkContext.addFile`` (the distributed cache); each Python
    worker loads it once and tests membership for a whole Arrow batch of distinct words. Only the
    distinct words reach Python, after the count has been aggregated in the JVM.
    """
    spark = lines_df.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(word_list_path)
    file_name = os.path.basename(word_list_path.rstrip("/"))
    from riverbed.functions.side_files import listed_in_side_file
    counts = word_count(lines_df)
    return counts.withColumn("listed", listed_in_side_file(file_name)(F.col("word")))


def resource_scoped_map(lines_df: DataFrame, open_fn, row_fn, close_fn) -> DataFrame:
    """Pass the lines through a per-task function that holds one resource for the whole task."""
    return map_with_resource(lines_df.select("path", "line_no", "line"), open_fn, row_fn, close_fn)


class _LineChecksum:
    """A stand-in per-task resource: a running checksum of the rows it sees."""

    def __init__(self):
        import zlib
        self._crc = zlib.crc32
        self.value = 0

    def feed(self, pdf):
        for text in pdf["line"]:
            self.value = self._crc(text.encode("utf-8"), self.value)
        return pdf


def resource_scoped_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resource_scoped_map(lines(spark, tables_dir), _LineChecksum, lambda r, pdf: r.feed(pdf), lambda r: None)
