"""Clean a corpus in five steps: toxic texts, near-duplicates, secrets, source mix, tokens.

Each step takes the session, the documents that the step before it kept, and the folder of input
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.bpe import encode_documents
from riverbed.llm.mixing import mix_documents
from riverbed.llm.near_duplicates import near_duplicates
from riverbed.llm.secret_scan import without_secrets
from riverbed.llm.toxicity import without_toxic
from riverbed.llm.word_split import tokenizer_spec
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Rows that share a kept id all stay only if their texts differ; a null id is kept as one of its own.
    """
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    columns = [F.col(f"`{c}`") for c in docs.columns]
    kept = docs.join(dropped, "doc_id", "left_anti").select(*columns)
    # hashes are enough to tell that no row repeats, and then whole texts are not shuffled
    if docs.groupBy(F.xxhash64("doc_id", "text")).count().where("count > 1").isEmpty():
        return kept
    return kept.groupBy("doc_id", "text").agg(F.min(F.struct(*columns)).alias("row")).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return without_secrets(docs, scratch_path(spark, "secret-ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents once, twice or not at all, so that sources meet their target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_documents(docs, tokenizer_spec(spark)).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all steps to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        path = scratch_path(spark, name)
        step(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
