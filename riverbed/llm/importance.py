"""Draw documents that look like a target text set, by importance resampling over hashed word runs."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.ordering import running_total
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

#: Slots that word runs are hashed into, and words in the longest run.
BUCKETS, LONGEST = 10_000, 3

#: A lower-case ASCII letter, a digit or anything beyond ASCII makes a word. In UTF-8 all bytes of
#: the latter lie above 0x7F, so the pattern works on bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Stands between two texts of a batch. It ends words, so none spans two texts.
SENTINEL = b"\n"

#: Bytes of text that are joined, and bytes that are searched at once in a longer text.
BATCH_BYTES = 1 << 20

IN_WORD = np.array([WORD.match(bytes([byte])) is not None for byte in range(256)])


def batches(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list of texts where ``BATCH_BYTES`` are reached: number of the first text, and the texts."""
    first, size = 0, 0
    for number, text in enumerate(texts):
        if size and size + len(text) > BATCH_BYTES:
            yield first, texts[first:number]
            first, size = number, 0
        size += len(text)
    if texts:
        yield first, texts[first:]


def word_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(text number, bucket, words in the run)`` of every run of 1 to ``LONGEST`` words, in blocks.

    The texts are joined with sentinels and searched once. The place of a word among the texts'
    offsets tells its text, and runs whose first and last word lie in different texts are left out.
    A run's checksum continues that of the run without its last word. A text longer than a batch is
    searched in blocks; each starts with the last words of the one before, so that no run is lost.
    """
    joined = SENTINEL.join(texts).lower()
    offsets = np.cumsum([0, *(len(t) + len(SENTINEL) for t in texts[:-1])])
    words, owners, start = [], np.empty(0, np.int64), 0
    while start < len(joined):
        end = min(start + BATCH_BYTES, len(joined))
        cut = WORD.match(joined, end)
        end = cut.end() if cut else end
        fresh = len(words)
        words += WORD.findall(joined, start, end)
        inside = IN_WORD[np.frombuffer(joined, np.uint8, end - start, start)]
        places = start + np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        owners = np.concatenate([owners, np.searchsorted(offsets, places, side="right") - 1])
        spaced = [b" " + w for w in words]
        sums = list(map(crc32, words))
        for length in range(1, LONGEST + 1):
            if length > 1:
                sums = list(map(crc32, spaced[length - 1:], sums))
            last = np.arange(length - 1, len(words))
            own = (last >= fresh) & (owners[last] == owners[last - length + 1])
            yield owners[last[own]], np.array(sums, np.int64)[own] % BUCKETS, length
        words, owners, start = words[1 - LONGEST:], owners[1 - LONGEST:], end


def _utf8(text: Column) -> Column:
    return F.coalesce(F.encode(text, "UTF-8"), F.lit(b""))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Number of word runs in each bucket over all ``text`` values.

    Every task sends one row per bucket, whatever it reads; the driver gets one row per bucket.
    """
    ship_package(texts.sparkSession)

    def count(frames):
        total = np.zeros(BUCKETS, np.int64)
        for frame in frames:
            for _, batch in batches(frame["text"].tolist()):
                for _, buckets, _ in word_runs(batch):
                    total += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counts = np.zeros(BUCKETS, np.int64)
    for row in (texts.select(_utf8(F.col("text")).alias("text")).mapInPandas(count, "bucket int, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row.bucket] = row.n
    return counts


def bucket_gains(pool: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the pool, one added to each count."""
    pool_all, target_all = float(pool.sum() + len(pool)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * pool_all / ((s + 1) * target_all)))
                     for s, t in zip(pool.tolist(), target.tolist())], np.int64)


def weigh_texts(text: Column, gains: np.ndarray) -> Column:
    """``n_words, n_features, weight`` of a text: its words, its word runs, and the sum of their gains."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        words, runs, weights = np.zeros((3, len(texts)), np.int64)
        for first, batch in batches(texts.tolist()):
            for owners, buckets, length in word_runs(batch):
                held = np.bincount(owners, minlength=len(batch))
                own = slice(first, first + len(batch))
                words[own] += held if length == 1 else 0
                runs[own] += held
                # sums of whole numbers below 2**53 are exact in doubles
                weights[own] += np.bincount(owners, gains[buckets], len(batch)).astype(np.int64)
        return pd.DataFrame({"n_words": words, "n_features": runs, "weight": weights})

    return weigh(_utf8(text))


def luck(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw fixed by seed and id. A sum with it ranks like weighted draws without return."""
    digits = F.substring(F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), "UTF-8"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def rank_by_likeness(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                     seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row of ``documents``.

    ``weight`` says how much more the text's word runs occur in ``target`` (a table with ``text``)
    than in all documents, and ``score`` adds luck that depends on ``seed`` and ``doc_id`` alone.
    Of the documents with ``least_words`` words or more, ``percent`` in a hundred with the highest
    scores are drawn and get a rank from 1; the rest have none. Ties go to the smaller id.

    Null and empty texts have no runs and weigh 0. A null id comes before all others. Rows that
    repeat are ranked one by one. An empty table gives an empty result; against an empty target
    only counts in the pool decide.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = (documents.select("doc_id", weigh_texts(F.col("text"), gains).alias("held")).select("doc_id", "held.*")
              .withColumn("score", F.col("weight") + luck(F.col("doc_id"), seed)).checkpoint())
    able = F.col("n_words") >= least_words
    draws = scored.where(able).count() * percent // 100
    order = scored.where(able).select("doc_id", "n_words", "n_features", "weight", "score", (-F.col("score")).alias("place"))
    ranked = running_total(order, [], ["place", "doc_id", "n_features", "weight"], 1, "before").drop("place")
    rank = F.when(F.col("before") < draws, F.col("before") + 1)
    return (ranked.withColumn("rank", rank).drop("before")
            .unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn rows of ``documents`` with all their columns; see ``rank_by_likeness``.

    Rows that share an id, or that have none, are drawn together if any of them is.
    """
    drawn = (rank_by_likeness(documents, target, percent, least_words, seed)
             .where(F.col("rank").isNotNull()).select(F.col("doc_id").alias("drawn_id")).distinct())
    return documents.join(drawn, documents["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")


def document_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeness of every row of ``documents`` to the texts of ``benchmark``, and the twentieth drawn by it."""
    return (rank_by_likeness(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
            .select("doc_id", "n_features", "weight", "score", "rank"))
