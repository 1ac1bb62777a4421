"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.ordering import running_total
from riverbed.sources.tables import read_table

#: A run of characters other than a space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Expected copies are whole numbers of this fraction, so that their sums are exact.
UNIT = 1 << 24


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code-point order (null last) take ``weights`` in turn and divide ``share`` times all
    sizes. No target exceeds ``most`` times its source's size; what is above goes to the others by
    weight until none is above. The windows run over one row per source, not over documents.

    With sources ordered by limit per weight, those that reach their limit come first: a source
    does if the limits before it plus its own limit-per-weight for all remaining weight fit into
    the total.
    """
    everything, by_name = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                (turn % len(weights) + 1).cast("int")))
             .withColumn("limit", F.col("source_size") * float(most))
             .withColumn("total", F.sum("source_size").over(everything) * float(share))
             .withColumn("all_weight", F.sum("weight").over(everything)))
    tightest = (Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, -1))
    table = (table.withColumn("before", F.coalesce(F.sum("limit").over(tightest), F.lit(0.0)))
             .withColumn("left_weight", F.col("all_weight") - F.coalesce(F.sum("weight").over(tightest), F.lit(0.0)))
             .withColumn("full", F.col("before") + F.col("limit") / F.col("weight") * F.col("left_weight") <= F.col("total")))
    level = F.max(F.when(~F.col("full"), (F.col("total") - F.col("before")) / F.col("left_weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * level))
    return table.select("source", "source_size", target.alias("target"))


def copies_to_take(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size, target, copies`` to rows of ``source, size`` and an ``order_key`` column.

    Every row of a source is expected ``target / source_size`` times. The expected copies are summed
    in order of size within the source, one random offset per source is added, and a row is taken
    once for each whole number that the sum crosses. Ordering by size spreads the draws over all
    sizes, which keeps a source's taken words within about one document of its target.
    """
    expected = F.coalesce(F.round(F.col("target") / F.nullif("source_size", F.lit(0)) * UNIT), F.lit(0)).cast("long")
    rated = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .drop("_source").withColumn("expected", expected))
    summed = running_total(rated, ["source"], ["size", "order_key"], F.col("expected"), "sum_before")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(UNIT))
    start = F.col("sum_before") + offset
    crossed = F.floor((start + F.col("expected")) / UNIT) - F.floor(start / UNIT)
    return summed.withColumn("copies", crossed.cast("long")).drop("expected", "sum_before")


def document_sizes(documents: DataFrame) -> DataFrame:
    return documents.select("source", word_count(F.col("text")).alias("size"))


def mix_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with the columns of ``documents``.

    Rows that repeat exactly count as one document whose expected copies add up. An empty table
    gives an empty one, and documents without words are never taken.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    row = F.xxhash64(*[F.coalesce(c.cast("string"), F.lit("\0null")) for c in columns])
    sizes = documents.select("source", word_count(F.col("text")).alias("size"), row.alias("order_key"))
    taken = (copies_to_take(sizes, source_targets(sizes, weights, share, most), seed)
             .groupBy("order_key").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0"))
    return (documents.select(row.alias("order_key"), F.struct(*columns).alias("document"))
            .groupBy("order_key").agg(F.first("document").alias("document"))
            .join(taken, "order_key")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))


def document_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, by weights 5, 2, 1 and 150% of all words."""
    documents = read_table(spark, tables_dir, "documents")
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             F.col("doc_id").alias("order_key"))
    return (copies_to_take(sizes, source_targets(sizes, (5, 2, 1), share=1.5, most=2.0))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
