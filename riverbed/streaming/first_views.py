"""The first view of every item on each day, found as views arrive and without keeping the items.

Each day has a Bloom filter: a table of 64-bit words in which an item sets up to six bits of one word.
Filters of several batches merge by a bitwise or, and looking an item up is a join on its word, so
a day with billions of items is spread over the cluster like any other table. An item whose bits
are all set counts as seen. That can be wrong for a new item, never for an old one: every view
reported is a first view, and few are missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.messages import decode_item_views
from riverbed.streaming.runner import run_available

#: Words of a day's first filter, and items that a filter takes per word. Once a filter is full the
#: day goes on with another four times its size. A full filter takes 1 new item in 1000 for an old one.
WORDS, ITEMS_PER_WORD = 1024, 2.5

BITS_PER_ITEM = 6

WORD_SCHEMA = "level int, slot bigint, bits bigint, batch_id bigint, day date"
DAY_SCHEMA = "day date, items bigint, version bigint"
VIEW_SCHEMA = "partition int, offset bigint, day date, item string, batch_id bigint"


def filter_level(items: Column) -> Column:
    """Number of the filter that a day with so many items fills."""
    return F.greatest(F.lit(0), F.ceil(F.log(items / (WORDS * ITEMS_PER_WORD)) / F.log(F.lit(4.0)))).cast("int")


def _slot(item: Column, level: Column) -> Column:
    words = F.call_function("shiftleft", F.lit(WORDS).cast("long"), 2 * level)
    return F.xxhash64(F.lit(1), item).bitwiseAND(words - 1)


def _bits(item: Column) -> Column:
    """The item's bits in its word."""
    drawn = F.xxhash64(F.lit(2), item)
    single = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(drawn, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
              for i in range(BITS_PER_ITEM)]
    return reduce(lambda a, b: a.bitwiseOR(b), single)


def report_first_views(messages: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Read all waiting item views of a stream and return the first views reported so far.

    ``partition, offset, day, item`` of the first valid view of each item and UTC+8 day, in order of
    broker time, which micro-batches must follow. At most 3% of a day's first views are missing.
    Copies of a message change nothing. Earlier views are not read again: a batch reads the filters
    of the days it holds and writes them anew, beside those it read, so that it can be repeated.
    """
    spark = messages.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        views = decode_item_views(batch, keep=("partition", "offset", "timestamp")).where("valid")
        earliest = (views.groupBy("day", "item").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("at"))
                    .select("day", "item", "at.partition", "at.offset"))
        fresh_path, days_path = f"{store}/views/batch_id={batch_id}", f"{store}/days/batch_id="
        if batch_id:
            days = spark.read.schema(DAY_SCHEMA).parquet(f"{days_path}{batch_id - 1}")
            newest = days.select(F.col("day"), F.col("version").alias("batch_id"))
            words = spark.read.schema(WORD_SCHEMA).parquet(f"{store}/words").join(newest, ["day", "batch_id"]).drop("batch_id")
            looked_up = (earliest.join(days, "day", "left")
                         .withColumn("level", F.explode(F.sequence(F.lit(0), filter_level(F.coalesce("items", F.lit(1))))))
                         .withColumn("slot", _slot(F.col("item"), F.col("level"))).join(words, ["day", "level", "slot"], "left"))
            known = F.coalesce(F.col("bits").bitwiseAND(_bits(F.col("item"))) == _bits(F.col("item")), F.lit(False))
            earliest = (looked_up.groupBy("day", "item", "partition", "offset").agg(F.max(known).alias("known"))
                        .where("NOT known").drop("known"))
        else:
            days, words = spark.createDataFrame([], DAY_SCHEMA), spark.createDataFrame([], "day date, level int, slot bigint, bits bigint")
        earliest.select("partition", "offset", "day", "item").write.mode("overwrite").parquet(fresh_path)
        fresh = spark.read.schema(VIEW_SCHEMA).parquet(fresh_path)
        added = fresh.groupBy("day").agg(F.count("*").alias("items"), F.lit(batch_id).cast("bigint").alias("version"))
        (days.union(added).groupBy("day").agg(F.sum("items").alias("items"), F.max("version").alias("version"))
         .write.mode("overwrite").parquet(f"{days_path}{batch_id}"))
        grown = spark.read.schema(DAY_SCHEMA).parquet(f"{days_path}{batch_id}").where(F.col("version") == batch_id)
        marks = (fresh.select("day", "item").join(grown.select("day", filter_level(F.col("items")).alias("level")), "day")
                 .select("day", "level", _slot(F.col("item"), F.col("level")).alias("slot"), _bits(F.col("item")).alias("bits")))
        (words.join(grown.select("day"), "day", "left_semi").select("day", "level", "slot", "bits").union(marks)
         .groupBy("day", "level", "slot").agg(F.bit_or("bits").alias("bits"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{store}/words/batch_id={batch_id}"))

    run_available(messages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))
    return first_views(spark, store)


def first_views(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(VIEW_SCHEMA).parquet(f"{store}/views").select("partition", "offset", "day", "item")
