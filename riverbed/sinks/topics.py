"""Publishing rows as topic messages: to Kafka when broker options are given, else to a folder of
envelope-like Parquet files that stands in for the topic (replayable and easy to inspect)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter


def publish(df: DataFrame, value: Column, key: Column | None = None, folder: str | None = None,
            kafka: dict | None = None, keep: list[str] | None = None, mode: str = "append") -> None:
    """Write one message per row with ``value`` (and optional ``key``) as text.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``topic``) the rows go to a broker
    (at-least-once); with ``folder`` they are written as Parquet in ``mode``, keeping the ``keep`` columns
    beside ``key`` and ``value`` so the published rows can be read back as typed records.
    """
    msgs = df.select(*(keep or []), (key if key is not None else F.lit(None)).cast("string").alias("key"),
                     value.cast("string").alias("value"))
    if kafka:
        msgs.select("key", "value").write.format("kafka").options(**kafka).save()
    elif folder:
        msgs.write.mode(mode).parquet(folder)
    else:
        raise ValueError("give a folder or Kafka options")


def publish_stream(rows: DataFrame, topic: str, checkpoint: str, route: str | None = None) -> DataStreamWriter:
    """A writer that publishes a stream of messages to a topic folder, each batch at once and only once.

    Batches are staged as files and become visible together when Spark notes them in the folder's
    log. ``spark.read.parquet(topic)`` follows that log: a batch that was cut off shows nothing,
    and its replay shows each message once. With ``route``, a column, one topic per value is
    published; a batch becomes visible in all of them or in none.
    """
    writer = rows.writeStream.format("parquet").option("path", topic).option("checkpointLocation", checkpoint)
    return writer.partitionBy(route) if route else writer
