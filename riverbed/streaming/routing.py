"""Transactions routed to an accepted and a rejected topic, each message once and whole batches only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.messages import decode_transactions
from riverbed.sinks.topics import publish_stream
from riverbed.streaming.deliveries import first_deliveries
from riverbed.streaming.runner import run_available

ACCEPTED, REJECTED = "accepted", "rejected"

#: Route of every transaction message.
TXN_ROUTING_SQL = """
SELECT CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.id') = 'VARCHAR' THEN 'accepted' ELSE 'rejected' END AS route,
       key, value
FROM (SELECT *, try(decode(value)) AS s FROM (SELECT DISTINCT * FROM txn_messages))
"""


def with_route(messages: DataFrame) -> DataFrame:
    """``route, key, value``: accepted if the value is one complete JSON object whose ``id`` is a string."""
    decoded = decode_transactions(messages, keep=("key", "value"))
    return decoded.select(F.when(F.col("id").isNotNull(), ACCEPTED).otherwise(REJECTED).alias("route"), "key", "value")


def route_transactions(messages: DataFrame, topics: str, checkpoint: str) -> DataFrame:
    """Publish all waiting messages of a stream below ``topics``, one topic per route, and read both back.

    Keys and values stay byte for byte. A run that is cut off shows readers nothing of its last
    batch in either topic; the next run with the same checkpoint publishes it once.
    """
    routed = with_route(first_deliveries(messages.select("topic", "partition", "offset", "key", "value")))
    run_available(publish_stream(routed, topics, checkpoint, route="route"))
    return messages.sparkSession.read.parquet(topics).select("route", "key", "value")
