"""Decoders for the four message formats carried by the topics.

Each decoder keeps the envelope identity (partition, offset, broker timestamp) and adds typed payload
columns. Validity rules are explicit columns so jobs can keep, drop or quarantine rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.json import decode_object, is_json_integer, is_json_string, variant_text
from riverbed.functions.numbers import parse_double, parse_long
from riverbed.functions.times import (DASHED_SECONDS, DASHED_SECONDS_TEXT, SLASHED_LOOSE, SLASHED_LOOSE_TEXT,
                                      epoch_millis_to_second, epoch_millis_to_time, parse_time,
                                      wall_time_to_instant)
from riverbed.sources.topics import distinct_messages

TRANSACTION_FIELDS = ["id", "name", "amount", "massage_timestamp"]
PERSON_FIELDS = ["name", "age", "city", "address", "ts"]
HEARTBEAT_FIELDS = ["NAME", "HEARTBEAT"]

# Item-view times are wall-clock times at UTC+8.
ITEM_VIEW_UTC_OFFSET = 8


def decode_transactions(messages: DataFrame, keep: tuple = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Transaction JSON ``{"id", "name", "amount", "massage_timestamp"}`` to typed columns.

    Adds ``is_object``; ``id`` (only a JSON string counts); ``name`` as given (text, also for a
    number) with ``name_is_string``; ``amount`` (a number or numeric string, else NULL);
    ``event_time`` (a ``yyyy-MM-dd HH:mm:ss`` string in UTC, or a JSON integer of epoch
    milliseconds, else NULL) and the ``massage_timestamp`` field as text.
    """
    j = decode_object(F.col("value"), TRANSACTION_FIELDS, typed=("id", "name", "massage_timestamp"))
    obj = j.isNotNull()
    stamp = j["massage_timestamp"]
    stamp_text = variant_text(stamp)
    event_time = F.when(is_json_string(stamp), parse_time(stamp_text, DASHED_SECONDS, DASHED_SECONDS_TEXT)) \
        .when(is_json_integer(stamp), epoch_millis_to_time(stamp_text.try_cast("bigint")))
    return messages.select(
        *keep,
        obj.alias("is_object"),
        F.when(obj & is_json_string(j["id"]), variant_text(j["id"])).alias("id"),
        F.when(obj, variant_text(j["name"])).alias("name"),
        F.when(obj, is_json_string(j["name"])).alias("name_is_string"),
        F.when(obj, parse_double(j["amount"])).alias("amount"),
        F.when(obj, event_time).alias("event_time"),
        F.when(obj, stamp_text).alias("massage_timestamp"),
    )


def decode_person_events(messages: DataFrame, keep: tuple = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Person-event JSON to ``name``, ``age`` (text), ``ts`` (epoch ms) and ``event_time`` (whole seconds).

    ``valid`` marks JSON objects with an integer ``ts`` (number or numeric string).
    """
    j = decode_object(F.col("value"), PERSON_FIELDS)
    obj = j.isNotNull()
    ts = parse_long(j["ts"])
    return messages.select(
        *keep,
        (obj & ts.isNotNull()).alias("valid"),
        F.when(obj, j["name"]).alias("name"),
        F.when(obj, j["age"]).alias("age"),
        F.when(obj, ts).alias("ts"),
        F.when(obj, epoch_millis_to_second(ts)).alias("event_time"),
    )


def decode_heartbeats(messages: DataFrame, keep: tuple = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Heartbeat JSON ``{"NAME", "HEARTBEAT"}``: ``name`` as given and ``beat`` as an integer.

    ``valid`` marks objects with a non-null NAME and an integer HEARTBEAT (number or integer text).
    """
    j = decode_object(F.col("value"), HEARTBEAT_FIELDS, typed=("NAME",))
    obj = j.isNotNull()
    beat = parse_long(j["HEARTBEAT"])
    return messages.select(
        *keep,
        (obj & is_json_string(j["NAME"]) & beat.isNotNull()).alias("valid"),
        F.when(obj, variant_text(j["NAME"])).alias("name"),
        F.when(obj, beat).alias("beat"),
    )


def decode_item_views(messages: DataFrame, keep: tuple = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Item-view text ``y/M/d H:m:s,item`` (UTC+8 wall time) to ``event_time``, ``day`` and ``item``.

    The text is split at the first comma; the item is kept exactly (a leading space stays). ``valid``
    marks a parseable time and a non-empty item.
    """
    text = F.col("value").cast("string")
    comma = F.instr(text, ",")
    time_text = F.when(comma > 0, F.substring_index(text, ",", 1))
    item = F.when(comma > 0, F.expr("substr(cast(value as string), instr(cast(value as string), ',') + 1)"))
    wall = parse_time(time_text, SLASHED_LOOSE, SLASHED_LOOSE_TEXT)
    instant = wall_time_to_instant(wall, ITEM_VIEW_UTC_OFFSET)
    return messages.select(
        *keep,
        (wall.isNotNull() & item.isNotNull() & (F.length(item) > 0)).alias("valid"),
        instant.alias("event_time"),
        F.to_date(wall).alias("day"),
        item.alias("item"),
    )


def valid_item_views(messages: DataFrame) -> DataFrame:
    """Decoded, valid item views, each (partition, offset) once."""
    return distinct_messages(decode_item_views(messages).where("valid")).drop("valid")
