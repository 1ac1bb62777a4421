"""Link tool calls to their results and write both as canonical JSON messages."""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.ordering import running_total
from riverbed.session import checkpoint_dir, ship_package

#: Python types of JSON schema types; true and false are not numbers.
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def fault(value, schema: dict, at: str = "arguments") -> str | None:
    """Where and how a value departs from a schema, or None.

    Understood are ``type``, ``enum``, ``required``, ``properties``, ``additionalProperties: false``,
    ``items``, ``minimum`` and ``maximum``. ``type`` may list several types.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = lambda kind: isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))
    if kinds and not any(map(fits, kinds)):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not one of the allowed values"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name, part in value.items():
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name} is not known"
            if found := name in known and fault(part, known[name], f"{at}.{name}"):
                return found
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (fault(v, schema["items"], f"{at}[{i}]") for i, v in enumerate(value))), None)
    return None


def canonical(value) -> str:
    """JSON with sorted keys, no blanks, and every character as itself; half a surrogate pair stays escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return text.encode("utf-8", "backslashreplace").decode("utf-8")


def _finite(number: str) -> float:
    """Refuse ``NaN`` and ``Infinity``, which are not JSON, and numbers too great to be written again."""
    value = float(number)
    if not math.isfinite(value):
        raise ValueError(number)
    return value


def written_call(call_id, name, arguments, result, schemas: dict[str, dict]) -> tuple[str, str | None]:
    """The message of a call and its result, and what is wrong with the arguments.

    Arguments that cannot be read, or are nested too deeply to be checked, are written as text.
    """
    message = lambda value: canonical({"arguments": value, "id": call_id, "name": name, "result": result})
    try:
        parsed = json.loads(arguments, parse_float=_finite, parse_constant=_finite)
        return message(parsed), fault(parsed, schemas[name]) if name in schemas else "unknown tool"
    except (TypeError, ValueError):
        return message(arguments), "arguments are not JSON"
    except RecursionError:
        return message(arguments), "arguments are nested too deeply"


def call_levels(calls: DataFrame) -> DataFrame:
    """``key, level``: 0 for calls that wait for no other, else one more than the highest they wait for.

    ``calls`` holds ``key`` and ``waits_for`` (an array of keys). Keys that do not exist are not
    waited for. Calls in a circle, or behind one, get no row. Rounds grow with the longest chain.
    """
    edges = (calls.select("key", F.explode(F.array_distinct("waits_for")).alias("before"))
             .join(calls.select(F.col("key").alias("before")), "before").checkpoint())
    waiting = edges.select("key").distinct()
    settled = calls.select("key").join(waiting, "key", "left_anti").withColumn("level", F.lit(0)).checkpoint()
    front, level = settled, 0
    while not edges.isEmpty():
        level += 1
        left = edges.join(front.select(F.col("key").alias("before")), "before", "left_anti").checkpoint()
        front = (edges.select("key").distinct().join(left.select("key").distinct(), "key", "left_anti")
                 .withColumn("level", F.lit(level)).checkpoint())
        if front.isEmpty():
            break
        settled, edges = settled.union(front), left
    return settled


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and one per result whose call is missing.

    ``calls`` holds ``conv_id, turn, call_id, name, arguments`` (JSON text) and ``after`` (ids of
    calls in the same conversation whose results it uses; may be null); ``results`` holds ``conv_id,
    call_id, turn, content``. Ids are matched within a conversation. Of rows that repeat an id the
    first by turn counts, and ``n_calls`` and ``n_results`` tell how many there were.

    ``position`` counts a conversation's rows from 0, so that each call comes after those that it
    waits for, and else by turn. ``problem`` is null for a call with valid arguments and a result.
    """
    spark = calls.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    # a struct, so that null ids match each other
    key = F.struct("conv_id", "call_id").alias("key")
    first_call = (calls.groupBy(key).agg(F.min(F.struct("turn", "name", "arguments", "after")).alias("call"), F.count("*").alias("n_calls")))
    first_result = (results.groupBy(key).agg(F.min(F.struct("turn", "content")).alias("result"), F.count("*").alias("n_results")))
    linked = first_call.join(first_result, "key", "full").checkpoint()
    conv = F.col("key.conv_id")
    waits = F.transform(F.coalesce("call.after", F.array().cast("array<string>")),
                        lambda c: F.struct(conv.alias("conv_id"), c.alias("call_id")))
    levels = call_levels(linked.where("call is not null").select("key", waits.alias("waits_for")))
    rows = linked.join(levels, "key", "left").select(
        conv.alias("conv_id"), F.col("key.call_id").alias("call_id"), "level", F.coalesce("call.turn", "result.turn").alias("turn"),
        "call.name", "call.arguments", F.col("result.content").alias("result"),
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"), F.coalesce("n_results", F.lit(0)).alias("n_results"))
    places = running_total(rows.select("conv_id", "call_id", F.coalesce("level", F.lit(1 << 30)).alias("late"), "turn"),
                           ["conv_id"], ["late", "turn", "call_id"], 1, "position")

    def write(frames):
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                text, problem = written_call(row.call_id, row.name, row.arguments, row.result, schemas)
                if not row.n_calls:
                    problem = "no call"
                elif pd.isna(row.level):
                    problem = "waits for itself"
                elif not row.n_results:
                    problem = problem or "no result"
                out.append((text, problem))
            yield frame[["conv_id", "call_id", "turn", "n_calls", "n_results"]].assign(
                message=[m for m, _ in out], problem=[p for _, p in out])

    kind = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "call_id", "turn")}
    written = rows.mapInPandas(write, f"conv_id {kind['conv_id']}, call_id {kind['call_id']}, turn {kind['turn']}, "
                                      "n_calls long, n_results long, message string, problem string")
    order = places.select(F.struct("conv_id", "call_id").alias("key"), "position")
    return (written.withColumn("key", key).join(order, "key")
            .select("conv_id", "position", "call_id", "turn", "message", "problem", "n_calls", "n_results"))
