"""DuckDB SQL fragments shared by the SQL constants that state what the jobs return.

They decode message payloads the same way the jobs do: a value is an object only when it is valid
JSON whose top level is an object; fields are read as text; numbers must look like numbers.
"""

# A decimal number with optional sign, fraction and exponent.
DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
# A base-10 integer with optional sign.
INTEGER_RE = "[+-]?[0-9]+"
# 'yyyy-MM-dd HH:mm:ss', zero padded.
DASHED_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
# 'y/M/d H:m:s', padding optional.
SLASHED_RE = "[0-9]{1,4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def json_object_source(table: str, distinct: bool = True) -> str:
    """Rows of a topic table with ``s`` (value as text) and ``obj`` (is a JSON object)."""
    rows = f"(SELECT DISTINCT * FROM {table})" if distinct else table
    return ("(SELECT *, CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS obj "
            f"FROM (SELECT *, try(decode(value)) AS s FROM {rows}))")


def text_field(name: str) -> str:
    return f"CASE WHEN obj THEN json_extract_string(s, '$.{name}') END"


def decimal_field(name: str) -> str:
    return (f"CASE WHEN obj AND regexp_full_match(json_extract_string(s, '$.{name}'), '{DECIMAL_RE}') "
            f"THEN TRY_CAST(json_extract_string(s, '$.{name}') AS DOUBLE) END")


def integer_field(name: str) -> str:
    return (f"CASE WHEN obj AND regexp_full_match(json_extract_string(s, '$.{name}'), '{INTEGER_RE}') "
            f"THEN TRY_CAST(json_extract_string(s, '$.{name}') AS BIGINT) END")


def message_time_field(name: str) -> str:
    """'yyyy-MM-dd HH:mm:ss' text (UTC) or an integer number of epoch milliseconds."""
    text = f"json_extract_string(s, '$.{name}')"
    kind = f"json_type(s, '$.{name}')"
    return (f"CASE WHEN NOT obj THEN NULL "
            f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '{DASHED_RE}') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN {kind} IN ('UBIGINT', 'BIGINT') THEN epoch_ms(TRY_CAST({text} AS BIGINT)) END")


def transactions(distinct: bool = True) -> str:
    """Decoded transaction messages."""
    return (f"(SELECT topic, partition, \"offset\", \"timestamp\", key, value, s, obj, "
            f"CASE WHEN obj AND json_type(s, '$.id') = 'VARCHAR' THEN json_extract_string(s, '$.id') END AS id, "
            f"{text_field('name')} AS name, {decimal_field('amount')} AS amount, "
            f"{message_time_field('massage_timestamp')} AS event_time, "
            f"{text_field('massage_timestamp')} AS massage_timestamp "
            f"FROM {json_object_source('txn_messages', distinct)})")


def item_views(distinct: bool = True) -> str:
    """Decoded item views: wall time at UTC+8, day and item; ``valid`` marks usable views."""
    rows = "(SELECT DISTINCT * FROM item_views)" if distinct else "item_views"
    return (
        "(SELECT *, wall IS NOT NULL AND item IS NOT NULL AND length(item) > 0 AS valid, "
        "wall - INTERVAL 8 HOUR AS event_time, CAST(wall AS DATE) AS day FROM ("
        "SELECT *, CASE WHEN regexp_full_match(t, '" + SLASHED_RE + "') "
        "THEN try_strptime(t, '%Y/%m/%d %H:%M:%S') END AS wall FROM ("
        "SELECT *, CASE WHEN strpos(v, ',') > 0 THEN split_part(v, ',', 1) END AS t, "
        "CASE WHEN strpos(v, ',') > 0 THEN substr(v, strpos(v, ',') + 1) END AS item FROM ("
        f"SELECT *, try(decode(value)) AS v FROM {rows}))))")


def heartbeats(distinct: bool = True) -> str:
    return (f"(SELECT *, obj AND name IS NOT NULL AND json_type(s, '$.NAME') = 'VARCHAR' AND beat IS NOT NULL AS valid "
            f"FROM (SELECT partition, \"offset\", \"timestamp\", value, obj, s, {text_field('NAME')} AS name, "
            f"{integer_field('HEARTBEAT')} AS beat FROM {json_object_source('heartbeats', distinct)}))")


def person_events(distinct: bool = True) -> str:
    return (f"(SELECT *, obj AND ts IS NOT NULL AS valid, to_timestamp(floor(ts / 1000)::BIGINT) AT TIME ZONE 'UTC' AS event_time "
            f"FROM (SELECT partition, \"offset\", \"timestamp\", obj, {text_field('name')} AS name, "
            f"{text_field('age')} AS age, {integer_field('ts')} AS ts FROM {json_object_source('person_events', distinct)}))")


def clicks() -> str:
    """Valid click lines."""
    return ("(SELECT f[1] AS id, f[2] AS user_click, TRY_CAST(f[3] AS BIGINT) AS time FROM (SELECT string_split(line, ',') AS f FROM click_lines) "
            f"WHERE len(f) = 3 AND regexp_full_match(f[3], '{INTEGER_RE}') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)")
