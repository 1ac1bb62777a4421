"""Top-level fields of JSON objects held in string or binary columns.

Fields are read as text: a JSON string gives its content and a number gives its decimal text, so
callers decide how strictly to convert. Only one complete JSON object counts: truncated text, an
array, two objects in a row, text after the object, single quotes and ``NaN`` do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_object(value, data_type: str) -> Column:
    """A JSON object read as ``data_type`` (a struct or a map), NULL for everything else.

    Spark's parser stops after the first value and ignores what follows. Inside a wrapper with a
    last field of its own, whatever follows the object breaks the wrapper or hides that field.
    """
    wrapped = F.concat(F.lit('{"message":'), _col(value).cast("string"), F.lit(',"end":0}'))
    read = F.from_json(wrapped, f"message {data_type}, end int, {CORRUPT} string",
                       {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(read["end"].isNotNull() & read[CORRUPT].isNull(), read["message"])


def decode_object(value, names: list[str], typed: tuple = ()) -> Column:
    """Struct of the named fields of a JSON object (names are case-sensitive), NULL if the value is none.

    Fields are read as text, except those in ``typed``, which are kept as variants so callers can
    tell a JSON string from a number (see ``variant_text`` and ``variant_kind``).
    """
    schema = T.StructType([T.StructField(n, T.VariantType() if n in typed else T.StringType()) for n in names])
    return one_object(value, schema.simpleString())


def variant_text(v: Column) -> Column:
    """A scalar JSON value as text: a string's content or a number's decimal text."""
    return F.try_variant_get(v, "$", "string")


def variant_kind(v: Column) -> Column:
    """The JSON type of a value: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'VOID', ..."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return variant_kind(v) == F.lit("STRING")


def is_json_integer(v: Column) -> Column:
    return variant_kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def set_field(value, name: str, new_value: Column) -> Column:
    """Replace one field of a JSON object of unknown schema, or remove it when ``new_value`` is NULL.

    The object is read as ``map<string, variant>``, so the other fields keep their JSON types
    (numbers stay numbers, nested values stay nested) when it is written back.
    """
    m = F.from_json(_col(value).cast("string"), "map<string,variant>")
    kept = F.map_filter(m, lambda k, v: k != F.lit(name))
    replaced = F.map_concat(kept, F.create_map(F.lit(name), new_value.cast("string").cast("variant")))
    return F.to_json(F.when(new_value.isNull(), kept).otherwise(replaced))
