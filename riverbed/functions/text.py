"""Word splitting, delimited items and record formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator of words after lower-casing: any character that is not an ASCII letter, digit or
# underscore (the ASCII meaning of the regex class \W).
NON_WORD = "[^a-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_array(line, pattern: str = NON_WORD) -> Column:
    """Lower-case the text and split it at separator runs; empty pieces are removed."""
    parts = F.split(F.lower(_col(line)), pattern)
    return F.filter(parts, lambda w: w != F.lit(""))


def words(df: DataFrame, line: str = "line", out: str = "word", pattern: str = NON_WORD) -> DataFrame:
    """One row per word of ``line`` (tokenize)."""
    return df.select(F.explode(word_array(line, pattern)).alias(out))


def split_dropping_trailing(text, sep: str = ",") -> Column:
    """Split at every ``sep`` and drop trailing empty items.

    ``'a,,b,,'`` gives ``['a', '', 'b']``; a text of only separators gives no items; a text without a
    separator (also the empty text) gives itself as the only item.
    """
    t = _col(text)
    quoted = sep.replace("\\", "\\\\").replace("|", "\\|").replace(".", "\\.")
    stripped = F.regexp_replace(t, rf"(?:{quoted})+\z", "")
    return (F.when(t.isNull(), F.lit(None))
            .when(~t.contains(sep), F.array(t))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def format_record(template: str, *cols) -> Column:
    """Render columns into one line with a printf-style template, e.g. ``'Word=%s freq=%d'``."""
    return F.format_string(template, *[_col(c) for c in cols])
