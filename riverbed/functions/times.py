"""Time parsing for message payloads: strict text patterns, epoch milliseconds and fixed-offset days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.numbers import INTEGER_TEXT

# 'yyyy-MM-dd HH:mm:ss', zero-padded, as written by the transaction producer.
DASHED_SECONDS = "yyyy-MM-dd HH:mm:ss"
DASHED_SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# 'y/M/d H:m:s' with optional zero padding, as written by the item-view producer.
SLASHED_LOOSE = "y/M/d H:m:s"
SLASHED_LOOSE_TEXT = r"^[0-9]{1,4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

# Epoch milliseconds of years 1 to 9999.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text, pattern: str, guard: str | None = None) -> Column:
    """Parse text with a datetime pattern as UTC, whatever the session's zone; unparseable text gives NULL."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.when(t.rlike(guard), parsed) if guard else parsed


def epoch_millis_to_time(millis) -> Column:
    """Epoch milliseconds (a long) to a timestamp, keeping the milliseconds; NULL outside years 1 to 9999."""
    m = _col(millis)
    return F.when(m.between(*MILLIS_RANGE), F.timestamp_millis(m))


def epoch_millis_to_second(millis) -> Column:
    """Epoch milliseconds truncated down to whole seconds; NULL outside years 1 to 9999."""
    m = _col(millis)
    return F.when(m.between(*MILLIS_RANGE), F.timestamp_seconds(F.floor(m / F.lit(1000))))


def message_time(text) -> Column:
    """A payload time in text form: 'yyyy-MM-dd HH:mm:ss' (UTC) or integer epoch milliseconds.

    For JSON payloads where only a number may mean epoch milliseconds, decode the field as a variant
    and test its type first, as ``operators.messages.decode_transactions`` does.
    """
    t = _col(text)
    return F.coalesce(parse_time(t, DASHED_SECONDS, DASHED_SECONDS_TEXT),
                      F.when(t.rlike(INTEGER_TEXT), epoch_millis_to_time(t.try_cast("bigint"))))


def shift_hours(ts, hours: int) -> Column:
    """Add whole hours to a timestamp (an interval literal keeps this inside codegen)."""
    return _col(ts) + F.expr(f"INTERVAL {int(hours)} HOURS")


def wall_time_to_instant(wall, utc_offset_hours: int) -> Column:
    """A wall-clock time parsed as UTC, moved to the instant it denotes at a fixed offset."""
    return shift_hours(wall, -utc_offset_hours)


def day_at_offset(instant, utc_offset_hours: int) -> Column:
    """Calendar date of an instant as seen at a fixed UTC offset."""
    seconds = F.unix_seconds(_col(instant)) + utc_offset_hours * 3600
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
