"""Conversions between epoch values, timestamps, dates, months and ISO 8601 strings.

Client clocks are unreliable, so every conversion returns NULL outside the years 1 to 9999 instead of
failing. Calendar fields use epoch arithmetic, which makes them independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName, as_column, regexp_extract_or_null

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive epoch-second bounds for the years 1 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_DATE_PATTERN = (
    r"^\s*+(?!0000)(\d{4}-\d\d?-\d\d?(?=[T ])|\d{4}(?:-\d\d?){0,2}(?=\s*\z))"
)
_TIMESTAMP_PATTERN = (
    r"^\s*+(?!0000)(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\s*\z"
)


def is_valid_epoch(epoch_seconds: ColumnOrName) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999."""
    return as_column(epoch_seconds).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def period_number(epoch_seconds: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``epoch_seconds``, counted from the epoch."""
    return F.floor(as_column(epoch_seconds) / bucket_seconds)


def epoch_to_timestamp(epoch: ColumnOrName, unit: str = "s") -> Column:
    """Convert an epoch value to a timestamp. ``unit`` is ``"s"`` or ``"ms"`` and is never inferred."""
    epoch = as_column(epoch)
    if unit == "s":
        return F.when(is_valid_epoch(epoch), F.timestamp_seconds(epoch))
    if unit == "ms":
        in_range = epoch.between(
            MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999
        )
        return F.when(in_range, F.timestamp_millis(epoch))
    raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")


def epoch_to_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    epoch_day = period_number(epoch_seconds, DAY).cast("int")
    return F.when(is_valid_epoch(epoch_seconds), F.date_from_unix_date(epoch_day))


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return F.unix_seconds(timestamp)


def date_to_epoch_seconds(date: ColumnOrName) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(date).cast("bigint") * DAY


def timestamp_to_date(timestamp: ColumnOrName, time_zone: str = "UTC") -> Column:
    """Return the local date of a timestamp in ``time_zone``."""
    local_timestamp = (
        as_column(timestamp)
        if time_zone == "UTC"
        else F.from_utc_timestamp(timestamp, time_zone)
    )
    return epoch_to_date(F.unix_seconds(local_timestamp))


def hour_of_day(epoch_seconds: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(period_number(epoch_seconds, HOUR), F.lit(24)).cast("int")


def weekday_number(date: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first of its month, a much cheaper grouping key than the month label."""
    return F.trunc(date, "month")


def month_number(date: ColumnOrName) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date)


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(date).cast("string"), 1, 7)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    since_epoch = F.unix_seconds(timestamp) * F.expr("INTERVAL '1' SECOND")
    utc_text = (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("Z"))


def text_to_date(text: ColumnOrName) -> Column:
    """Parse a date string, ignoring any trailing time and UTC offset.

    Accepts ``yyyy``, ``yyyy-m`` and ``yyyy-m-d``; returns NULL for other formats and invalid dates.
    """
    return regexp_extract_or_null(text, _DATE_PATTERN).try_cast("date")


def text_to_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse a full date-time string into epoch seconds, applying its UTC offset.

    Fractional seconds are truncated, a missing offset defaults to UTC, and other formats return NULL.
    """
    parsed_as_utc = F.concat(
        regexp_extract_or_null(text, _TIMESTAMP_PATTERN), F.lit("Z")
    ).try_cast("timestamp_ltz")
    offset = regexp_extract_or_null(text, _TIMESTAMP_PATTERN, 2).cast(
        "interval hour to minute"
    )
    return F.unix_seconds(parsed_as_utc) - F.coalesce(
        offset.cast("bigint") * MINUTE, F.lit(0)
    )
