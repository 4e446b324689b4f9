"""Date and time helpers. Timestamps are naive UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName
from rollbook.functions.text import matches

_RUN_TIMESTAMP_PATTERN = r"(?s)\A(?!0000)(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z.*"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d++))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)
# The registry is refreshed on the 1st of each month and on this day.
MID_MONTH_DAY = 15


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive values are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def try_parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset into UTC, returning null for other input."""
    normalized = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6.$7$8"
    )
    with_seconds = F.replace(normalized, F.lit(":."), F.lit(":00."))
    return F.when(
        matches(text, _ISO_TIMESTAMP_PATTERN),
        to_utc(with_seconds.try_cast("timestamp")),
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as an ISO 8601 string with a ``+00:00`` offset."""
    return F.concat(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )


def run_started_at(run_id: ColumnOrName) -> Column:
    """Parse a run id's ``YYYYMMDDTHHMMSSZ`` prefix, returning null if it is missing or invalid."""
    text = F.regexp_replace(run_id, _RUN_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(
        matches(run_id, _RUN_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def format_year_month(day: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(day, "yyyy-MM")


def format_display_date(day: ColumnOrName) -> Column:
    """Format a date for display, e.g. ``05-Aug-2026``."""
    return F.date_format(day, "dd-MMM-yyyy")


def next_refresh_day(day: ColumnOrName) -> Column:
    """Return the next refresh date (the 1st or 15th of a month) strictly after ``day``."""
    first_of_month = month_start(day)
    mid_month = F.date_add(first_of_month, MID_MONTH_DAY - 1)
    return F.when(F.dayofmonth(day) < MID_MONTH_DAY, mid_month).otherwise(
        F.add_months(first_of_month, 1)
    )
