"""Date parsing and arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
ISO_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]+)?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})"
)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_iso_instant(text: Column) -> Column:
    """Parse a timestamp like ``2021-05-02T08:07:21-05:00`` or ``...21.000Z``; null if malformed or invalid."""
    return _null_unless_matches(text, ISO_TIMESTAMP_PATTERN).try_cast("timestamp")


def parse_spaced_instant(text: Column) -> Column:
    """Parse a timestamp like ``2021-05-02 08:07:21 -0500``; null if malformed or invalid."""
    return _null_unless_matches(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN} [+-][0-9]{{4}}"
    ).try_cast("timestamp")


def parse_day(text: Column) -> Column:
    """Parse a date like ``2020-03-09`` as a timestamp at midnight UTC; null if malformed or invalid."""
    return F.concat(
        _null_unless_matches(text, _DATE_PATTERN), F.lit("T00:00:00Z")
    ).try_cast("timestamp")


def epoch_day(instant: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(instant))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, preserving nulls."""
    formatted = F.to_csv(
        F.struct(instant), {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}
    )
    return F.when(F.isnotnull(instant), formatted)


def add_seconds(instant: Column | str, seconds: Column) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + seconds.cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_SECOND))
