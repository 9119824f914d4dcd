"""UTC date and timestamp helpers.

All calculations use epoch seconds, so results do not depend on the Spark session time zone.
"""

from contextlib import suppress
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DAY_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d\z"
_COMPACT_DAY_PATTERN = r"^\d{8}\z"


def _substring_as_int(text: Column, start: int, length: int) -> Column:
    return substring(text, start, length).try_cast("int")


def parse_minute(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-ddTHH:mm`` string as a UTC timestamp, returning null if invalid."""
    day = substring(text, 1, 10).try_cast("date")
    seconds = (
        day_to_epoch_seconds(day)
        + _substring_as_int(text, 12, 2) * HOUR
        + _substring_as_int(text, 15, 2) * MINUTE
    )
    return when(text.rlike(_MINUTE_PATTERN), timestamp_seconds(seconds))


def parse_day(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    return when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def parse_compact_day(value: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` number or string as a date, returning null if invalid."""
    text = value.cast("string")
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DAY_PATTERN), iso_date.try_cast("date"))


def format_minute(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm`` in UTC."""
    seconds_since_midnight = second_of_day(time)
    hour = lpad(floor(seconds_since_midnight / HOUR).cast("string"), 2, "0")
    minute = lpad(floor(seconds_since_midnight % HOUR / MINUTE).cast("string"), 2, "0")
    return concat(utc_day(time).cast("string"), lit("T"), hour, lit(":"), minute)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def second_of_day(time: Column | str) -> Column:
    """Return the whole seconds since UTC midnight for a timestamp."""
    return pmod(unix_seconds(time), lit(DAY))


def day_to_epoch_seconds(day: Column | str) -> Column:
    """Convert a date to epoch seconds at 00:00 UTC."""
    return unix_date(day).cast("long") * DAY


def midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return timestamp_seconds(day_to_epoch_seconds(day))


def floor_time(time: Column | str, step_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``step_seconds``."""
    seconds = unix_seconds(time)
    return timestamp_seconds(seconds - pmod(seconds, lit(step_seconds)))


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add seconds to a timestamp, preserving fractional seconds."""
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end) / MINUTE)


def parse_python_date(text: str) -> date | None:
    """Parse a Python string like ``parse_day``, returning None if invalid."""
    with suppress(ValueError):
        day = date.fromisoformat(text)
        return day if day.isoformat() == text else None
    return None


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a Spark timestamp literal."""
    return timestamp_micros(lit((as_utc(dt) - EPOCH) // timedelta(microseconds=1)))
