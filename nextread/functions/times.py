"""Timestamp parsing, calendar features and time differences. The session time zone must be UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    floor,
    get,
    hour,
    lit,
    regexp_extract,
    rint,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Six-hour periods of the day, starting at midnight.
DAY_PERIODS = ("dawn", "morning", "afternoon", "night")
SATURDAY = 5

DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "HH:mm:ss"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:[ T]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]+)?(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))?)?\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO date with optional time, fraction and offset, truncated to seconds. Invalid input returns null."""
    local_timestamp = substring(text, 1, len("yyyy-MM-dd HH:mm:ss")).try_cast(
        "timestamp"
    )
    offset = regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    offset_interval = (
        when(offset == "", "00:00")
        .otherwise(offset)
        .try_cast("interval hour to minute")
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), local_timestamp - offset_interval)


def at_time_of_day(date: Column, time: Column) -> Column:
    """Combine a date and an ``HH:mm:ss`` string into a timestamp. A missing or invalid time defaults to midnight.

    Use this to reconstruct a timestamp from the ``issued_date`` and ``issued_time`` of response rows.
    """
    date_str = date.cast("string")
    return coalesce(
        parse_instant(concat(date_str, lit(" "), time)), parse_instant(date_str)
    )


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(timestamp))


def format_timestamp(timestamp: Column) -> Column:
    return date_format(timestamp, f"{DATE_FORMAT} {TIME_FORMAT}")


def is_weekend(timestamp: Column) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday. Null input returns false."""
    return coalesce(weekday(timestamp) >= SATURDAY, lit(False))


def day_period(timestamp: Column) -> Column:
    """Return the name of the six-hour period of the day that contains the timestamp."""
    return get(lit(list(DAY_PERIODS)), (hour(timestamp) / 6).cast("int"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in whole minutes, rounded half to even."""
    micros = unix_micros(end) - unix_micros(start)
    return rint(micros / (SECONDS_PER_MINUTE * MICROS_PER_SECOND)).cast("bigint")


def article_age(issued_at: Column, read_at: Column) -> dict[str, Column]:
    """Return features for article age at read time, keyed by column name. Age is negative for a republished article."""
    seconds = unix_seconds(read_at) - unix_seconds(issued_at)
    return {
        "gap_days": floor(seconds / SECONDS_PER_DAY).cast("int"),
        "gap_hours": seconds / SECONDS_PER_HOUR,
        "gap_minutes": seconds / SECONDS_PER_MINUTE,
        "within_one_day": coalesce(seconds <= SECONDS_PER_DAY, lit(False)),
    }
