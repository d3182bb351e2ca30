"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.values import floor_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def timestamp_or_now(moment: datetime | None = None) -> Column:
    """Return `moment` as a timestamp, defaulting to the query start time. Naive datetimes are treated as UTC."""
    if moment is None:
        return F.current_timestamp()
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def utc_day(moment: Column) -> Column:
    epoch_days = floor_divide(
        F.unix_micros(moment), SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(moment: Column) -> Column:
    """Truncate `moment` to the first day of its UTC month."""
    return F.trunc(utc_day(moment), "month")


def is_clock_time(text: Column) -> Column:
    """Check that `text` matches HH:mm:ss exactly, from 00:00:00 to 23:59:59."""
    return text.rlike(r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")


def utc_timestamp(date: Column, time_str: Column) -> Column:
    """Combine `date` and `time_str` into a UTC timestamp. Null if `time_str` is not a valid HH:mm:ss time."""
    hours, minutes, seconds = (
        F.substring(time_str, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    epoch_seconds = (
        F.unix_date(date).cast("bigint") * SECONDS_PER_DAY
        + hours * 3600
        + minutes * 60
        + seconds
    )
    return F.when(is_clock_time(time_str), F.timestamp_seconds(epoch_seconds))
