"""Arithmetic on `timestamp_ntz` values in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    regexp_extract,
    timestamp_add,
    timestamp_seconds,
    trunc,
    try_add,
    unix_micros,
)

from webcorpus.functions.basics import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def as_instant(ts: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the only type that a watermark accepts."""
    return timestamp_seconds((as_column(ts) - _epoch()).cast("decimal(18, 6)"))


def as_utc_time(instant: ColumnOrName) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`. Inverse of `as_instant`."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())


def add_seconds(ts: ColumnOrName, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp, returning null on overflow."""
    return try_add(ts, lit(seconds).try_cast("interval second"))


def period_index(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing `ts`. The period start is inclusive."""
    return floor(seconds_between(_epoch(), ts) / period_seconds)


def period_start(index: ColumnOrName, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_add("SECOND", as_column(index) * period_seconds, _epoch())


def midnight(day: date) -> Column:
    """Return the start of a day as a `timestamp_ntz` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def date_of(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(ts).cast("date")


def week_of(ts: ColumnOrName) -> Column:
    """Return the Monday of the week containing `ts`."""
    return trunc(date_of(ts), "week")


def parse_leading_date(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd date. Return null if it is missing or invalid."""
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format yyyy-MM-ddTHH:mm:ss. Return null for anything else."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return regexp_extract(text, pattern, 0).try_cast("timestamp_ntz")
