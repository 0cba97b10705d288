"""Timestamp, UTC date and week label expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    extract,
    floor,
    lit,
    lpad,
    make_date,
    month,
    quarter,
    substring_index,
    unix_micros,
    unix_seconds,
    weekday,
    weekofyear,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_STRICT_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"Z\z"
_LENIENT_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def parse_timestamp(text: Column, lenient: bool = False) -> Column:
    """Parse a timestamp like ``2024-05-06T07:08:09Z``. Other formats and invalid dates return null.

    ``lenient`` also accepts fractional seconds and an offset such as ``+02:00`` in place of ``Z``.
    """
    is_well_formed = text.rlike(
        _LENIENT_TIMESTAMP_PATTERN if lenient else _STRICT_TIMESTAMP_PATTERN
    )
    return when(is_well_formed, text.try_cast("timestamp"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded hours from ``start`` to ``end``, or null if either is null."""
    return seconds_between(start, end) / float(SECONDS_PER_HOUR)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def month_key(date: Column | str) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(date) * 100 + month(date)


def date_key(date: Column | str) -> Column:
    """Convert a date to the yyyyMMdd integer key used by the date dimension."""
    return month_key(date) * 100 + dayofmonth(date)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return make_date(floor(key / 10000), floor(key / 100) % 100, key % 100)


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing ``date``."""
    return date_sub(date, weekday(date))


def is_weekend(date: Column | str) -> Column:
    """Return true if ``date`` is a Saturday or Sunday."""
    return weekday(date) >= 5


def week_label(date: Column | str, iso_year: bool = False) -> Column:
    """Format a date as its calendar year and ISO week number, such as ``2024-W07``.

    These can be inconsistent at year boundaries: 2024-12-30 becomes ``2024-W01``. Set ``iso_year``
    to use the ISO week-numbering year instead, which gives ``2025-W01``.
    """
    year = extract(lit("YEAROFWEEK"), date) if iso_year else F.year(date)
    week = lpad(weekofyear(date).cast("string"), 2, "0")
    return concat(year.cast("string"), lit("-W"), week)


def month_label(date: Column) -> Column:
    """Format a date as a month label, such as ``2024-07``."""
    return substring_index(date.cast("string"), "-", 2)


def quarter_label(date: Column | str) -> Column:
    """Format a date as a quarter label, such as ``2024-Q3``."""
    return concat(F.year(date).cast("string"), lit("-Q"), quarter(date).cast("string"))
