"""The date dimension."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    lit,
    month,
    quarter,
    rpad,
    weekday,
    weekofyear,
    year,
)

from mergemart.functions.times import date_key, is_weekend
from mergemart.operators.rules import Rule
from mergemart.operators.upsert import insert_missing
from mergemart.sources.store import Store
from mergemart.warehouse.loading import LoadCounts
from mergemart.warehouse.tables import DIM_DATE, STAR_TABLES

_PADDED_NAME_LENGTH = len("September")


class Calendar(NamedTuple):
    """The inclusive range of valid fact dates."""

    first: date = date(2020, 1, 1)
    last: date = date(2030, 12, 31)

    @property
    def day_count(self) -> int:
        """The number of days in the range."""
        return (self.last - self.first).days + 1

    def rule(self) -> Rule:
        """Return a rule requiring ``date_key`` to be in range. The dates are contiguous, so no join is needed."""
        first_key, last_key = (int(f"{day:%Y%m%d}") for day in self)
        return Rule(
            "outside_calendar",
            "date_key",
            ~col("date_key").between(first_key, last_key),
        )


DEFAULT_CALENDAR = Calendar()


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR, pad_names: bool = False
) -> DataFrame:
    """Build one row of date attributes per day. Weeks and weekdays follow ISO 8601 (Monday is day 1).

    ``pad_names`` right-pads month and day names with spaces to a fixed width, as SQL's ``TO_CHAR`` does.
    """
    day = col("full_date")
    month_name, day_name = date_format(day, "MMMM"), date_format(day, "EEEE")
    if pad_names:
        month_name, day_name = (
            rpad(name, _PADDED_NAME_LENGTH, " ") for name in (month_name, day_name)
        )
    offsets = spark.range(calendar.day_count, numPartitions=1)
    days = offsets.select(
        date_add(lit(calendar.first), col("id").cast("int")).alias("full_date")
    )
    attributes = {
        "date_key": date_key(day),
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": month_name,
        "week_of_year": weekofyear(day),
        "day_of_week": weekday(day) + 1,
        "day_name": day_name,
        "is_weekend": is_weekend(day),
    }
    return DIM_DATE.conform(days.withColumns(attributes))


def get_stored_calendar(store: Store) -> Calendar:
    """Return the warehouse's calendar, or the default if none has been loaded."""
    bounds = store.get_property("calendar")
    return Calendar(*map(date.fromisoformat, bounds)) if bounds else DEFAULT_CALENDAR


def load_calendar(store: Store, calendar: Calendar | None = None) -> LoadCounts:
    """Insert the missing dates of ``calendar``, filling any gap between it and the stored range."""
    with store.transaction():
        stored = get_stored_calendar(store)
        calendar = calendar or stored
        if not store.is_empty(DIM_DATE):
            calendar = Calendar(
                min(calendar.first, stored.first), max(calendar.last, stored.last)
            )
            if calendar == stored:
                return LoadCounts(calendar.day_count, skipped=0, upserted=0)
        inserted_count = insert_missing(
            store, DIM_DATE, build_date_dimension(store.spark, calendar)
        ).measured["row_count"]
        store.set_property("calendar", [day.isoformat() for day in calendar])
    return LoadCounts(calendar.day_count, skipped=0, upserted=inserted_count)


def create_warehouse(store: Store, calendar: Calendar | None = None) -> None:
    """Create any missing star schema tables and populate the date dimension. Safe to run at any time."""
    with store.transaction():
        store.create(*STAR_TABLES)
        load_calendar(store, calendar)
