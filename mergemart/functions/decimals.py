"""Exact decimal division with half-up rounding, for metrics that must be deterministic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, rint, when

from mergemart.functions.times import SECONDS_PER_HOUR


def safe_divide(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide integers or decimals, returning a ``decimal(precision, scale)`` or null on division by zero.

    Decimal division already rounds, and double rounding turns 0.04999996 into 0.1. Truncating the
    quotient to one extra digit before the final cast avoids this.
    """
    truncation_scale = scale + 1
    divisor = when(denominator != 0, denominator)
    truncated = call_function("div", numerator * 10**truncation_scale, divisor)
    return (truncated * lit(Decimal(1).scaleb(-truncation_scale))).cast(
        f"decimal({precision},{scale})"
    )


def mean(values: Column | str, scale: int) -> Column:
    """Aggregate the non-null decimal ``values`` to their mean, rounded to ``scale`` decimal places."""
    return safe_divide(F.sum(values), count(values), 10, scale)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return safe_divide(part * 100, total, 4, 1)


def to_decimal_hours(hours: Column) -> Column:
    """Convert hours with whole-second precision to the ``decimal(10,2)`` used by the fact tables.

    Converting back to seconds first prevents floating-point error when rounding ties such as 1.005.
    """
    seconds = rint(hours * SECONDS_PER_HOUR).cast("bigint")
    return safe_divide(seconds, lit(SECONDS_PER_HOUR), 10, 2)
