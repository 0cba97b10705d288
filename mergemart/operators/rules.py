"""Named row-level validation rules, evaluated together in a single pass."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    length,
    lit,
    struct,
    when,
)


class Rule(NamedTuple):
    """A validation rule that a row violates if ``broken`` is true. Null passes, as in a SQL CHECK constraint."""

    name: str
    column: str
    broken: Column


def required(name: str, column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(name, column, isnull(column))


def one_of(name: str, column: str, allowed: Sequence[str]) -> Rule:
    """Require the column to be non-null and exactly match one of the ``allowed`` values."""
    return Rule(name, column, isnull(column) | ~col(column).isin(*allowed))


def positive(name: str, column: str) -> Rule:
    """Require the column to be non-null and greater than 0."""
    return Rule(name, column, isnull(column) | (col(column) <= 0))


def not_negative(name: str, column: str) -> Rule:
    """Require the column to be null or at least 0."""
    return Rule(name, column, col(column) < 0)


def max_length(name: str, column: str, limit: int) -> Rule:
    """Require the column to be null or at most ``limit`` code points long."""
    return Rule(name, column, length(column) > limit)


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that the row violates, or null if all rules pass."""
    return coalesce(*[when(rule.broken, rule.name) for rule in rules])


def all_violations(rules: Sequence[Rule]) -> Column:
    """Return an array with a ``(rule, bad_value)`` struct for every rule that the row violates."""
    violations = [
        when(
            rule.broken,
            struct(
                lit(rule.name).alias("rule"),
                col(rule.column).cast("string").alias("bad_value"),
            ),
        )
        for rule in rules
    ]
    return array_compact(array(*violations))
