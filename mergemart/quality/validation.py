"""Validate raw and clean records against their declared schemas and row-level data quality rules."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
)

from mergemart.cleaning.pull_requests import PULL_REQUEST_STATES
from mergemart.cleaning.reviews import SUBMITTED_STATES
from mergemart.cleaning.tables import CLEAN_PULL_REQUESTS, CLEAN_REVIEWS
from mergemart.functions.times import parse_timestamp
from mergemart.operators.rules import (
    Rule,
    all_violations,
    first_violation,
    not_negative,
    one_of,
    positive,
    required,
)
from mergemart.sources.landing import RAW_PULL_REQUESTS, RAW_REVIEWS
from mergemart.sources.store import Store
from mergemart.sources.tables import Table

VALIDATION_MODES = ("skip", "report", "fail")

logger = logging.getLogger(__name__)


class ValidationError(ValueError):
    """Raised when rows fail validation in strict mode; ``failures`` maps each violated rule to its row count."""

    def __init__(self, table: Table, failures: dict[str, int]) -> None:
        super().__init__(
            f"{table.name}: "
            + ", ".join(f"{count} x {rule}" for rule, count in failures.items())
        )
        self.failures = failures


class Validator(NamedTuple):
    """Validates DataFrames against a table's declared schema and row-level rules."""

    table: Table
    rules: Sequence[Rule]

    @property
    def valid_table(self) -> Table:
        """The output table for rows that pass every rule."""
        return Table(f"valid_{self.table.name}", self.table.ddl)

    @property
    def rejected_table(self) -> Table:
        """The quarantine table for rejected rows, with all declared columns and an array of rule violations."""
        violations_ddl = "violations array<struct<rule: string, bad_value: string>>"
        return Table(
            f"rejected_{self.table.name}", f"{self.table.ddl}, {violations_ddl}"
        )

    def report(
        self, store: Store, df: DataFrame, strict: bool = False
    ) -> dict[str, int]:
        """Write the rejected rows and return the row count for each violated rule.

        If ``strict``, any violation raises ``ValidationError``, which rolls back an open transaction.
        """
        self.table.check(df)
        rejected_df = df.filter(isnotnull(first_violation(self.rules))).withColumn(
            "violations", all_violations(self.rules)
        )
        rule_metrics = {
            rule.name: count_if(array_contains("violations.rule", rule.name))
            for rule in self.rules
        }
        counts = store.replace(self.rejected_table, rejected_df, measures=rule_metrics)
        failures = {name: counts[name] for name in rule_metrics if counts[name]}
        logger.info(
            "%s: %d rows rejected %s", self.table.name, counts["row_count"], failures
        )
        if strict and failures:
            raise ValidationError(self.table, failures)
        return failures

    def split(
        self, store: Store, df: DataFrame, strict: bool = False
    ) -> dict[str, int]:
        """Like ``report``, but also write the valid rows. If strict validation fails, neither table changes."""
        self.table.check(df)
        valid_df = df.filter(isnull(first_violation(self.rules)))
        failures, _ = store.together(
            lambda: self.report(store, df, strict),
            lambda: store.replace(self.valid_table, valid_df),
        )
        return failures

    def violations(self, store: Store) -> DataFrame:
        """Return the stored rejected rows, exploded to one row per violated ``rule`` with its ``bad_value``."""
        return (
            store.read(self.rejected_table)
            .select("*", inline("violations"))
            .drop("violations")
        )

    def failure_counts(self, df: DataFrame) -> DataFrame:
        """Return ``checked`` and ``failed`` row counts for each rule, plus overall counts under ``any``."""
        conditions = {rule.name: rule.broken for rule in self.rules} | {
            "any": isnotnull(first_violation(self.rules))
        }
        counts_df = df.agg(
            F.count("*").alias("checked"),
            *[count_if(conditions[name]).alias(name) for name in conditions],
        )
        return counts_df.unpivot("checked", list(conditions), "rule", "failed")


def raw_pull_request_validator() -> Validator:
    """Build the raw PR validator: positive number, parseable timestamps in chronological order and known state."""
    created_at = parse_timestamp(col("created_at"))
    merged_at = parse_timestamp(col("merged_at"))
    rules = [
        positive("pr_number_not_positive", "pr_number"),
        Rule("created_at_invalid", "created_at", created_at.isNull()),
        Rule(
            "merged_at_invalid",
            "merged_at",
            isnotnull("merged_at") & merged_at.isNull(),
        ),
        Rule("merged_before_created", "merged_at", merged_at < created_at),
        one_of("state_invalid", "state", PULL_REQUEST_STATES),
    ]
    return Validator(RAW_PULL_REQUESTS, rules)


def raw_review_validator(allowed_states: Sequence[str] = SUBMITTED_STATES) -> Validator:
    """Build the raw review validator: required ID and login, positive PR number, valid timestamp and allowed state."""
    rules = [
        required("review_id_missing", "github_review_id"),
        positive("pr_number_not_positive", "pr_number"),
        Rule(
            "submitted_at_invalid",
            "submitted_at",
            parse_timestamp(col("submitted_at")).isNull(),
        ),
        one_of("state_invalid", "state", allowed_states),
        required("reviewer_missing", "reviewer_login"),
    ]
    return Validator(RAW_REVIEWS, rules)


def clean_pull_request_validator() -> Validator:
    """Build the clean PR validator: the raw PR rules on typed columns, plus non-negative cycle time."""
    rules = [
        positive("pr_number_not_positive", "pr_number"),
        required("created_at_missing", "created_at"),
        Rule(
            "merged_before_created", "merged_at", col("merged_at") < col("created_at")
        ),
        not_negative("cycle_time_negative", "cycle_time_hours"),
        one_of("state_invalid", "state", PULL_REQUEST_STATES),
    ]
    return Validator(CLEAN_PULL_REQUESTS, rules)


def clean_review_validator(
    allowed_states: Sequence[str] = SUBMITTED_STATES,
) -> Validator:
    """Build the clean review validator: the raw rules (except ID) on typed columns, plus non-negative response time."""
    rules = [
        positive("pr_number_not_positive", "pr_number"),
        required("submitted_at_missing", "submitted_at"),
        one_of("state_invalid", "review_state", allowed_states),
        required("reviewer_missing", "reviewer_login"),
        not_negative("response_time_negative", "response_time_hours"),
    ]
    return Validator(CLEAN_REVIEWS, rules)


def validate_clean_rows(
    store: Store,
    pull_requests_df: DataFrame,
    reviews_df: DataFrame,
    mode: str = "report",
) -> None:
    """Validate clean PRs and reviews. Set ``mode`` to ``report`` violations, ``fail`` on any or ``skip`` validation."""
    if mode not in VALIDATION_MODES:
        raise ValueError(
            f"validation must be one of {', '.join(VALIDATION_MODES)}, not {mode!r}"
        )
    if mode != "skip":
        store.together(
            lambda: clean_pull_request_validator().report(
                store, pull_requests_df, strict=mode == "fail"
            ),
            lambda: clean_review_validator().report(
                store, reviews_df, strict=mode == "fail"
            ),
        )
