"""Tests for validation modes, the batch-level quality gate and constraint checks on stored tables."""

from decimal import Decimal

import pytest

from mergemart.cleaning.reviews import REVIEW_STATES
from mergemart.quality.constraints import STAR_CONSTRAINTS, count_constraint_violations
from mergemart.quality.gate import (
    BATCH_OUTCOMES,
    COMMITTED_PULL_REQUESTS,
    validate_and_commit_batches,
)
from mergemart.quality.validation import (
    ValidationError,
    raw_pull_request_validator,
    raw_review_validator,
)
from mergemart.sources.tables import SchemaError
from mergemart.warehouse.dates import load_calendar
from mergemart.warehouse.tables import FACT_DAILY_REPO_METRICS
from tests.helpers import (
    create_dataframe,
    pull_request,
    pull_requests,
    review,
    reviews,
    values,
)


def test_split_separates_valid_records_and_reports_all_violations(spark, store):
    validator = raw_pull_request_validator()
    violation_counts = validator.split(
        store,
        pull_requests(spark, pull_request(1, 1), pull_request(2, 0, state="Open")),
    )
    assert violation_counts == {"pr_number_not_positive": 1, "state_invalid": 1}
    assert values(store.read(validator.valid_table), "ingest_pos") == [(1,)]
    assert values(validator.violations(store), "ingest_pos", "bad_value") == [
        (2, "0"),
        (2, "Open"),
    ]


def test_strict_mode_fails_on_single_violation_without_committing(spark, store):
    reviews_df = reviews(spark, review(1, 10, 1), review(2, 11, 1, state="PENDING"))
    with pytest.raises(ValidationError, match="1 x state_invalid"):
        raw_review_validator().split(store, reviews_df, strict=True)
    assert store.version == 0
    assert (
        raw_review_validator(REVIEW_STATES).split(store, reviews_df, strict=True) == {}
    )


def test_missing_column_raises_schema_error(spark, store):
    with pytest.raises(SchemaError, match="submitted_at is missing"):
        raw_review_validator().split(store, reviews(spark).drop("submitted_at"))


def test_invalid_row_aborts_only_its_own_batch(spark, store):
    first_run_df = pull_requests(
        spark,
        pull_request(1, 1),
        pull_request(2, 2, state="locked"),
        pull_request(3, 1, repo_full_name="acme/other"),
        pull_request(
            4, 1, repo_full_name="acme/other", state="a repeat, which does not count"
        ),
        pull_request(5, 1, repo_full_name="lost"),
    )
    second_run_df = pull_requests(spark, pull_request(6, 1, seen="2024-06-02"))
    for records_df in (first_run_df, second_run_df, second_run_df):
        validate_and_commit_batches(store, records_df)
    assert values(store.read(COMMITTED_PULL_REQUESTS), "ingest_pos") == [(3,), (6,)]
    assert values(store.read(BATCH_OUTCOMES), "outcome") == [
        ("aborted",),
        ("committed",),
        ("committed",),
        ("skipped",),
    ]


def test_counts_constraint_violations_in_stored_rows(spark, store):
    load_calendar(store)
    base_row = {
        "metric_key": 1,
        "repo_key": 5,
        "date_key": 20240101,
        **FACT_DAILY_REPO_METRICS.defaults,
    }
    invalid_row = base_row | {
        "date_key": 19990101,
        "open_prs": None,
        "test_coverage_ratio": Decimal("1.5"),
    }
    store.replace(
        FACT_DAILY_REPO_METRICS,
        create_dataframe(spark, FACT_DAILY_REPO_METRICS.ddl, [base_row, invalid_row]),
    )
    table_constraints = [
        constraints
        for constraints in STAR_CONSTRAINTS
        if constraints.table is FACT_DAILY_REPO_METRICS
    ]
    violations_df = count_constraint_violations(store, table_constraints).filter(
        "violating_rows > 0"
    )
    assert dict(values(violations_df, "constraint_name", "violating_rows")) == {
        "foreign_key(date_key)": 1,
        "foreign_key(repo_key)": 2,
        "fraction(test_coverage_ratio)": 1,
        "not_null(open_prs)": 1,
        "unique(metric_key)": 2,
    }
