"""The review fact table: one row per review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from mergemart.cleaning.reviews import REVIEW_STATES
from mergemart.functions.decimals import to_decimal_hours
from mergemart.operators.joins import lookup_join
from mergemart.operators.rules import first_violation, not_negative, one_of, required
from mergemart.operators.upsert import MergePolicy
from mergemart.sources.store import Store
from mergemart.warehouse.dates import Calendar, get_stored_calendar
from mergemart.warehouse.loading import LoadCounts, load
from mergemart.warehouse.repositories import with_repo_key
from mergemart.warehouse.tables import (
    FACT_PULL_REQUESTS,
    FACT_REVIEWS,
    QUARANTINED_REVIEWS,
)
from mergemart.warehouse.users import get_user_keys_by_login, with_user_key

# The reviewer, PR and submission time are immutable once loaded. Dismissals and edits update the other columns.
REVIEW_POLICY = MergePolicy(
    keep_first=(
        "pr_key",
        "repo_key",
        "github_pr_id",
        "reviewer_key",
        "submitted_at",
        "date_key",
        "first_extracted_at",
    )
)


def link_reviews_to_pull_requests(
    reviews: DataFrame, pull_request_facts: DataFrame
) -> DataFrame:
    """Add ``pr_key`` and ``github_pr_id`` to cleaned reviews that have a ``repo_key``; null if no PR fact matches.

    Reviews reference their PR by number. If multiple facts match, the oldest (lowest) ``pr_key`` is used.
    """
    join_keys = ["repo_key", "pr_number"]
    pr_lookup = pull_request_facts.groupBy(*join_keys).agg(
        F.min("pr_key").alias("pr_key"),
        min_by("github_pr_id", "pr_key").alias("github_pr_id"),
    )
    return lookup_join(reviews, pr_lookup, join_keys)


def validate_reviews(linked_reviews: DataFrame, calendar: Calendar) -> DataFrame:
    """Add a ``reason`` column with the first validation rule each linked review fails; null if it is valid."""
    rules = [
        required("unknown_repository", "repo_key"),
        required("unknown_pull_request", "pr_key"),
        required("time_missing", "submitted_at"),
        calendar.rule(),
        not_negative("negative_hours", "response_time_hours"),
        one_of("state_invalid", "review_state", REVIEW_STATES),
    ]
    return linked_reviews.withColumn("reason", first_violation(rules))


def to_review_facts(reviews: DataFrame) -> DataFrame:
    """Conform valid reviews to the fact table schema."""
    return reviews.withColumns(
        {
            "response_time_hours": to_decimal_hours(col("response_time_hours")),
            "first_extracted_at": col("extracted_at"),
            "last_extracted_at": col("extracted_at"),
        }
    )


def load_review_facts(store: Store, reviews: DataFrame) -> LoadCounts:
    """Resolve foreign keys for cleaned reviews, upsert the valid rows and quarantine the rest."""
    with store.transaction():
        linked_reviews = link_reviews_to_pull_requests(
            with_repo_key(store, reviews), store.read(FACT_PULL_REQUESTS)
        )
        return load(
            store,
            FACT_REVIEWS,
            validate_reviews(linked_reviews, get_stored_calendar(store)),
            REVIEW_POLICY,
            prepare=lambda df: with_user_key(
                to_review_facts(df),
                store.hold(get_user_keys_by_login(store)),
                "reviewer",
            ),
            quarantine=QUARANTINED_REVIEWS,
        )
