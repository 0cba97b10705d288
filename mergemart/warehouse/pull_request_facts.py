"""The PR fact table: one row per repository and PR id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from mergemart.cleaning.pull_requests import PULL_REQUEST_STATES, with_merged_state
from mergemart.functions.decimals import to_decimal_hours
from mergemart.operators.rules import (
    Rule,
    first_violation,
    max_length,
    not_negative,
    one_of,
    required,
)
from mergemart.operators.upsert import MergePolicy
from mergemart.sources.store import Store
from mergemart.warehouse.dates import Calendar, get_stored_calendar
from mergemart.warehouse.loading import LoadCounts, load
from mergemart.warehouse.repositories import with_repo_key
from mergemart.warehouse.tables import FACT_PULL_REQUESTS, QUARANTINED_PULL_REQUESTS
from mergemart.warehouse.users import get_user_keys_by_login, with_user_key

MAX_TITLE_LENGTH = 1024

# The keep_first columns are immutable after a PR's first load. All others take the latest record's values, including nulls.
PULL_REQUEST_POLICY = MergePolicy(
    order=("ingest_pos",),
    keep_first=(
        "pr_number",
        "title",
        "author_key",
        "opened_by",
        "created_at",
        "date_key",
        "first_extracted_at",
    ),
)


def pull_request_constraints(calendar: Calendar) -> list[Rule]:
    """Return the rules that a clean PR must pass to be loaded as a fact, excluding the repository check."""
    state_rule = one_of("state_invalid", "state", PULL_REQUEST_STATES)
    return [
        required("time_missing", "created_at"),
        calendar.rule(),
        not_negative("negative_hours", "cycle_time_hours"),
        Rule(
            state_rule.name, state_rule.column, state_rule.broken & isnull("merged_at")
        ),
        max_length("title_too_long", "title", MAX_TITLE_LENGTH),
    ]


def validate_pull_requests(pull_requests: DataFrame, calendar: Calendar) -> DataFrame:
    """Add a ``reason`` column naming the first violated rule, if any. Expects clean PRs with a ``repo_key`` column."""
    rules = [
        required("unknown_repository", "repo_key"),
        *pull_request_constraints(calendar),
    ]
    return pull_requests.withColumn("reason", first_violation(rules))


def to_pull_request_facts(pull_requests: DataFrame) -> DataFrame:
    """Transform accepted PRs into fact rows."""
    return with_merged_state(pull_requests).withColumns(
        {
            "opened_by": col("author_login"),
            "cycle_time_hours": to_decimal_hours(col("cycle_time_hours")),
            "comments_count": coalesce("comments_count", lit(0)),
            "review_comments_count": coalesce("review_comments_count", lit(0)),
            "first_extracted_at": col("extracted_at"),
            "last_extracted_at": col("extracted_at"),
        }
    )


def load_pull_request_facts(store: Store, pull_requests: DataFrame) -> LoadCounts:
    """Look up dimension keys for clean PRs, upsert the valid rows and quarantine the rest."""
    with store.transaction():
        return load(
            store,
            FACT_PULL_REQUESTS,
            validate_pull_requests(
                with_repo_key(store, pull_requests), get_stored_calendar(store)
            ),
            PULL_REQUEST_POLICY,
            prepare=lambda df: with_user_key(
                to_pull_request_facts(df),
                store.hold(get_user_keys_by_login(store)),
                "author",
            ),
            quarantine=QUARANTINED_PULL_REQUESTS,
        )
