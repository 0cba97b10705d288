"""The star schema interface for reports, read from a warehouse or derived on the fly from raw records."""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mergemart.cleaning.pull_requests import clean_pull_requests, flag_reviewed
from mergemart.cleaning.reviews import clean_reviews, get_latest_reviews
from mergemart.functions.names import is_full_repo_name
from mergemart.operators.dedup import fold
from mergemart.sources.store import Store
from mergemart.warehouse.dates import DEFAULT_CALENDAR, Calendar
from mergemart.warehouse.loading import filter_accepted
from mergemart.warehouse.pull_request_facts import (
    PULL_REQUEST_POLICY,
    to_pull_request_facts,
    validate_pull_requests,
)
from mergemart.warehouse.repositories import extract_repositories
from mergemart.warehouse.review_facts import to_review_facts, validate_reviews
from mergemart.warehouse.tables import (
    DIM_REPOSITORIES,
    DIM_USERS,
    FACT_PULL_REQUESTS,
    FACT_REVIEWS,
)
from mergemart.warehouse.users import (
    LOGIN_OCCURRENCE_ORDER,
    extract_logins,
    with_user_key,
)


class StarSchema(Protocol):
    """Dimensions and facts, linked by ``repo_key``, ``user_key`` and ``pr_key``."""

    def repositories(self) -> DataFrame:
        """Return the repository dimension."""

    def users(self) -> DataFrame:
        """Return the user dimension."""

    def pull_requests(self, *columns: str) -> DataFrame:
        """Return the given columns of the PR fact table."""

    def reviews(self, *columns: str) -> DataFrame:
        """Return the given columns of the review fact table."""


@dataclass(frozen=True)
class StoredStarSchema(StarSchema):
    """A star schema backed by the tables of a loaded warehouse."""

    store: Store

    def repositories(self) -> DataFrame:
        return self.store.read(DIM_REPOSITORIES)

    def users(self) -> DataFrame:
        return self.store.read(DIM_USERS)

    def pull_requests(self, *columns: str) -> DataFrame:
        return self.store.read(FACT_PULL_REQUESTS).select(*columns)

    def reviews(self, *columns: str) -> DataFrame:
        return self.store.read(FACT_REVIEWS).select(*columns)


@dataclass(frozen=True)
class DerivedStarSchema(StarSchema):
    """A star schema computed lazily from raw records, equivalent to a full reload but without any writes.

    Applies the same validation and merge rules as the warehouse loads, and runs only the joins that the
    requested columns need. Names, IDs and ingestion positions are used in place of surrogate keys.
    """

    raw_pull_requests: DataFrame
    raw_reviews: DataFrame
    calendar: Calendar = DEFAULT_CALENDAR

    def repositories(self) -> DataFrame:
        return filter_accepted(extract_repositories(self.raw_pull_requests)).withColumn(
            "repo_key", col("full_name")
        )

    def users(self) -> DataFrame:
        logins = filter_accepted(
            extract_logins(self.raw_pull_requests, self.raw_reviews)
        )
        return fold(logins, DIM_USERS.key, LOGIN_OCCURRENCE_ORDER).withColumn(
            "user_key", col("github_user_id")
        )

    def pull_requests(self, *columns: str) -> DataFrame:
        df = self._loadable_pull_requests
        key_cols = FACT_PULL_REQUESTS.key
        policy = PULL_REQUEST_POLICY
        if "is_reviewed" in columns:
            df = flag_reviewed(df, get_latest_reviews(self.raw_reviews))
        if "author_key" in columns:
            df = with_user_key(df, self.users(), "author")
        projected_df = df.selectExpr(
            *dict.fromkeys([*key_cols, *policy.order, *columns])
        )
        return fold(projected_df, key_cols, policy.order, policy.keep_first).selectExpr(
            *columns
        )

    def reviews(self, *columns: str) -> DataFrame:
        pr_key_cols = ("pr_key", "github_pr_id")
        pr_facts = self.pull_requests(
            "repo_key", "pr_number", "created_at", *pr_key_cols
        )
        linked_reviews = clean_reviews(
            self.raw_reviews,
            pr_facts.withColumnRenamed("repo_key", "repo_full_name"),
            carry=pr_key_cols,
        )
        df = to_review_facts(
            filter_accepted(
                validate_reviews(_with_name_as_key(linked_reviews), self.calendar)
            )
        )
        if "reviewer_key" in columns:
            df = with_user_key(df, self.users(), "reviewer")
        return df.selectExpr(*columns)

    @cached_property
    def _loadable_pull_requests(self) -> DataFrame:
        validated_df = validate_pull_requests(
            _with_name_as_key(clean_pull_requests(self.raw_pull_requests)),
            self.calendar,
        )
        return to_pull_request_facts(filter_accepted(validated_df)).withColumn(
            "pr_key", col("ingest_pos")
        )


def get_repository_names(
    star: StarSchema, repository: str | None = None, organisation: str | None = None
) -> DataFrame:
    """Return ``(repo_key, repo_full_name, org_name)`` rows, optionally filtered by repository or organisation."""
    repo_names = star.repositories().select(
        "repo_key", col("full_name").alias("repo_full_name"), "org_name"
    )
    if repository is not None:
        repo_names = repo_names.filter(col("repo_full_name") == repository)
    if organisation is not None:
        repo_names = repo_names.filter(col("org_name") == organisation)
    return repo_names


def _with_name_as_key(df: DataFrame) -> DataFrame:
    return df.filter(is_full_repo_name("repo_full_name")).withColumn(
        "repo_key", col("repo_full_name")
    )
