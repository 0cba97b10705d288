"""Predefined warehouse loads that run against a landing zone directory.

Each function loads the tables it needs into a new temporary store and returns the stored rows,
with foreign keys resolved to names and GitHub IDs.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from mergemart.cleaning.pull_requests import clean_pull_requests
from mergemart.cleaning.reviews import clean_reviews
from mergemart.defaults import CUT_OFF
from mergemart.operators.joins import flag_matching, lookup_join
from mergemart.sources.landing import (
    RAW_REVIEWS,
    REPO_FILES,
    REPO_METADATA,
    REPO_TRACKING,
    USER_PROFILES,
    Landing,
)
from mergemart.sources.store import Store
from mergemart.staging.batches import split_by_ingest_position, split_by_extraction_time
from mergemart.warehouse import daily_metrics, repositories, tables, users
from mergemart.warehouse.dates import load_calendar
from mergemart.warehouse.file_snapshots import count_files, load_file_snapshots
from mergemart.warehouse.from_raw import (
    load_dimensions,
    load_pull_requests,
    load_pull_requests_and_reviews,
)
from mergemart.warehouse.key_registry import PULL_REQUEST_KEYS, register_pull_requests
from mergemart.warehouse.merge_methods import fill_merge_methods
from mergemart.warehouse.pull_request_facts import load_pull_request_facts
from mergemart.warehouse.review_facts import load_review_facts
from mergemart.warehouse.tables import (
    ACTIVITY_MEASURES,
    FILE_MEASURES,
    REPOSITORY_DAY_KEY,
)
from mergemart.warehouse.views import (
    DATE_ATTRIBUTES,
    VW_DAILY_METRICS,
    VW_PULL_REQUESTS,
    VW_REVIEWS,
)

logger = logging.getLogger(__name__)

_NAME_PARTS = ("org_name", "repo_name")
_REPOSITORY_DETAILS = ("default_branch", "language", "is_private")
_USER_DETAILS = ("login", "display_name", "avatar_url", "user_type")
_PULL_REQUEST_ID = ("repo_full_name", "github_pr_id")
_PULL_REQUEST_OUTCOME = (
    "merged_at",
    "closed_at",
    "lines_added",
    "lines_deleted",
    "files_changed",
    "commits_count",
    "comments_count",
    "review_comments_count",
    "cycle_time_hours",
)
_REVIEW_MEASURES = ("response_time_hours", "comments_count", "is_first_review")
_DAILY_METRICS = (*REPOSITORY_DAY_KEY, *ACTIVITY_MEASURES, *FILE_MEASURES)


def dim_repositories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the repository dimension from raw PR records, using fallback IDs and default values."""
    store = Store.scratch(spark)
    repositories.load_repositories(store, Landing(spark, data_dir).pull_requests())
    dim_df = store.read(tables.DIM_REPOSITORIES)
    return dim_df.select(
        "full_name", "repo_key", "github_repo_id", *_NAME_PARTS, *_REPOSITORY_DETAILS
    )


def dim_repositories_upsert(
    spark: SparkSession, data_dir: str, batch_count: int = 2
) -> DataFrame:
    """Upsert all repository metadata by name, in batches, and return the dimension."""
    store = Store.scratch(spark)
    for batch in split_by_ingest_position(
        Landing(spark, data_dir).read(REPO_METADATA), batch_count
    ):
        repositories.upsert_repositories_by_name(store, batch)
    dim_df = store.read(tables.DIM_REPOSITORIES)
    return dim_df.select(
        "full_name", "repo_key", "github_repo_id", *_NAME_PARTS, *_REPOSITORY_DETAILS
    )


def dim_repositories_rename_merge(
    spark: SparkSession, data_dir: str, batch_count: int = 2
) -> DataFrame:
    """Upsert all repository metadata by ID, in batches, and flag names shared by multiple IDs."""
    store = Store.scratch(spark)
    for batch in split_by_ingest_position(
        Landing(spark, data_dir).read(REPO_METADATA), batch_count
    ):
        repositories.upsert_repositories_by_id(store, batch)
    conflicts = repositories.find_conflicting_names(store)
    logger.info("%d repository names are held by several ids", conflicts.count())
    return flag_matching(
        store.read(tables.DIM_REPOSITORIES_BY_ID),
        conflicts,
        ["full_name"],
        "name_clash",
    ).select(
        "github_repo_id",
        "full_name",
        *_NAME_PARTS,
        *_REPOSITORY_DETAILS,
        "created_at",
        "updated_at",
        "name_clash"
    )


def dim_repositories_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the repository dimension and replace its placeholder values with fetched metadata."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    repositories.load_repositories(store, landing.pull_requests())
    repositories.enrich_repositories(store, landing.read(REPO_METADATA))
    return store.read(tables.DIM_REPOSITORIES).select(
        "full_name",
        "github_repo_id",
        *_REPOSITORY_DETAILS,
        "created_at",
        "updated_at",
        "is_enriched"
    )


def dim_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension from raw PR and review records."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    users.load_users(store, landing.pull_requests(), landing.reviews())
    return store.read(tables.DIM_USERS).select(
        "github_user_id", "user_key", *_USER_DETAILS
    )


def dim_users_upsert(
    spark: SparkSession, data_dir: str, batch_count: int = 2
) -> DataFrame:
    """Upsert all profiles into the user dimension, in batches, and flag logins shared by multiple IDs."""
    store = Store.scratch(spark)
    for batch in split_by_ingest_position(
        Landing(spark, data_dir).read(USER_PROFILES), batch_count
    ):
        users.upsert_user_profiles(store, batch)
    conflicts = users.find_conflicting_logins(store)
    logger.info("%d logins are held by several ids", conflicts.count())
    return flag_matching(
        store.read(tables.DIM_USERS), conflicts, ["login"], "login_clash"
    ).select(
        "github_user_id",
        "user_key",
        *_USER_DETAILS,
        "first_seen_at",
        "updated_at",
        "login_clash"
    )


def dim_users_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension and enrich it with display names, avatars and account types from profiles."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    users.load_users(store, landing.pull_requests(), landing.reviews())
    users.enrich_users(store, landing.read(USER_PROFILES))
    return store.read(tables.DIM_USERS).select(
        "github_user_id", *_USER_DETAILS, "is_enriched"
    )


def fact_pull_requests_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the PR fact table from all raw records in a single batch."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    load_pull_requests(store, landing.pull_requests(), landing.reviews())
    pr_cols = (
        "author_user_id",
        "date_key",
        "pr_number",
        "title",
        "state",
        "created_at",
    )
    return VW_PULL_REQUESTS.read(
        store,
        *_PULL_REQUEST_ID,
        "pr_key",
        *pr_cols,
        *_PULL_REQUEST_OUTCOME,
        "is_reviewed",
        "merge_method"
    )


def fact_pull_requests_upsert(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Upsert PR facts in two batches: records extracted before ``cut_off``, then the rest."""
    raw_pull_requests = Landing(spark, data_dir).pull_requests()
    store = Store.scratch(spark)
    load_dimensions(store, raw_pull_requests, RAW_REVIEWS.empty(spark))
    for batch in split_by_extraction_time(raw_pull_requests, cut_off):
        load_pull_request_facts(store, clean_pull_requests(batch))
    facts = VW_PULL_REQUESTS.read(
        store, "repo_full_name", *tables.FACT_PULL_REQUESTS.columns
    )
    pr_cols = (
        "pr_number",
        "title",
        col("opened_by").alias("author_login"),
        "created_at",
        "date_key",
    )
    return facts.select(
        *_PULL_REQUEST_ID,
        *pr_cols,
        "state",
        *_PULL_REQUEST_OUTCOME,
        _get_load_action(cut_off)
    )


def merge_method_derivation(
    spark: SparkSession, data_dir: str, default: str | None = None
) -> DataFrame:
    """Return PR facts with each merged PR's merge method, where it can be inferred, and the basis for it."""
    raw_pull_requests = Landing(spark, data_dir).pull_requests()
    store = Store.scratch(spark)
    load_pull_requests(store, raw_pull_requests, RAW_REVIEWS.empty(spark))
    fill_merge_methods(store, clean_pull_requests(raw_pull_requests), default)
    return VW_PULL_REQUESTS.read(
        store,
        *_PULL_REQUEST_ID,
        "pr_number",
        "state",
        "merged_at",
        "merge_method",
        "merge_method_basis"
    )


def fact_reviews_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review fact table from all raw records in a single batch."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    load_pull_requests_and_reviews(store, landing.pull_requests(), landing.reviews())
    review_cols = ("reviewer_user_id", "date_key", "review_state", "submitted_at")
    return VW_REVIEWS.read(
        store,
        "github_review_id",
        "review_key",
        *_PULL_REQUEST_ID,
        *review_cols,
        *_REVIEW_MEASURES
    )


def fact_reviews_upsert(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Upsert review facts in two batches: records extracted before ``cut_off``, then the rest."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    raw_pull_requests = landing.pull_requests()
    raw_reviews = landing.reviews()
    load_pull_requests(store, raw_pull_requests, raw_reviews)
    for batch in split_by_extraction_time(raw_reviews, cut_off):
        load_review_facts(
            store, clean_reviews(batch, clean_pull_requests(raw_pull_requests))
        )
    facts = VW_REVIEWS.read(store, "repo_full_name", *tables.FACT_REVIEWS.columns)
    review_cols = ("submitted_at", "date_key", "review_state")
    return facts.select(
        "github_review_id",
        *_PULL_REQUEST_ID,
        *review_cols,
        *_REVIEW_MEASURES,
        _get_load_action(cut_off)
    )


def fact_daily_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily metrics fact table from PR activity only."""
    store = Store.scratch(spark)
    _load_daily_activity(store, Landing(spark, data_dir))
    return VW_DAILY_METRICS.read(store, *_DAILY_METRICS)


def daily_metrics_with_test_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily metrics fact table from both PR activity and test-file snapshots."""
    store = Store.scratch(spark)
    _load_daily_metrics(store, Landing(spark, data_dir))
    return VW_DAILY_METRICS.read(store, *_DAILY_METRICS)


def daily_metrics_late_refresh(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Report how late-arriving records (extracted at or after ``cut_off``) change the daily activity metrics."""
    raw_pull_requests = Landing(spark, data_dir).pull_requests()
    store = Store.scratch(spark)
    table = tables.FACT_DAILY_REPO_METRICS
    repositories.load_repositories(store, raw_pull_requests)

    def load_and_read_activity(batch: DataFrame, struct_name: str) -> DataFrame:
        daily_metrics.apply_late_records(store, batch)
        return store.read(table).select(
            *table.key, struct(*ACTIVITY_MEASURES).alias(struct_name)
        )

    on_time_df, late_df = split_by_extraction_time(raw_pull_requests, cut_off)
    comparison_df = load_and_read_activity(on_time_df, "before").join(
        load_and_read_activity(late_df, "after"), list(table.key), "full"
    )
    change_type = (
        when(isnull("before"), "inserted")
        .when(isnull("after"), "deleted")
        .when(col("before") != col("after"), "updated")
        .otherwise("unchanged")
    )
    repo_names = store.read(tables.DIM_REPOSITORIES).select(
        "repo_key", col("full_name").alias("repo_full_name")
    )
    return lookup_join(comparison_df, repo_names, ["repo_key"]).select(
        *REPOSITORY_DAY_KEY, "after.*", change_type.alias("change")
    )


def file_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily test and production file counts for every tracked repository."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    load_file_snapshots(store, landing.read(REPO_FILES), landing.read(REPO_TRACKING))
    return store.read(tables.FILE_SNAPSHOTS).select(*REPOSITORY_DAY_KEY, *FILE_MEASURES)


def surrogate_key_assignment(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Register PRs in two batches split at ``cut_off`` and return their surrogate keys after each batch."""
    store = Store.scratch(spark)
    first_batch, second_batch = split_by_extraction_time(
        Landing(spark, data_dir).pull_requests(), cut_off
    )
    register_pull_requests(store, first_batch, batch_no=1)
    first_load_keys = store.read(PULL_REQUEST_KEYS).select(
        *_PULL_REQUEST_ID, col("pr_key").alias("first_load_key")
    )
    register_pull_requests(store, second_batch, batch_no=2)
    comparison_df = store.read(PULL_REQUEST_KEYS).join(
        first_load_keys, list(_PULL_REQUEST_ID), "left"
    )
    return comparison_df.select(
        *_PULL_REQUEST_ID, "first_batch", "first_load_key", "pr_key"
    )


def vw_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the PR view with repository, author and date attributes, and return its main columns."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    load_pull_requests(store, landing.pull_requests(), landing.reviews())
    users.enrich_users(store, landing.read(USER_PROFILES))
    fact_cols = (
        "pr_number",
        "title",
        "state",
        "created_at",
        "merged_at",
        "cycle_time_hours",
        "is_reviewed",
        "date_key",
    )
    dim_cols = (
        "repo_name",
        "org_name",
        "author_login",
        "author_name",
        *DATE_ATTRIBUTES,
        "is_weekend",
    )
    return VW_PULL_REQUESTS.create(store).select(
        *_PULL_REQUEST_ID, *fact_cols, *dim_cols
    )


def vw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the review view with repository, reviewer and date attributes, and return its main columns."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    load_pull_requests_and_reviews(store, landing.pull_requests(), landing.reviews())
    users.enrich_users(store, landing.read(USER_PROFILES))
    fact_cols = (
        "github_review_id",
        "github_pr_id",
        "review_state",
        "submitted_at",
        *_REVIEW_MEASURES,
        "date_key",
    )
    dim_cols = (
        "repo_full_name",
        "repo_name",
        "org_name",
        "reviewer_login",
        "reviewer_name",
        *DATE_ATTRIBUTES,
    )
    return VW_REVIEWS.create(store).select(*fact_cols, *dim_cols)


def vw_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the daily metrics view with repository and date attributes, and return its main columns."""
    store = Store.scratch(spark)
    _load_daily_metrics(store, Landing(spark, data_dir))
    dim_cols = ("repo_name", "org_name", *DATE_ATTRIBUTES, "is_weekend")
    return VW_DAILY_METRICS.create(store).select(*_DAILY_METRICS, *dim_cols)


def _load_daily_activity(store: Store, landing: Landing) -> None:
    raw_pull_requests = landing.pull_requests()
    store.together(
        lambda: load_calendar(store),
        lambda: repositories.load_repositories(store, raw_pull_requests),
    )
    daily_metrics.load_daily_activity(store, clean_pull_requests(raw_pull_requests))


def _load_daily_metrics(store: Store, landing: Landing) -> None:
    _load_daily_activity(store, landing)
    daily_metrics.load_file_counts(
        store, count_files(landing.read(REPO_FILES), landing.read(REPO_TRACKING))
    )


def _get_load_action(cut_off: datetime) -> Column:
    """Label each fact row as kept, updated or inserted by the batch extracted at or after ``cut_off``."""
    return (
        when(col("last_extracted_at") < lit(cut_off), "kept")
        .when(col("first_extracted_at") < lit(cut_off), "updated")
        .otherwise("inserted")
        .alias("action")
    )
