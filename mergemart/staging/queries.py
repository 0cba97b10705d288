"""Entry points that run staging jobs on a landing folder. Jobs that write use a scratch store."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from mergemart.defaults import CUT_OFF
from mergemart.functions.times import utc_date
from mergemart.sources.landing import (
    GRAPHQL_PR_PAGES,
    GRAPHQL_REVIEW_PAGES,
    PR_DETAILS,
    PR_PAYLOADS,
    PULL_REQUEST_NATURAL_KEY,
    RAW_PULL_REQUESTS,
    RAW_REVIEWS,
    REPO_METADATA,
    REPO_TRACKING,
    REVIEW_PAYLOADS,
    Landing,
)
from mergemart.sources.store import Store
from mergemart.staging import graphql, loads, scans, tables
from mergemart.staging.batches import split_by_extraction_time
from mergemart.staging.retention import purge_history
from mergemart.staging.tracking import get_tracking_status


def pr_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened record per readable PR payload, with its size from the detail response."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    loads.flatten_pull_requests(
        store, landing.read(PR_PAYLOADS), landing.read(PR_DETAILS)
    )
    return store.read(tables.FLAT_PULL_REQUESTS).drop("run_id", "has_detail")


def review_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened record per readable review payload, with its body length."""
    store = Store.scratch(spark)
    loads.flatten_reviews(store, Landing(spark, data_dir).read(REVIEW_PAYLOADS))
    return store.read(tables.FLAT_REVIEWS).drop("run_id")


def stage_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the PRs of all tracked repositories and return the latest record of each, with its payload."""
    store = Store.scratch(spark)
    _stage_pull_requests(store, Landing(spark, data_dir), run_id=str(uuid.uuid4()))
    return store.read(tables.STAGED_PULL_REQUESTS).select(
        "github_pr_id",
        "github_repo_id",
        *PULL_REQUEST_NATURAL_KEY,
        "state",
        "author_login",
        "created_at",
        "updated_at",
        "lines_added",
        "raw_payload",
        "extracted_at",
    )


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the reviews of all staged PRs and return the latest record of each, with its PR's ids."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    run_id = str(uuid.uuid4())
    _stage_pull_requests(store, landing, run_id)
    loads.stage_tracked_reviews(store, landing.read(REVIEW_PAYLOADS), run_id)
    return store.read(tables.STAGED_REVIEWS).select(
        "github_review_id",
        "github_pr_id",
        "github_repo_id",
        *PULL_REQUEST_NATURAL_KEY,
        "reviewer_login",
        "state",
        "submitted_at",
        "body",
        "extracted_at",
    )


def pr_lookback_scan(
    spark: SparkSession,
    data_dir: str,
    state: str = "closed",
    since: datetime | None = None,
) -> DataFrame:
    """Return the PRs in ``state`` created at or after ``since`` (default: 90-day lookback), with review counts."""
    landing = Landing(spark, data_dir)
    raw = landing.pull_requests()
    selected = scans.scan_pull_requests(
        raw, state, since or scans.get_lookback_start(raw)
    )
    review_counts = (
        landing.reviews()
        .groupBy(*PULL_REQUEST_NATURAL_KEY)
        .agg(count_distinct("github_review_id").alias("review_count"))
    )
    prs_with_counts = selected.join(
        review_counts, list(PULL_REQUEST_NATURAL_KEY), "left"
    ).fillna({"review_count": 0})
    return prs_with_counts.select(
        *PULL_REQUEST_NATURAL_KEY, "github_pr_id", "created_at", "review_count"
    )


def review_lookback_scan(
    spark: SparkSession,
    data_dir: str,
    state: str = "all",
    since: datetime | None = None,
) -> DataFrame:
    """Return the review records of PRs in ``state`` created at or after ``since`` (default: 90-day lookback)."""
    landing = Landing(spark, data_dir)
    raw = landing.pull_requests()
    selected = scans.scan_pull_requests(
        raw, state, since or scans.get_lookback_start(raw)
    )
    return scans.scan_reviews(landing.reviews(), selected).select(*RAW_REVIEWS.columns)


def high_water_mark_scan(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return each repository's update counts and new high-water mark for records extracted at or after ``cut_off``."""
    store = Store.scratch(spark)
    processed, new_records = split_by_extraction_time(
        Landing(spark, data_dir).pull_requests(), cut_off
    )
    scans.seed_high_water_marks(store, processed)
    scans.scan_updates(store, new_records)
    return store.read(scans.HIGH_WATER_MARKS)


def graphql_pull_requests_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened record per PR listed in the GraphQL pages."""
    pages = Landing(spark, data_dir).read(GRAPHQL_PR_PAGES)
    graphql.report_failed_pages(pages, GRAPHQL_PR_PAGES.name)
    return graphql.flatten_pull_request_pages(pages)


def graphql_reviews_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened record per review from each PR's latest successful GraphQL extraction."""
    pages = Landing(spark, data_dir).read(GRAPHQL_REVIEW_PAGES)
    graphql.report_failed_pages(pages, GRAPHQL_REVIEW_PAGES.name)
    return graphql.flatten_review_pages(pages)


def tracked_repositories_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings, PR count and data freshness of each repository that is configured or has data."""
    landing = Landing(spark, data_dir)
    return get_tracking_status(landing.read(REPO_TRACKING), landing.pull_requests())


def staging_retention(
    spark: SparkSession, data_dir: str, loaded_before: datetime = CUT_OFF
) -> DataFrame:
    """Stage the raw records, purge those that are loaded and superseded, and count kept and purged rows per day."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    history_tables = {
        RAW_PULL_REQUESTS: tables.PULL_REQUEST_HISTORY,
        RAW_REVIEWS: tables.REVIEW_HISTORY,
    }
    store.together(
        lambda: store.replace(tables.PULL_REQUEST_HISTORY, landing.pull_requests()),
        lambda: store.replace(tables.REVIEW_HISTORY, landing.reviews()),
    )

    def count_rows_by_day(count_column: str) -> DataFrame:
        day = utc_date("extracted_at").alias("extract_date")
        pull_requests, reviews = (
            store.read(history).select(lit(source.name).alias("source"), day)
            for source, history in history_tables.items()
        )
        return (
            pull_requests.union(reviews)
            .groupBy("source", "extract_date")
            .agg(count("*").alias(count_column))
        )

    staged_counts = count_rows_by_day("staged_rows")
    purge_history(store, is_loaded=col("extracted_at") < lit(loaded_before))
    counts = staged_counts.join(
        count_rows_by_day("kept_rows"), ["source", "extract_date"], "left"
    ).fillna(0)
    return counts.withColumn("purged_rows", col("staged_rows") - col("kept_rows")).drop(
        "staged_rows"
    )


def _stage_pull_requests(store: Store, landing: Landing, run_id: str) -> None:
    inputs = [
        landing.read(table)
        for table in (PR_PAYLOADS, PR_DETAILS, REPO_TRACKING, REPO_METADATA)
    ]
    loads.stage_tracked_pull_requests(store, *inputs, run_id=run_id)
