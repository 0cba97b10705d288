"""End-to-end job for repositories fetched as GraphQL pages. Their records lack IDs, so they are not loaded as facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when

from mergemart.functions.times import hours_between, parse_timestamp
from mergemart.sources.landing import (
    GRAPHQL_PR_PAGES,
    GRAPHQL_REVIEW_PAGES,
    PULL_REQUEST_NATURAL_KEY,
    Landing,
)
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.staging import graphql

SWEPT_PULL_REQUESTS = Table(
    "swept_pull_requests",
    """repo_full_name string, pr_number bigint, title string, state string, author_login string, base_branch string,
    created_at timestamp, merged_at timestamp, closed_at timestamp, review_count bigint, extracted_at timestamp""",
)
SWEPT_REVIEWS = Table(
    "swept_reviews",
    """ingest_pos bigint, node_no int, repo_full_name string, pr_number bigint, reviewer_login string,
    state string, submitted_at timestamp""",
)
SWEPT_REPOSITORIES = Table(
    "swept_repositories", "repo_full_name string, listing_complete boolean"
)


def load_graphql_sweeps(store: Store, landing: Landing) -> None:
    """Overwrite the three sweep tables together from all landed pages, and report failed pages."""
    pr_pages = landing.read(GRAPHQL_PR_PAGES)
    review_pages = landing.read(GRAPHQL_REVIEW_PAGES)
    pull_requests = _parse_timestamps(
        graphql.flatten_pull_request_pages(pr_pages),
        "created_at",
        "merged_at",
        "closed_at",
    )
    store.together(
        lambda: store.replace(SWEPT_PULL_REQUESTS, pull_requests),
        lambda: store.replace(
            SWEPT_REVIEWS,
            _parse_timestamps(
                graphql.flatten_review_pages(review_pages), "submitted_at"
            ),
        ),
        lambda: store.replace(SWEPT_REPOSITORIES, graphql.get_listing_status(pr_pages)),
        lambda: graphql.report_failed_pages(pr_pages, GRAPHQL_PR_PAGES.name),
        lambda: graphql.report_failed_pages(review_pages, GRAPHQL_REVIEW_PAGES.name),
    )


def build_sweep_report(store: Store) -> DataFrame:
    """Summarise the sweep results per repository.

    Reports PR, merge and reviewed-merge counts, mean cycle and response hours, and whether the latest
    listing was fully paginated.
    """
    review_stats = (
        store.read(SWEPT_REVIEWS)
        .groupBy(*PULL_REQUEST_NATURAL_KEY)
        .agg(count("*").alias("fetched"), F.min("submitted_at").alias("first_at"))
    )
    is_reviewed = isnotnull("fetched") | (col("review_count") > 0)
    repo_metrics = (
        store.read(SWEPT_PULL_REQUESTS)
        .join(review_stats, list(PULL_REQUEST_NATURAL_KEY), "left")
        .groupBy("repo_full_name")
        .agg(
            count("*").alias("pr_count"),
            count("merged_at").alias("merged_count"),
            count_if(isnotnull("merged_at") & is_reviewed).alias("reviewed_merged"),
            _mean_hours_until("merged_at").alias("avg_cycle_hours"),
            _mean_hours_until("first_at").alias("avg_response_hours"),
        )
    )
    joined = store.read(SWEPT_REPOSITORIES).join(repo_metrics, "repo_full_name", "left")
    report = joined.fillna(0, ["pr_count", "merged_count", "reviewed_merged"])
    return report.select(*repo_metrics.columns, "listing_complete")


def _parse_timestamps(df: DataFrame, *timestamp_cols: str) -> DataFrame:
    return df.withColumns({name: parse_timestamp(col(name)) for name in timestamp_cols})


def _mean_hours_until(end_col: str) -> Column:
    hours = hours_between("created_at", end_col)
    return avg(when(hours >= 0, hours))
