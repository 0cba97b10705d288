"""Predefined reports that read a landing-zone directory and do not require a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mergemart.analytics import (
    cycle_time,
    networks,
    people,
    review_coverage,
    summaries,
    throughput,
)
from mergemart.analytics.file_trends import with_snapshot_deltas
from mergemart.cleaning.pull_requests import clean_pull_requests
from mergemart.cleaning.reviews import get_latest_reviews
from mergemart.defaults import ORGANISATION
from mergemart.operators.joins import semi_join
from mergemart.session import materialize
from mergemart.sources.landing import (
    PULL_REQUEST_NATURAL_KEY,
    RAW_REVIEWS,
    REPO_FILES,
    REPO_METADATA,
    REPO_TRACKING,
    REVIEW_NATURAL_KEY,
    USER_PROFILES,
    Landing,
)
from mergemart.staging.batches import get_latest_extraction_time
from mergemart.warehouse.dates import DEFAULT_CALENDAR, Calendar
from mergemart.warehouse.file_snapshots import count_files
from mergemart.warehouse.star import DerivedStarSchema


def transform_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall cycle time, review coverage and first response time using only the transform step."""
    landing = Landing(spark, data_dir)
    return summaries.compute_overall_summary(landing.pull_requests(), landing.reviews())


def org_repo_summary(
    spark: SparkSession, data_dir: str, organisation: str = ORGANISATION
) -> DataFrame:
    """Return PR and review counts, mean cycle time and review coverage for an organisation's repositories."""
    landing = Landing(spark, data_dir)
    is_in_org = col("repo_full_name").startswith(f"{organisation}/")
    # A review can move between repositories, so keep every version of any review ever seen in the organisation.
    raw_reviews = landing.reviews()
    reviews = materialize(
        semi_join(raw_reviews, raw_reviews.filter(is_in_org), REVIEW_NATURAL_KEY).drop(
            "commit_id", "html_url"
        )
    )
    star = DerivedStarSchema(landing.pull_requests().filter(is_in_org), reviews)
    return summaries.repository_summary(star, organisation).drop("org_name")


def org_quarter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery metrics per organisation and quarter, with subtotals for each and a grand total."""
    return summaries.quarterly_scorecard(_build_star_schema(spark, data_dir))


def weekly_cycle_time(
    spark: SparkSession, data_dir: str, repository: str | None = None
) -> DataFrame:
    """Return the mean time from creation to merge per repository and merge week."""
    star = DerivedStarSchema(
        Landing(spark, data_dir).pull_requests(), RAW_REVIEWS.empty(spark)
    )
    return cycle_time.cycle_time_by_week(star, repository)


def rolling_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 28-day mean and median cycle time per repository."""
    return cycle_time.compute_rolling_cycle_time(_load_pull_requests(spark, data_dir))


def cycle_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup, review and merge-wait hours for each merged PR."""
    return review_coverage.compute_cycle_time_phases(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir)
    )


def pr_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merge, review and cycle time metrics by repository language and PR size band."""
    metadata = Landing(spark, data_dir).read(REPO_METADATA)
    return cycle_time.summarize_by_pr_size(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir), metadata
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of cycle time and time to first review, per organisation and overall."""
    prs_with_first_review = review_coverage.with_first_review(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir)
    )
    return cycle_time.compute_latency_percentiles(prs_with_first_review)


def weekly_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged PRs per repository and week, labelled with the calendar year of the merge."""
    return throughput.count_merges_by_week(_load_pull_requests(spark, data_dir))


def weekly_merge_counts_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged PRs per repository and ISO week, without splitting weeks at the year boundary."""
    return throughput.count_merges_by_week(
        _load_pull_requests(spark, data_dir), iso_year=True
    )


def weekly_merge_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly merge counts per repository, with the week-over-week change."""
    return throughput.compute_merge_trend(_load_pull_requests(spark, data_dir))


def open_pr_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed or merged, and still-open PRs per repository and day, up to the latest extraction."""
    raw_pull_requests = Landing(spark, data_dir).pull_requests()
    last_extracted_at = get_latest_extraction_time(raw_pull_requests)
    calendar = (
        Calendar(last=last_extracted_at.date())
        if last_extracted_at
        else DEFAULT_CALENDAR
    )
    return throughput.compute_daily_backlog(
        clean_pull_requests(raw_pull_requests), calendar
    )


def review_responsiveness(
    spark: SparkSession, data_dir: str, repository: str | None = None
) -> DataFrame:
    """Return the mean, minimum and maximum time to first review per repository."""
    return review_coverage.first_response_times(
        _build_star_schema(spark, data_dir), repository
    )


def time_to_first_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PR's first review and the hours from creation to that review."""
    prs_with_first_review = review_coverage.with_first_review(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir)
    )
    return prs_with_first_review.select(
        *PULL_REQUEST_NATURAL_KEY,
        "review_count",
        "first_review_id",
        "first_review_at",
        "hours_to_first_review",
    )


def merged_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of merged PRs with any review and with a pre-merge review, per repository."""
    return review_coverage.compute_merged_coverage(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir)
    )


def human_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review coverage per repository, excluding bot reviews."""
    profiles = Landing(spark, data_dir).read(USER_PROFILES)
    return review_coverage.compute_human_coverage(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir), profiles
    )


def approval_state_at_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merged PR's approvals and open change requests as of merge time."""
    return review_coverage.count_approvals_at_merge(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir)
    )


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review, PR and repository counts and mean response time per reviewer and review state."""
    return people.activity_by_verdict(_build_star_schema(spark, data_dir))


def author_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PRs, merges, median cycle time, and reviews received and given per author, across login changes."""
    return people.summarize_delivery_by_author(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir)
    )


def top_reviewers_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top three reviewers, with their share of its reviewed PRs."""
    return people.get_top_reviewers(_load_reviews(spark, data_dir))


def approx_active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contributors per organisation and month, with subtotals and a grand total."""
    landing = Landing(spark, data_dir)
    return people.active_contributors(landing.pull_requests(), landing.reviews())


def review_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the author-reviewer graph."""
    profiles = Landing(spark, data_dir).read(USER_PROFILES)
    return networks.find_review_communities(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir), profiles
    )


def reviewer_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank score, a measure of how much others depend on their reviews."""
    return networks.compute_reviewer_pagerank(
        _load_pull_requests(spark, data_dir), _load_reviews(spark, data_dir)
    )


def stacked_pr_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked PRs, each resolved to the root PR of its stack."""
    return networks.find_pull_request_stacks(_load_pull_requests(spark, data_dir))


def file_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked repository's test-file counts with deltas between snapshots."""
    landing = Landing(spark, data_dir)
    return with_snapshot_deltas(
        count_files(landing.read(REPO_FILES), landing.read(REPO_TRACKING))
    )


def _load_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_pull_requests(Landing(spark, data_dir).pull_requests())


def _load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_reviews(Landing(spark, data_dir).reviews())


def _build_star_schema(spark: SparkSession, data_dir: str) -> DerivedStarSchema:
    landing = Landing(spark, data_dir)
    return DerivedStarSchema(landing.pull_requests(), landing.reviews())
