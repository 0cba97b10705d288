"""Warehouse table definitions. Facts are partitioned by month so reports and compaction can skip most partitions."""

from dataclasses import replace

from mergemart.cleaning.tables import CLEAN_PULL_REQUESTS, CLEAN_REVIEWS
from mergemart.sources.landing import (
    PULL_REQUEST_NATURAL_KEY,
    REPO_METADATA,
    REVIEW_NATURAL_KEY,
    USER_PROFILES,
)
from mergemart.sources.tables import BY_EXTRACTION_MONTH, BY_MONTH, Table
from mergemart.staging.tables import DELIVERY_KEY
from mergemart.staging.tracking import DEFAULT_BRANCH

DIM_DATE = Table(
    "dim_date",
    """date_key int, full_date date, year smallint, quarter smallint, month smallint,
    month_name string, week_of_year smallint, day_of_week smallint, day_name string,
    is_weekend boolean""",
    key=("date_key",),
)
DIM_REPOSITORIES = Table(
    "dim_repositories",
    """full_name string, repo_key bigint, github_repo_id bigint, org_name string, repo_name string,
    default_branch string, language string, is_private boolean,
    created_at timestamp, updated_at timestamp, is_enriched boolean,
    stand_in_for string, name_count bigint, loaded_at timestamp""",
    key=("full_name",),
    surrogate_key="repo_key",
    defaults={
        "default_branch": DEFAULT_BRANCH,
        "is_private": False,
        "is_enriched": False,
        "name_count": 1,
    },
)
# The same table in a warehouse keyed by GitHub ID. Fallback IDs may collide, so their key also includes the name.
DIM_REPOSITORIES_RENAME_AWARE = replace(
    DIM_REPOSITORIES, key=("github_repo_id", "stand_in_for")
)
# Every repository with metadata, keyed by ID, whether or not it has PRs.
DIM_REPOSITORIES_BY_ID = replace(
    DIM_REPOSITORIES, name="dim_repositories_by_id", key=("github_repo_id",)
)
DIM_USERS = Table(
    "dim_users",
    """github_user_id bigint, user_key bigint, login string, display_name string, avatar_url string,
    user_type string, first_seen_at timestamp, updated_at timestamp, is_enriched boolean""",
    key=("github_user_id",),
    surrogate_key="user_key",
    defaults={"user_type": "User", "is_enriched": False},
)

# ``opened_by`` is the author's original login, preserved even if the account is renamed or deleted.
FACT_PULL_REQUESTS = Table(
    "fact_pull_requests",
    """github_pr_id bigint, pr_key bigint, repo_key bigint, author_key bigint, opened_by string,
    date_key int, pr_number bigint, title string, state string,
    created_at timestamp, merged_at timestamp, closed_at timestamp,
    lines_added bigint, lines_deleted bigint, files_changed bigint,
    commits_count bigint, comments_count bigint, review_comments_count bigint,
    cycle_time_hours decimal(10,2), is_reviewed boolean, merge_method string, merge_method_basis string,
    first_extracted_at timestamp, last_extracted_at timestamp, loaded_at timestamp, month_key int""",
    key=("repo_key", "github_pr_id"),
    surrogate_key="pr_key",
    partitioning=BY_MONTH,
)
# The PR's natural key is denormalised onto each review so per-repository reports avoid a fact-to-fact join.
FACT_REVIEWS = Table(
    "fact_reviews",
    """github_review_id bigint, review_key bigint, pr_key bigint, repo_key bigint, github_pr_id bigint,
    reviewer_key bigint, date_key int, review_state string, submitted_at timestamp,
    response_time_hours decimal(10,2), comments_count bigint, is_first_review boolean,
    first_extracted_at timestamp, last_extracted_at timestamp, loaded_at timestamp, month_key int""",
    key=REVIEW_NATURAL_KEY,
    surrogate_key="review_key",
    partitioning=BY_MONTH,
)

ACTIVITY_MEASURES = ("open_prs", "merged_prs", "total_commits", "active_contributors")
FILE_MEASURES = ("test_file_count", "production_file_count", "test_coverage_ratio")
FACT_DAILY_REPO_METRICS = Table(
    "fact_daily_repo_metrics",
    """metric_key bigint, repo_key bigint, date_key int,
    open_prs bigint, merged_prs bigint, total_commits bigint, active_contributors bigint,
    test_file_count bigint, production_file_count bigint, test_coverage_ratio decimal(6,4),
    has_file_snapshot boolean, loaded_at timestamp, month_key int""",
    key=("repo_key", "date_key"),
    surrogate_key="metric_key",
    partitioning=BY_MONTH,
    defaults={
        **dict.fromkeys(
            (*ACTIVITY_MEASURES, "test_file_count", "production_file_count"), 0
        ),
        "has_file_snapshot": False,
    },
)

REPOSITORY_DAY_KEY = ("repo_full_name", "date_key")
FILE_SNAPSHOTS = Table(
    "file_snapshots",
    """repo_full_name string, date_key int, test_file_count bigint, production_file_count bigint,
    test_coverage_ratio decimal(6,4), month_key int""",
    key=REPOSITORY_DAY_KEY,
    partitioning=BY_MONTH,
)

# Quarantine tables store each rejected row in full, along with the rejection reason.
QUARANTINED_REPOSITORY_NAMES = Table(
    "quarantined_repository_names",
    "full_name string, reason string",
    key=("full_name",),
)
QUARANTINED_REPO_METADATA = Table(
    "quarantined_repo_metadata", f"{REPO_METADATA.ddl}, reason string", key=DELIVERY_KEY
)
QUARANTINED_USER_PROFILES = Table(
    "quarantined_user_profiles", f"{USER_PROFILES.ddl}, reason string", key=DELIVERY_KEY
)
QUARANTINED_PULL_REQUESTS = Table(
    "quarantined_pull_requests",
    f"{CLEAN_PULL_REQUESTS.ddl}, reason string",
    key=PULL_REQUEST_NATURAL_KEY,
)
QUARANTINED_REVIEWS = Table(
    "quarantined_reviews", f"{CLEAN_REVIEWS.ddl}, reason string", key=REVIEW_NATURAL_KEY
)

# State persisted between incremental runs. A PR version parsed from a payload references
# the detail API call that supplies its size metrics.
PULL_REQUEST_VERSIONS = Table(
    "pull_request_versions",
    f"{CLEAN_PULL_REQUESTS.ddl}, owner string, repo string, detail_pos bigint, extract_month int",
    key=(*PULL_REQUEST_NATURAL_KEY, "extracted_at"),
    partitioning=BY_EXTRACTION_MONTH,
)
LATEST_PULL_REQUESTS = Table(
    "latest_pull_requests",
    """repo_full_name string, pr_number bigint, author_login string, commits_count bigint,
    created_at timestamp, merged_at timestamp, closed_at timestamp, date_key int,
    ingest_pos bigint, extracted_at timestamp, month_key int""",
    key=PULL_REQUEST_NATURAL_KEY,
    partitioning=BY_MONTH,
)
REVIEW_RECORDS = Table(
    "review_records",
    """github_review_id bigint, repo_full_name string, pr_number bigint, reviewer_login string,
    reviewer_id bigint, review_state string, submitted_at timestamp, comments_count bigint,
    date_key int, ingest_pos bigint, extracted_at timestamp, extract_month int""",
    partitioning=BY_EXTRACTION_MONTH,
)
FIRST_REVIEW_RECORDS = Table(
    "first_review_records",
    """repo_full_name string, pr_number bigint, github_review_id bigint, submitted_at timestamp,
    ingest_pos bigint, extracted_at timestamp, extract_month int""",
    key=PULL_REQUEST_NATURAL_KEY,
    partitioning=BY_EXTRACTION_MONTH,
)
STATE_TABLES = (
    PULL_REQUEST_VERSIONS,
    LATEST_PULL_REQUESTS,
    REVIEW_RECORDS,
    FIRST_REVIEW_RECORDS,
)

STAR_TABLES = (
    DIM_DATE,
    DIM_REPOSITORIES,
    DIM_USERS,
    FACT_PULL_REQUESTS,
    FACT_REVIEWS,
    FACT_DAILY_REPO_METRICS,
)
