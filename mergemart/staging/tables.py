"""Staging table definitions. Source timestamps are stored as the raw strings returned by GitHub."""

from mergemart.sources.landing import (
    PR_DETAILS,
    RAW_PULL_REQUESTS,
    RAW_REVIEWS,
    REVIEW_NATURAL_KEY,
)
from mergemart.sources.tables import BY_EXTRACTION_DAY, BY_EXTRACTION_MONTH, Table

DELIVERY_KEY = ("ingest_pos",)

# One flattened record per readable payload.
FLAT_PULL_REQUESTS = Table(
    "flat_pull_requests", f"{RAW_PULL_REQUESTS.ddl}, has_detail boolean"
)
FLAT_REVIEWS = Table("flat_reviews", RAW_REVIEWS.ddl)

# Every valid record with its payload, until retention purges it. ``staging_no`` is the batch sequence number.
_PULL_REQUEST_DDL = f"{RAW_PULL_REQUESTS.ddl}, owner string, repo string, raw_payload string, staging_no bigint"
_REVIEW_DDL = f"{RAW_REVIEWS.ddl}, raw_payload string, staging_no bigint"
PULL_REQUEST_HISTORY = Table(
    "pull_request_history",
    f"{_PULL_REQUEST_DDL}, extract_month int",
    key=DELIVERY_KEY,
    partitioning=BY_EXTRACTION_MONTH,
)
REVIEW_HISTORY = Table(
    "review_history",
    f"{_REVIEW_DDL}, extract_month int",
    key=DELIVERY_KEY,
    partitioning=BY_EXTRACTION_MONTH,
)
# PR sizes are stored separately, since a detail response may land before or after its PR.
DETAIL_HISTORY = Table(
    "detail_history", f"{PR_DETAILS.ddl}, run_id string, staging_no bigint"
)

# Streaming history. A redelivered record has the same extraction date, so deduplication scans only that partition.
LANDED_PULL_REQUESTS = Table(
    "landed_pull_requests",
    f"{_PULL_REQUEST_DDL}, extract_date date",
    key=DELIVERY_KEY,
    partitioning=BY_EXTRACTION_DAY,
)
LANDED_REVIEWS = Table(
    "landed_reviews",
    f"{_REVIEW_DDL}, extract_date date",
    key=DELIVERY_KEY,
    partitioning=BY_EXTRACTION_DAY,
)

# The latest record of each PR and review in the tracked repositories.
STAGED_PULL_REQUESTS = Table(
    "staged_pull_requests",
    f"{RAW_PULL_REQUESTS.ddl}, github_repo_id bigint, raw_payload string, extract_month int",
    key=("github_pr_id", "github_repo_id"),
    partitioning=BY_EXTRACTION_MONTH,
)
STAGED_REVIEWS = Table(
    "staged_reviews",
    f"""{RAW_REVIEWS.ddl}, github_pr_id bigint, github_repo_id bigint, body string,
    raw_payload string, extract_month int""",
    key=REVIEW_NATURAL_KEY,
    partitioning=BY_EXTRACTION_MONTH,
)

_QUARANTINED_PAYLOAD_DDL = """ingest_pos bigint, repo_full_name string, pr_number bigint, reason string,
    raw_payload string, extracted_at timestamp"""
QUARANTINED_PR_PAYLOADS = Table(
    "quarantined_pr_payloads", _QUARANTINED_PAYLOAD_DDL, key=DELIVERY_KEY
)
QUARANTINED_REVIEW_PAYLOADS = Table(
    "quarantined_review_payloads", _QUARANTINED_PAYLOAD_DDL, key=DELIVERY_KEY
)
