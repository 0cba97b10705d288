"""Clean table definitions and the jobs that rebuild them from raw records."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mergemart.cleaning.pull_requests import clean_pull_requests, flag_reviewed
from mergemart.cleaning.reviews import clean_reviews
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY, REVIEW_NATURAL_KEY
from mergemart.sources.store import Store
from mergemart.sources.tables import Table

logger = logging.getLogger(__name__)

CLEAN_PULL_REQUESTS = Table(
    "clean_pull_requests",
    """repo_full_name string, pr_number bigint, github_pr_id bigint, title string, state string,
    author_login string, author_id bigint,
    created_at timestamp, merged_at timestamp, closed_at timestamp,
    lines_added bigint, lines_deleted bigint, files_changed bigint,
    commits_count bigint, comments_count bigint, review_comments_count bigint,
    cycle_time_hours double, is_reviewed boolean, date_key int,
    ingest_pos bigint, extracted_at timestamp""",
    key=PULL_REQUEST_NATURAL_KEY,
)
CLEAN_REVIEWS = Table(
    "clean_reviews",
    """github_review_id bigint, pr_number bigint, repo_full_name string,
    reviewer_login string, reviewer_id bigint, review_state string, submitted_at timestamp,
    response_time_hours double, comments_count bigint, is_first_review boolean, date_key int,
    ingest_pos bigint, extracted_at timestamp""",
    key=REVIEW_NATURAL_KEY,
)


class CleaningCounts(NamedTuple):
    """Counts of raw records kept as clean rows and dropped as duplicates."""

    kept: int
    dropped: int


def write_clean_table(
    store: Store, table: Table, cleaned: DataFrame, raw: DataFrame
) -> CleaningCounts:
    """Overwrite ``table`` with ``cleaned`` and report how many duplicates were dropped from ``raw``."""
    write_metrics, raw_count = store.together(
        lambda: store.replace(table, cleaned), raw.count
    )
    counts = CleaningCounts(
        write_metrics["row_count"], raw_count - write_metrics["row_count"]
    )
    logger.info("%s: %d rows kept, %d repeated records dropped", table.name, *counts)
    return counts


def rebuild_clean_tables(
    store: Store,
    raw_pull_requests: DataFrame,
    raw_reviews: DataFrame,
    as_of: datetime | None = None,
) -> list[CleaningCounts]:
    """Atomically overwrite both clean tables, flagging reviewed PRs, and return the counts for each.

    If ``as_of`` is set, only records extracted before it are used. This gives a point-in-time
    rebuild from staging data alone.
    """
    if as_of is not None:
        as_of_filter = col("extracted_at") < lit(as_of)
        raw_pull_requests = raw_pull_requests.filter(as_of_filter)
        raw_reviews = raw_reviews.filter(as_of_filter)
    with store.transaction():
        # Reviews need only each PR's creation time, so deduplicating twice is cheaper than materializing full rows.
        pull_requests = CLEAN_PULL_REQUESTS.narrow(
            clean_pull_requests(raw_pull_requests)
        )
        review_counts = write_clean_table(
            store, CLEAN_REVIEWS, clean_reviews(raw_reviews, pull_requests), raw_reviews
        )
        flagged_prs = flag_reviewed(pull_requests, store.read(CLEAN_REVIEWS))
        return [
            write_clean_table(
                store, CLEAN_PULL_REQUESTS, flagged_prs, raw_pull_requests
            ),
            review_counts,
        ]
