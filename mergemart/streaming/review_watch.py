"""Monitor the PR and review streams for PRs that miss the 24-hour first-review SLA."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from mergemart.cleaning.pull_requests import parse_pull_request_records
from mergemart.cleaning.reviews import review_records
from mergemart.operators.dedup import latest_first_order
from mergemart.operators.joins import lookup_join
from mergemart.operators.upsert import MergePolicy, keep_best, upsert
from mergemart.session import cached
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY, REVIEW_NATURAL_KEY
from mergemart.sources.store import Store
from mergemart.sources.tables import BY_MONTH, Table
from mergemart.staging.batches import get_latest_extraction_time
from mergemart.streaming.runner import start_merge_stream
from mergemart.warehouse.tables import LATEST_PULL_REQUESTS

REVIEW_SLA = timedelta(hours=24)

# The latest record of each PR and review. Stored separately because other jobs may be ahead of this stream.
WATCHED_PULL_REQUESTS = replace(LATEST_PULL_REQUESTS, name="watched_pull_requests")
WATCHED_REVIEWS = Table(
    "watched_reviews",
    """github_review_id bigint, repo_full_name string, pr_number bigint, submitted_at timestamp,
    date_key int, ingest_pos bigint, extracted_at timestamp, month_key int""",
    key=REVIEW_NATURAL_KEY,
    partitioning=BY_MONTH,
)
REVIEW_WATCH = Table(
    "review_watch",
    """repo_full_name string, pr_number bigint, created_at timestamp, first_review_at timestamp,
    status string, date_key int, month_key int""",
    key=PULL_REQUEST_NATURAL_KEY,
    partitioning=BY_MONTH,
)

_EVENT_TIME_PROPERTY = "review_watch.clock"


def watch_first_reviews(
    store: Store,
    raw_pull_requests: DataFrame,
    raw_reviews: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each PR's status: ``answered``, ``ended``, ``waiting`` or ``overdue``."""
    events = union_watch_events(raw_pull_requests, raw_reviews)
    return start_merge_stream(events, store, "review_watch", merge_watch_events, every)


def union_watch_events(
    raw_pull_requests: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Union PR and review records so that a single transaction processes a batch of each."""
    pull_requests = WATCHED_PULL_REQUESTS.conform(
        parse_pull_request_records(raw_pull_requests)
    )
    reviews = WATCHED_REVIEWS.conform(review_records(raw_reviews))
    return pull_requests.withColumn("is_review", lit(False)).unionByName(
        reviews.withColumn("is_review", lit(True)), allowMissingColumns=True
    )


def merge_watch_events(store: Store, events: DataFrame) -> None:
    """Merge a batch from ``union_watch_events`` and recompute the status of every PR it may affect.

    This covers changed PRs, PRs that gain or lose a review, and waiting PRs, whose deadline may have
    passed. The current event time is the latest extraction time seen so far.
    """
    with store.transaction(), cached(events) as batch:
        waiting_keys = _read_waiting_pull_requests(store)
        event_time, pr_changes, review_changes = store.together(
            lambda: _advance_event_time(store, get_latest_extraction_time(batch)),
            lambda: keep_best(
                store,
                WATCHED_PULL_REQUESTS,
                batch.filter("NOT is_review"),
                latest_first_order(),
            ),
            lambda: keep_best(
                store, WATCHED_REVIEWS, batch.filter("is_review"), latest_first_order()
            ),
        )
        changed_keys = pr_changes.touched(*PULL_REQUEST_NATURAL_KEY).union(
            review_changes.touched(*PULL_REQUEST_NATURAL_KEY)
        )
        affected_keys = store.hold(changed_keys.union(waiting_keys).distinct())
        affected_prs = store.hold(store.read(WATCHED_PULL_REQUESTS, like=affected_keys))
        statuses = with_review_status(
            affected_prs, store.read(WATCHED_REVIEWS, like=affected_keys), event_time
        )
        upsert(
            store,
            REVIEW_WATCH,
            statuses,
            MergePolicy(delete_where="created_at IS NULL"),
        )


def with_review_status(
    pull_requests: DataFrame, reviews: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Add each PR's first review time within the SLA and its ``status`` at ``as_of``."""
    deadline = timestamp_seconds(
        unix_seconds("created_at") + int(REVIEW_SLA.total_seconds())
    )
    first_reviews = (
        lookup_join(
            reviews,
            pull_requests.select(*PULL_REQUEST_NATURAL_KEY, "created_at"),
            PULL_REQUEST_NATURAL_KEY,
            "inner",
        )
        .filter(col("submitted_at").between(col("created_at"), deadline))
        .groupBy(*PULL_REQUEST_NATURAL_KEY)
        .agg(F.min("submitted_at").alias("first_review_at"))
    )
    status = (
        when(isnotnull("first_review_at"), "answered")
        .when(least("merged_at", "closed_at") <= deadline, "ended")
        .when(deadline > lit(as_of), "waiting")
        .otherwise("overdue")
    )
    return pull_requests.join(
        first_reviews, list(PULL_REQUEST_NATURAL_KEY), "left"
    ).withColumn("status", status)


def _get_event_time(store: Store) -> datetime | None:
    iso_timestamp = store.get_property(_EVENT_TIME_PROPERTY)
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def _read_waiting_pull_requests(store: Store) -> DataFrame:
    """Return the keys of waiting PRs. They were all opened within the SLA window, so earlier partitions are pruned."""
    first_month = (
        int(f"{event_time - REVIEW_SLA:%Y%m}")
        if (event_time := _get_event_time(store))
        else 0
    )
    return (
        store.read(REVIEW_WATCH)
        .filter(f"month_key >= {first_month} AND status = 'waiting'")
        .select(*PULL_REQUEST_NATURAL_KEY)
    )


def _advance_event_time(store: Store, seen: datetime | None) -> datetime | None:
    event_time = _get_event_time(store)
    if seen and (event_time is None or seen > event_time):
        store.set_property(_EVENT_TIME_PROPERTY, seen.isoformat())
        return seen
    return event_time
