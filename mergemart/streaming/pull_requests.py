"""Tables updated incrementally from a stream of raw PR records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last
from pyspark.sql.streaming import StreamingQuery

from mergemart.cleaning.pull_requests import (
    parse_pull_request_records,
    with_merged_state,
)
from mergemart.operators.dedup import latest_first_order
from mergemart.operators.upsert import keep_best
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY
from mergemart.sources.store import Store
from mergemart.sources.tables import BY_MONTH, Table
from mergemart.streaming.runner import start_merge_stream
from mergemart.warehouse.daily_metrics import apply_late_records
from mergemart.warehouse.repositories import load_repositories

LIVE_PULL_REQUESTS = Table(
    "live_pull_requests",
    """repo_full_name string, pr_number bigint, ingest_pos bigint, github_pr_id bigint,
    title string, state string, updated_at timestamp, created_at timestamp, merged_at timestamp,
    cycle_time_hours double, date_key int, extracted_at timestamp, month_key int""",
    key=PULL_REQUEST_NATURAL_KEY,
    partitioning=BY_MONTH,
)


def keep_pull_requests_live(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts one row per PR. A stale record never overwrites a more recently updated one."""
    return start_merge_stream(
        records, store, "live_pull_requests", merge_live_pull_requests, every
    )


def merge_live_pull_requests(store: Store, records: DataFrame) -> None:
    """Upsert a micro-batch, ranking by ``updated_at`` first, since a later extraction can return a stale record."""
    latest_update_first = [desc_nulls_last("updated_at"), *latest_first_order()]
    keep_best(
        store,
        LIVE_PULL_REQUESTS,
        with_merged_state(parse_pull_request_records(records)),
        latest_update_first,
    )


def keep_daily_metrics_current(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the daily facts, restating past days when PRs merge, change date or arrive late."""
    return start_merge_stream(
        records, store, "daily_metrics", merge_daily_metrics, every
    )


def merge_daily_metrics(store: Store, records: DataFrame) -> None:
    """Merge a micro-batch: load its repositories, store its PRs, and recompute metrics for the affected days."""
    with store.transaction():
        load_repositories(store, records)
        apply_late_records(store, records)
