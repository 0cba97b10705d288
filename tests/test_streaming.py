"""Tests for streaming jobs: restarts, replayed batches and out-of-order records."""

import pytest
from pyspark.errors import StreamingQueryException

from mergemart.plans.payload_load import load_from_staging
from mergemart.sources.landing import (
    PR_PAYLOADS,
    RAW_PULL_REQUESTS,
    REVIEW_PAYLOADS,
    Landing,
)
from mergemart.staging.tables import LANDED_PULL_REQUESTS
from mergemart.streaming.payloads import land_payloads, build_landing_report
from mergemart.streaming.pull_requests import (
    LIVE_PULL_REQUESTS,
    merge_live_pull_requests,
)
from mergemart.streaming.review_activity import (
    MEASURES,
    REVIEW_ACTIVITY,
    merge_review_activity,
    review_sightings,
)
from mergemart.streaming.review_watch import (
    REVIEW_WATCH,
    merge_watch_events,
    union_watch_events,
)
from mergemart.streaming.runner import replay, start_merge_stream
from mergemart.warehouse.tables import QUARANTINED_PULL_REQUESTS
from tests.helpers import (
    at,
    write_landing_file,
    pull_request,
    pull_requests,
    review,
    reviews,
    values,
)


def test_replay_delivers_all_rows_in_multiple_batches_with_aqe_enabled(landing, store):
    write_landing_file(
        landing, RAW_PULL_REQUESTS, *[pull_request(pos, pos) for pos in range(10)]
    )
    batch_sizes = []

    def record_batch_size(_store, batch_df):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        batch_sizes.append(batch_df.count())

    start_merge_stream(
        replay(landing, RAW_PULL_REQUESTS), store, "count", record_batch_size
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 10


def test_single_file_landing_table_can_be_streamed(spark, sample_data, store):
    single_file_landing = Landing(spark, sample_data / "sf0.001")
    batch_sizes = []
    stream_df = single_file_landing.read_stream(RAW_PULL_REQUESTS)
    start_merge_stream(
        stream_df,
        store,
        "count",
        lambda _store, batch_df: batch_sizes.append(batch_df.count()),
    ).awaitTermination()
    assert batch_sizes == [single_file_landing.pull_requests().count()]


def test_stream_reprocesses_failed_batch_on_restart(landing, store):

    def run_stream(merge_fn):
        start_merge_stream(
            landing.read_stream(RAW_PULL_REQUESTS), store, "live", merge_fn
        ).awaitTermination()
        return values(store.read(LIVE_PULL_REQUESTS), "pr_number", "title")

    def merge_and_fail(target_store, batch_df):
        merge_live_pull_requests(target_store, batch_df)
        raise InterruptedError

    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        pull_request(1, 1, title="fresh", updated_at="2024-05-20T00:00:00Z"),
    )
    assert run_stream(merge_live_pull_requests) == [(1, "fresh")]

    stale_row = pull_request(
        2, 1, seen="2024-07-01", title="stale", updated_at="2024-05-10T00:00:00Z"
    )
    write_landing_file(
        landing, RAW_PULL_REQUESTS, stale_row, pull_request(3, 2, title="new")
    )
    with pytest.raises(StreamingQueryException):
        run_stream(merge_and_fail)
    assert store.read(LIVE_PULL_REQUESTS).count() == 1
    assert run_stream(merge_live_pull_requests) == [(1, "fresh"), (2, "new")]


def test_land_payloads_partitions_by_extract_date_and_drops_late_duplicates(
    landing, store
):
    # Synthetic payloads; the second is truncated.
    old_rows = [
        (pos, "acme", "app", text, at("2024-06-01"))
        for pos, text in enumerate(['{"id": 1, "number": 1}', '{"id'])
    ]
    new_row = (2, "acme", "app", '{"id": "1", "number": 1}', at("2025-03-01T23:00"))
    write_landing_file(landing, REVIEW_PAYLOADS)
    for batch in (old_rows, [new_row, *old_rows]):
        write_landing_file(landing, PR_PAYLOADS, *batch)
        land_payloads(
            store,
            landing.read_stream(PR_PAYLOADS),
            landing.read_stream(REVIEW_PAYLOADS),
        ).awaitTermination()
    assert values(build_landing_report(store), "staged_rows", "quarantined_rows") == [
        (1, 0),
        (1, 1),
    ]
    partition_dirs = sorted(
        path.split("/")[-2] for path in store.read(LANDED_PULL_REQUESTS).inputFiles()
    )
    assert partition_dirs == ["extract_date=2024-06-01", "extract_date=2025-03-01"]

    assert [load_from_staging(store) for _ in range(2)] == [True, False]
    assert values(store.read(QUARANTINED_PULL_REQUESTS), "extracted_at", "reason") == [
        (new_row[-1], "time_missing")
    ]


def test_review_activity_counts_each_review_once(spark, store):
    later_batch = [
        review(2, 10, 1, state="DISMISSED"),
        review(3, 11, 1, state="COMMENTED", reviewer_id=None),
    ]
    for batch in ([review(1, 10, 1)], later_batch, later_batch):
        merge_review_activity(store, review_sightings(reviews(spark, *batch)))
    assert values(store.read(REVIEW_ACTIVITY), *MEASURES) == [(2, 1, 1, 1)]


def test_review_watch_handles_early_reviews_reassigned_reviews_and_timeouts(
    spark, store
):
    def merge_and_get_statuses(new_pull_requests, new_reviews):
        events_df = union_watch_events(
            pull_requests(spark, *new_pull_requests), reviews(spark, *new_reviews)
        )
        merge_watch_events(store, events_df)
        return dict(values(store.read(REVIEW_WATCH), "pr_number", "status"))

    same_day = "2024-05-06T20:00"
    next_week = "2024-05-13"
    assert merge_and_get_statuses([], [review(1, 10, 1, same_day)]) == {}
    opened_prs = [pull_request(number, number, same_day) for number in (1, 2, 3)]
    assert merge_and_get_statuses(opened_prs, []) == {
        1: "answered",
        2: "waiting",
        3: "waiting",
    }
    undated_pr = pull_request(4, 3, next_week, created_at=None)
    assert merge_and_get_statuses([undated_pr], [review(2, 10, 77, next_week)]) == {
        1: "overdue",
        2: "overdue",
    }
