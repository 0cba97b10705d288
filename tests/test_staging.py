"""Tests for staging jobs: quarantine handling and idempotency. All payloads are synthetic."""

import json

import pytest

from mergemart.sources.landing import (
    GRAPHQL_PR_PAGES,
    PR_DETAILS,
    PR_PAYLOADS,
    REPO_METADATA,
    REPO_TRACKING,
)
from mergemart.staging import scans, tables
from mergemart.staging.batches import split_by_ingest_position
from mergemart.staging.graphql import find_failed_pages, get_listing_status
from mergemart.staging.loads import (
    LOADED_THROUGH,
    flatten_pull_requests,
    stage_tracked_pull_requests,
)
from mergemart.staging.retention import purge_history
from tests.helpers import at, create_dataframe, pull_request, pull_requests, values


def payload(ingest_pos, content, extracted_at="2024-06-01", repo="app"):
    return (
        ingest_pos,
        "acme",
        repo,
        content if isinstance(content, str) else json.dumps(content),
        at(extracted_at),
    )


def test_flatten_reports_missing_details_and_quarantines_malformed_payloads(
    spark, store
):
    rows = [
        payload(1, {"number": 1}),
        payload(2, {"number": 2, "draft": None}),
        payload(3, "<html>"),
    ]
    details = [
        (pos, "acme", "app", 1, pos * 10, 0, 1, None, at("2024-06-01"))
        for pos in (1, 2)
    ]
    inputs = create_dataframe(spark, PR_PAYLOADS.ddl, rows * 2), create_dataframe(
        spark, PR_DETAILS.ddl, details
    )
    for _ in range(2):
        assert flatten_pull_requests(store, *inputs) == {
            "row_count": 2,
            "without_detail": 1,
        }
    flat_df = store.read(tables.FLAT_PULL_REQUESTS)
    assert values(flat_df, "pr_number", "draft", "lines_added") == [
        (1, False, 20),
        (2, None, None),
    ]
    assert values(
        store.read(tables.QUARANTINED_PR_PAYLOADS), "reason", "raw_payload"
    ) == [("unreadable", "<html>")]


def test_staging_keeps_latest_record_across_runs_and_repo_renames(spark, store):
    tracking_df = create_dataframe(
        spark,
        REPO_TRACKING.ddl,
        [{"org": "acme", "repo": repo} for repo in ("app", "renamed")],
    )
    metadata_rows = [
        {"ingest_pos": 1, "github_repo_id": 7, "full_name": name}
        for name in ("acme/app", "acme/renamed")
    ]
    runs = {
        "first": [
            payload(1, {"id": 5, "number": 1}, "2024-07-01", "renamed"),
            payload(2, {"id": 6}),
        ],
        "late": [
            payload(3, {"id": 5, "number": 1}),
            payload(4, {"id": 8, "number": 1}, repo="untracked"),
        ],
    }
    for run_id, rows in runs.items():
        inputs = (
            create_dataframe(spark, PR_PAYLOADS.ddl, rows),
            PR_DETAILS.empty(spark),
            tracking_df,
        )
        stage_tracked_pull_requests(
            store,
            *inputs,
            create_dataframe(spark, REPO_METADATA.ddl, metadata_rows),
            run_id
        )
    assert values(
        store.read(tables.STAGED_PULL_REQUESTS), "repo_full_name", "run_id"
    ) == [("acme/renamed", "first")]
    assert values(
        store.read(tables.QUARANTINED_PR_PAYLOADS), "ingest_pos", "reason"
    ) == [(2, "keyless")]


def test_find_failed_pages_deduplicates_and_excludes_empty_pages(spark):
    pages = [{"ingest_pos": 1, "after_cursor": "c1"}] * 2 + [
        {"ingest_pos": 2, "nodes": []}
    ]
    assert values(
        find_failed_pages(create_dataframe(spark, GRAPHQL_PR_PAGES.ddl, pages)),
        "after_cursor",
    ) == [("c1",)]


def test_payload_that_closes_json_wrapper_array_is_quarantined(spark, store):
    raw_payload = '{"id":1,"number":1},"end of payload"] junk'
    flatten_pull_requests(
        store,
        create_dataframe(spark, PR_PAYLOADS.ddl, [payload(1, raw_payload)]),
        PR_DETAILS.empty(spark),
    )
    assert values(
        store.read(tables.QUARANTINED_PR_PAYLOADS), "reason", "raw_payload"
    ) == [("unreadable", raw_payload)]


def test_listing_is_complete_only_if_cursor_chain_links_first_and_last_page(spark):
    cursor_pairs_by_repo = {
        "long": [(None, "0"), *[(str(i), str(i + 1)) for i in range(20)], ("20", None)],
        "gap": [(None, "a"), ("b", None)],
        "loop apart": [(None, "a"), ("b", "c"), ("c", "d"), ("d", "b"), ("d", None)],
        "retried": [
            (None, "a"),
            ("a", "b"),
            ("a", "c"),
            ("x", "c"),
            ("c", "a"),
            ("c", None),
        ],
    }
    pages = [
        {
            "owner": "",
            "repo": repo,
            "after_cursor": after,
            "page_info": (end is not None, end),
            "nodes": [],
        }
        | {"extracted_at": at("2024-06-01")}
        for repo, cursor_pairs in cursor_pairs_by_repo.items()
        for after, end in cursor_pairs
    ]
    status_df = get_listing_status(create_dataframe(spark, GRAPHQL_PR_PAGES.ddl, pages))
    assert dict(values(status_df)) == {
        "/long": True,
        "/gap": False,
        "/loop apart": False,
        "/retried": True,
    }


def test_scan_includes_pull_requests_created_at_cutoff_or_at_unknown_time(spark):
    raw_df = pull_requests(
        spark,
        pull_request(1, 1, created_at="2024-05-06T10:00:00+02:00"),
        pull_request(2, 2, created_at="2024-05-06T07:59:59.9Z"),
        pull_request(3, 3, created_at="unknown", state="closed"),
    )
    assert values(
        scans.scan_pull_requests(raw_df, since=at("2024-05-06T08:00")), "pr_number"
    ) == [(1,), (3,)]
    assert values(scans.scan_pull_requests(raw_df, "open"), "pr_number") == [(1,), (2,)]
    with pytest.raises(ValueError, match="open, closed, all"):
        scans.scan_pull_requests(raw_df, "merged")


def test_high_water_mark_is_monotonic_and_rescan_is_idempotent(spark, store):
    scans.seed_high_water_marks(
        store,
        pull_requests(spark, pull_request(1, 1, updated_at="2024-05-10T00:00:00Z")),
    )
    incoming_df = pull_requests(
        spark, pull_request(2, 1, updated_at="2024-05-09T00:00:00Z"), pull_request(3, 2)
    )
    assert [scans.scan_updates(store, incoming_df) for _ in range(2)] == [1, 0]
    assert values(store.read(scans.UPDATED_PULL_REQUESTS), "ingest_pos") == [(3,)]
    assert values(store.read(scans.HIGH_WATER_MARKS), "new_mark") == [
        (at("2024-05-10"),)
    ]


def test_split_by_ingest_position_returns_each_row_once_in_order(spark):
    batches = [
        values(batch_df)
        for batch_df in split_by_ingest_position(spark.range(100).toDF("ingest_pos"), 3)
    ]
    assert len(batches) == 3 and all(batches)
    assert [pos for batch in batches for (pos,) in batch] == list(range(100))


def test_retention_purges_only_loaded_records_that_are_superseded(spark, store):
    history_table = tables.PULL_REQUEST_HISTORY
    versions = [
        (1, "2024-05-07"),
        (2, "2024-05-07"),
        (2, "2024-06-01"),
        (1, "2024-06-02"),
        (1, "2024-07-01"),
    ]
    staged_rows = [
        pull_request(pos, *version, staging_no=pos + 1)
        for pos, version in enumerate(versions)
    ]
    store.replace(
        history_table, create_dataframe(spark, history_table.ddl, staged_rows)
    )
    july_files = store.read(history_table, ["202407"]).inputFiles()

    purge_history(store)
    assert store.read(history_table).count() == 5
    store.set_property(LOADED_THROUGH, 3)
    for _ in range(2):
        purge_history(store)
        assert values(store.read(history_table), "ingest_pos") == [(2,), (3,), (4,)]
    assert store.read(history_table, ["202407"]).inputFiles() == july_files
