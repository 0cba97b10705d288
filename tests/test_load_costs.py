"""Scan and shuffle costs of the load jobs with automatic broadcast joins disabled. All records are synthetic."""

import pytest
from pyspark.sql.functions import isnull

from mergemart.cleaning.tables import CLEAN_PULL_REQUESTS, rebuild_clean_tables
from mergemart.plans import payload_load
from mergemart.plans.incremental_load import run_incremental_load
from mergemart.sources.landing import (
    PR_DETAILS,
    PR_PAYLOADS,
    RAW_PULL_REQUESTS,
    RAW_REVIEWS,
)
from mergemart.staging.loads import LOADED_THROUGH, stage_new_payloads
from mergemart.staging.retention import purge_history
from mergemart.staging.tables import PULL_REQUEST_HISTORY, QUARANTINED_PR_PAYLOADS
from mergemart.warehouse import increments, tables
from mergemart.warehouse.dates import create_warehouse
from tests.helpers import (
    at,
    counting_scans,
    counting_shuffles,
    create_dataframe,
    write_landing_file,
    pull_request,
    pull_requests,
    review,
    reviews,
    values,
)


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_purge_does_not_shuffle_retained_payloads(spark, store):
    staging_fields = {"raw_payload": "{}", "staging_no": 1}
    records = [
        pull_request(number, number, **staging_fields) for number in range(1, 50)
    ]
    superseded = pull_request(99, 1, **staging_fields)
    store.append(
        PULL_REQUEST_HISTORY,
        create_dataframe(spark, PULL_REQUEST_HISTORY.ddl, [*records, superseded]),
    )
    store.set_property(LOADED_THROUGH, 1)
    with counting_shuffles("raw_payload") as shuffle_counts:
        purge_history(store)
    assert sum(shuffle_counts) == 0
    assert values(store.read(PULL_REQUEST_HISTORY), "ingest_pos") == [
        (number,) for number in range(1, 50)
    ]


def test_restate_reviews_shuffles_twice_and_restates_only_given_ids(
    spark, landing, store
):
    create_warehouse(store)
    write_landing_file(landing, RAW_PULL_REQUESTS, pull_request(1, 1))
    write_landing_file(
        landing,
        RAW_REVIEWS,
        review(1, 10, 1),
        review(2, 11, 1),
        review(3, 20, 2),
        review(4, 21, 2),
    )
    run_incremental_load(store, landing)
    store.clear(tables.FACT_REVIEWS, tables.QUARANTINED_REVIEWS)
    review_ids_df = create_dataframe(spark, "github_review_id bigint", [(10,), (20,)])
    with counting_shuffles("reviewer_id") as shuffle_counts, store.transaction():
        increments.restate_reviews(
            store, review_ids_df, store.read(tables.REVIEW_RECORDS)
        )
    assert len([count for count in shuffle_counts if count >= 4]) == 2
    assert values(
        store.read(tables.FACT_REVIEWS), "github_review_id", "is_first_review"
    ) == [(10, True)]
    quarantined = values(
        store.read(tables.QUARANTINED_REVIEWS),
        "github_review_id",
        "pr_number",
        "reviewer_id",
        "reason",
    )
    assert quarantined == [(20, 2, 2, "unknown_pull_request")]


def test_incremental_load_scans_existing_review_records_twice(spark, landing, store):
    create_warehouse(store)
    write_landing_file(landing, RAW_PULL_REQUESTS, pull_request(1, 1))
    edge_cases = [
        review(1, 10, 2),
        review(2, None, 1),
        review(3, 11, None),
        review(4, 12, 1, reviewer_login=None),
    ]
    write_landing_file(
        landing,
        RAW_REVIEWS,
        *edge_cases,
        *[review(pos, 1000 + pos, 1) for pos in range(5, 201)],
    )
    run_incremental_load(store, landing)

    write_landing_file(landing, RAW_PULL_REQUESTS, pull_request(2, 2))
    dismissed = review(201, 12, 1, seen="2024-06-02", state="DISMISSED")
    earliest = review(202, 13, 1, submitted_at="2024-05-06T09:00:00Z")
    write_landing_file(
        landing,
        RAW_REVIEWS,
        dismissed,
        dismissed,
        earliest,
        review(203, None, 3, seen="2024-06-02"),
    )
    with counting_scans(spark) as rows_scanned:
        run_incremental_load(store, landing)

    facts_df = store.read(tables.FACT_REVIEWS).withColumn(
        "is_anonymous", isnull("reviewer_key")
    )
    actual = values(
        facts_df,
        "github_review_id",
        "github_pr_id",
        "review_state",
        "is_first_review",
        "is_anonymous",
    )
    assert actual == [
        (10, 102, "APPROVED", True, False),
        (12, 101, "DISMISSED", False, True),
        (13, 101, "APPROVED", True, False),
        *[(1000 + pos, 101, "APPROVED", False, False) for pos in range(5, 201)],
    ]
    quarantined = values(
        store.read(tables.QUARANTINED_REVIEWS), "github_review_id", "reason"
    )
    assert quarantined == [(None, "unknown_pull_request"), (11, "unknown_pull_request")]
    assert rows_scanned[tables.REVIEW_RECORDS.name] // 200 == 2


def test_incremental_load_scans_existing_versions_once_to_merge_and_twice_to_restate(
    spark, landing, store
):
    create_warehouse(store)
    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        *[pull_request(number, number) for number in range(1, 201)],
    )
    write_landing_file(landing, RAW_REVIEWS)
    run_incremental_load(store, landing)

    closed = pull_request(
        201, 1, seen="2024-06-02", state="closed", title=None, author_login=None
    )
    null_created_at = pull_request(202, 2, seen="2024-06-02", created_at=None)
    duplicate = pull_request(203, 3, state="closed")
    null_repo = pull_request(204, 4, repo_full_name=None)
    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        closed,
        closed,
        null_created_at,
        duplicate,
        null_repo,
    )
    write_landing_file(landing, RAW_REVIEWS, review(1, 10, 4))
    with counting_scans(spark) as rows_scanned:
        run_incremental_load(store, landing)

    assert values(
        store.read(tables.FACT_PULL_REQUESTS),
        "pr_number",
        "title",
        "state",
        "is_reviewed",
    ) == [
        (number, f"Change {number}", "closed" if number == 1 else "open", number == 4)
        for number in range(1, 201)
    ]
    quarantined = values(
        store.read(tables.QUARANTINED_PULL_REQUESTS), "pr_number", "reason"
    )
    assert quarantined == [(2, "time_missing"), (4, "unknown_repository")]
    assert rows_scanned[tables.PULL_REQUEST_VERSIONS.name] == (1 + 2) * 200


def test_incremental_load_does_not_shuffle_unchanged_pull_requests(landing, store):
    create_warehouse(store)
    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        *[pull_request(number, number) for number in range(1, 201)],
    )
    write_landing_file(landing, RAW_REVIEWS)
    run_incremental_load(store, landing)
    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        pull_request(201, 1, seen="2024-06-02", state="closed"),
    )
    with counting_shuffles("title") as shuffle_counts:
        run_incremental_load(store, landing)
    assert sum(shuffle_counts) < 20
    assert values(store.read(tables.FACT_PULL_REQUESTS).groupBy("state").count()) == [
        ("closed", 1),
        ("open", 199),
    ]


def test_cleaning_shuffles_full_pull_request_rows_once(spark, store):
    raw_df = pull_requests(
        spark, *[pull_request(number, number) for number in range(1, 21)]
    )
    with counting_shuffles("title") as shuffle_counts:
        rebuild_clean_tables(store, raw_df, reviews(spark, review(1, 10, 7)))
    assert sum(shuffle_counts) == 20
    assert values(
        store.read(CLEAN_PULL_REQUESTS).filter("is_reviewed"), "pr_number"
    ) == [(7,)]


def test_staging_shuffles_each_valid_payload_once(landing, store):
    # Synthetic payloads; the last one is deliberately truncated.
    payloads = [
        *(f'{{"id": {number}, "number": {number}}}' for number in range(1, 101)),
        '{"id": 1',
    ]
    write_landing_file(
        landing,
        PR_PAYLOADS,
        *[
            (pos, "acme", "app", payload, at("2024-06-01"))
            for pos, payload in enumerate(payloads)
        ]
        * 2,
    )
    with counting_shuffles("payload") as unparsed_counts, counting_shuffles(
        "raw_payload"
    ) as parsed_counts:
        stage_new_payloads(store, landing, "run 1", sources=[PR_PAYLOADS])
    assert sum(unparsed_counts) <= len(payloads) + 1 and sum(parsed_counts) <= 1
    assert store.read(PULL_REQUEST_HISTORY).count() == 100
    assert values(store.read(QUARANTINED_PR_PAYLOADS), "raw_payload", "reason") == [
        (payloads[-1], "unreadable")
    ]


def test_late_detail_joins_to_pull_request_without_scanning_flat_records(
    spark, landing, store, monkeypatch
):
    extracted_at = at("2024-06-01")
    ddl = "pr_number bigint, owner string, repo string, extracted_at timestamp"
    for versions in (
        [(number, None, None, extracted_at) for number in range(200)],
        [(1, "acme", "app", extracted_at)],
    ):
        store.append(
            tables.PULL_REQUEST_VERSIONS, create_dataframe(spark, ddl, versions)
        )
    detail = (1, "acme", "app", 1, 10, 0, 1, None, extracted_at)
    null_repo_detail = (2, None, None, 2, 20, 0, 1, None, extracted_at)
    write_landing_file(landing, PR_DETAILS, detail, detail, null_repo_detail)
    stage_new_payloads(store, landing, "run 1", sources=[PR_DETAILS])
    rows_with_detail = []

    def fake_load_records(_store, records_df, *_args):
        rows_with_detail.extend(
            values(records_df.filter("has_detail"), "pr_number", "owner", "lines_added")
        )

    monkeypatch.setattr(payload_load, "load_records", fake_load_records)
    with counting_scans(spark) as rows_scanned:
        payload_load.load_from_staging(store)
    assert rows_with_detail == [(1, "acme", 10)]
    assert rows_scanned[tables.PULL_REQUEST_VERSIONS.name] == 1
