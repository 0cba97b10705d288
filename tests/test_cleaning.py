"""Test type casting, deduplication and derived columns on hand-written records."""

from mergemart.cleaning.pull_requests import clean_pull_requests, flag_reviewed
from mergemart.cleaning.reviews import clean_reviews
from mergemart.cleaning.tables import (
    CLEAN_PULL_REQUESTS,
    CLEAN_REVIEWS,
    rebuild_clean_tables,
)
from tests.helpers import (
    at,
    get_physical_plan,
    pull_request,
    pull_requests,
    review,
    reviews,
    values,
)


def test_deduplication_keeps_first_record_of_latest_extraction(spark):
    raw_df = pull_requests(
        spark,
        pull_request(9, 1, seen="2024-06-01", title="landed last, but older"),
        pull_request(3, 1, seen="2024-06-02", title="repeat on the next page"),
        pull_request(2, 1, seen="2024-06-02", title=None),
    )
    assert values(clean_pull_requests(raw_df), "ingest_pos", "title") == [(2, None)]


def test_cycle_time_is_null_until_merged_and_may_be_negative(spark):
    raw_df = pull_requests(
        spark,
        pull_request(1, 1),
        pull_request(2, 2, merged_at="2024-05-07T09:30:00Z"),
        pull_request(3, 3, merged_at="2024-05-06T07:00:00Z"),
        pull_request(4, 4, created_at="yesterday", merged_at="2024-05-06T07:00:00Z"),
    )
    assert values(
        clean_pull_requests(raw_df), "pr_number", "cycle_time_hours", "date_key"
    ) == [
        (1, None, 20240506),
        (2, 25.5, 20240506),
        (3, -1.0, 20240506),
        (4, None, None),
    ]


def test_scan_prunes_columns_and_pushes_down_filters(spark, sample_data):
    raw_df = spark.read.parquet(
        str(sample_data / "sf0.001" / "raw_pull_requests.parquet")
    )
    plan = get_physical_plan(
        clean_pull_requests(raw_df)
        .filter("repo_full_name = 'acme/app'")
        .select("merged_at")
    )
    assert "title" not in plan and "created_at" not in plan
    assert "EqualTo(repo_full_name,acme/app)" in plan


def test_flag_reviewed_avoids_join_fanout_and_handles_no_reviews(spark):
    clean_df = clean_pull_requests(
        pull_requests(spark, pull_request(1, 1), pull_request(2, 2))
    )
    reviews_df = reviews(spark, review(1, 1, 1), review(2, 2, 1), review(3, 3, 77))
    assert values(flag_reviewed(clean_df, reviews_df), "pr_number", "is_reviewed") == [
        (1, True),
        (2, False),
    ]
    assert values(flag_reviewed(clean_df, reviews(spark)), "is_reviewed") == [
        (False,),
        (False,),
    ]


def test_first_review_handles_ties_null_timestamps_and_unmatched_pull_requests(spark):
    raw_df = reviews(
        spark,
        review(2, 10, 1),
        review(1, 11, 1),
        review(3, 12, 1, submitted_at=None),
        review(4, 13, 77),
    )
    clean_df = clean_reviews(
        raw_df, clean_pull_requests(pull_requests(spark, pull_request(1, 1)))
    )
    assert values(
        clean_df, "github_review_id", "is_first_review", "response_time_hours"
    ) == [
        (10, False, 2.0),
        (11, True, 2.0),
        (12, None, None),
        (13, True, None),
    ]


def test_first_review_flag_can_be_dropped_with_superseded_record(spark):
    raw_df = reviews(
        spark,
        review(1, 10, 1),
        review(2, 10, 1, seen="2024-06-02", submitted_at="2024-05-06T11:00:00Z"),
    )
    empty_prs_df = clean_pull_requests(pull_requests(spark))
    assert values(clean_reviews(raw_df, empty_prs_df), "is_first_review") == [(False,)]
    assert values(
        clean_reviews(raw_df, empty_prs_df, superseded_can_be_first=False),
        "is_first_review",
    ) == [(True,)]


def test_rebuild_overwrites_clean_tables_even_with_empty_result(spark, store):
    raw_dfs = pull_requests(spark, pull_request(1, 1), pull_request(2, 1)), reviews(
        spark, review(1, 10, 1)
    )
    assert rebuild_clean_tables(store, *raw_dfs) == [(1, 1), (1, 0)]
    assert rebuild_clean_tables(store, *raw_dfs, as_of=at("2024-06-01")) == [
        (0, 0),
        (0, 0),
    ]
    for table in (CLEAN_PULL_REQUESTS, CLEAN_REVIEWS):
        assert store.read(table).columns == table.columns
        assert values(store.read(table)) == []
