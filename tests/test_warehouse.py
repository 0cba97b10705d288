"""Tests for warehouse loads: which data a reload preserves, updates or quarantines."""

from datetime import date
from decimal import Decimal

from mergemart.cleaning.pull_requests import clean_pull_requests
from mergemart.sources.landing import (
    REPO_FILES,
    REPO_METADATA,
    REPO_TRACKING,
    USER_PROFILES,
)
from mergemart.sources.store import Store
from mergemart.warehouse import daily_metrics, repositories, tables, users
from mergemart.warehouse.dates import Calendar, build_date_dimension, load_calendar
from mergemart.warehouse.file_snapshots import load_file_snapshots
from mergemart.warehouse.from_raw import load_dimensions, load_pull_requests
from mergemart.warehouse.key_registry import register_pull_requests
from mergemart.warehouse.merge_methods import fill_merge_methods, infer_merge_methods
from mergemart.warehouse.pull_request_facts import load_pull_request_facts
from mergemart.warehouse.views import VW_PULL_REQUESTS
from tests.helpers import (
    at,
    create_dataframe,
    get_physical_plan,
    pull_request,
    pull_requests,
    reviews,
    values,
)

MERGED = {"state": "closed", "merged_at": "2024-05-06T09:00:18Z"}


def make_file_counts(spark, date_key):
    return create_dataframe(
        spark,
        tables.FILE_SNAPSHOTS.ddl,
        [("acme/app", date_key, 1, 3, Decimal("0.25"), None)],
    )


def test_date_dimension_attributes(spark):
    sunday = Calendar(date(2023, 1, 1), date(2023, 1, 1))
    unpadded_df = build_date_dimension(spark, sunday)
    padded_df = build_date_dimension(spark, sunday, pad_names=True)
    assert values(unpadded_df) == [
        (20230101, sunday.first, 2023, 1, 1, "January", 52, 7, "Sunday", True)
    ]
    assert values(padded_df, "month_name", "day_name") == [("January  ", "Sunday   ")]


def test_pull_request_is_quarantined_once_and_released_when_loadable(spark, store):
    raw_df = pull_requests(spark, pull_request(1, 1, created_at="2019-12-31T00:00:00Z"))
    load_pull_requests(store, raw_df, reviews(spark))
    assert load_pull_request_facts(store, clean_pull_requests(raw_df)) == (1, 1, 0)
    assert values(store.read(tables.QUARANTINED_PULL_REQUESTS), "title", "reason") == [
        ("Change 1", "outside_calendar")
    ]

    assert (
        load_calendar(store, Calendar(date(2019, 12, 1), date(2019, 12, 2))).upserted
        == 31
    )
    assert load_pull_request_facts(store, clean_pull_requests(raw_df)) == (1, 0, 1)
    assert store.read(tables.QUARANTINED_PULL_REQUESTS).isEmpty()


def test_reload_updates_outcome_and_preserves_key_creation_attributes_and_merge_method(
    spark, store
):
    initial_df = pull_requests(spark, pull_request(1, 1, lines_added=5, **MERGED))
    load_pull_requests(store, initial_df, reviews(spark))
    fill_merge_methods(store, clean_pull_requests(initial_df))
    preserved_columns = ("pr_key", "author_key", "title", "merge_method")
    before_df = store.read(tables.FACT_PULL_REQUESTS)

    edited_row = pull_request(
        2, 1, title="Edited", author_login="someone else", commits=4, **MERGED
    )
    load_pull_request_facts(
        store, clean_pull_requests(pull_requests(spark, edited_row))
    )
    after_df = store.read(tables.FACT_PULL_REQUESTS)
    assert values(after_df, *preserved_columns) == values(before_df, *preserved_columns)
    assert values(
        after_df,
        "state",
        "merge_method",
        "lines_added",
        "commits_count",
        "cycle_time_hours",
    ) == [("merged", "rebase", None, 4, Decimal("1.01"))]
    assert values(after_df, "loaded_at") > values(before_df, "loaded_at")


def test_corrected_record_clears_quarantine_entry(spark, store):
    for record in (
        pull_request(1, 1, state="odd"),
        pull_request(2, 1, seen="2024-06-02"),
    ):
        load_pull_requests(store, pull_requests(spark, record), reviews(spark))
        assert (
            store.read(tables.QUARANTINED_PULL_REQUESTS).count()
            + store.read(tables.FACT_PULL_REQUESTS).count()
            == 1
        )


def test_unknown_merge_method_is_null_unless_default_is_given(spark):
    merged_df = clean_pull_requests(
        pull_requests(spark, pull_request(1, 1, commits=3, **MERGED))
    )
    for default, expected in {
        None: (None, None),
        "squash": ("squash", "default"),
    }.items():
        assert values(
            infer_merge_methods(merged_df, default),
            "merge_method",
            "merge_method_basis",
        ) == [expected]


def test_reloading_dimensions_preserves_surrogate_keys_and_enrichment(spark, store):
    invalid_row = pull_request(
        2, 2, repo_full_name="lost", author_login="x", author_id=None
    )
    raw_df = pull_requests(spark, pull_request(1, 1), invalid_row)
    counts = load_dimensions(store, raw_df, reviews(spark))
    assert counts[tables.DIM_REPOSITORIES] == counts[tables.DIM_USERS] == (2, 1, 1)
    ((repo_key,),) = values(store.read(tables.DIM_REPOSITORIES), "repo_key")
    ((user_key, first_seen_at),) = values(
        store.read(tables.DIM_USERS), "user_key", "first_seen_at"
    )

    metadata = {
        "ingest_pos": 1,
        "github_repo_id": 7,
        "full_name": "acme/app",
        "default_branch": "trunk",
    }
    repositories.enrich_repositories(
        store, create_dataframe(spark, REPO_METADATA.ddl, [metadata])
    )
    users.enrich_users(
        store,
        create_dataframe(
            spark, USER_PROFILES.ddl, [(1, 1, "renamed", "Ada", None, "Bot", None)]
        ),
    )
    load_dimensions(store, raw_df, reviews(spark))

    repositories_df = store.read(tables.DIM_REPOSITORIES)
    assert values(repositories_df, "repo_key", "github_repo_id", "default_branch") == [
        (repo_key, 7, "trunk")
    ]
    assert values(
        store.read(tables.DIM_USERS),
        "user_key",
        "first_seen_at",
        "login",
        "display_name",
        "user_type",
    ) == [(user_key, first_seen_at, "ada", "Ada", "Bot")]
    assert values(store.read(tables.QUARANTINED_REPOSITORY_NAMES)) == [
        ("lost", "name_without_slash")
    ]


def test_upsert_by_id_preserves_surrogate_key_of_renamed_repository(spark, store):
    versions = []
    for pos, name in enumerate(["acme/app", "acme/renamed"]):
        metadata = {"ingest_pos": pos, "github_repo_id": 7, "full_name": name}
        repositories.upsert_repositories_by_id(
            store, create_dataframe(spark, REPO_METADATA.ddl, [metadata])
        )
        versions += values(
            store.read(tables.DIM_REPOSITORIES_BY_ID), "repo_key", "repo_name"
        )
    assert versions == [(versions[0][0], "app"), (versions[0][0], "renamed")]


def test_reassigned_login_resolves_to_latest_user(spark, store):
    profiles = [
        (1, 9, "ada", None, None, None, at("2024-01-01")),
        (2, 4, "ada", None, None, None, at("2024-02-01")),
    ]
    users.upsert_user_profiles(
        store, create_dataframe(spark, USER_PROFILES.ddl, profiles)
    )
    keys = dict(values(store.read(tables.DIM_USERS), "github_user_id", "user_key"))
    assert values(users.get_user_keys_by_login(store)) == [("ada", keys[4])]
    assert values(users.find_conflicting_logins(store)) == [("ada", 2)]


def test_reregistering_batch_assigns_no_new_keys(spark, store):
    batch_df = pull_requests(spark, pull_request(1, 1), pull_request(2, 1))
    assert [
        register_pull_requests(store, batch_df, batch_no) for batch_no in (1, 2)
    ] == [1, 0]


def test_activity_and_file_counts_load_in_either_order(spark, store):
    raw_df = pull_requests(spark, pull_request(1, 1))
    repositories.load_repositories(store, raw_df)
    loads = [
        lambda: daily_metrics.load_daily_activity(store, clean_pull_requests(raw_df)),
        lambda: daily_metrics.load_file_counts(
            store, make_file_counts(spark, 20240506)
        ),
    ]
    for load_order in (loads, loads[::-1]):
        store.clear(tables.FACT_DAILY_REPO_METRICS)
        for load in load_order:
            load()
        stored_rows = values(
            store.read(tables.FACT_DAILY_REPO_METRICS),
            *tables.ACTIVITY_MEASURES,
            *tables.FILE_MEASURES,
        )
        assert stored_rows == [(1, 0, 1, 1, 1, 3, Decimal("0.25"))]

    daily_metrics.load_daily_activity(
        store, clean_pull_requests(raw_df), reset_file_counts=True
    )
    assert values(
        store.read(tables.FACT_DAILY_REPO_METRICS), *tables.FILE_MEASURES
    ) == [(0, 0, None)]


def test_daily_activity_optionally_counts_deleted_users_as_one_and_treats_null_commits_as_zero(
    spark,
):
    deleted_user_rows = [
        pull_request(number, number, author_login=None, commits=None)
        for number in (1, 2)
    ]
    clean_df = clean_pull_requests(pull_requests(spark, *deleted_user_rows))
    for count_deleted in (True, False):
        activity_df = daily_metrics.daily_activity(
            clean_df, count_deleted_users=count_deleted
        )
        assert values(activity_df, "active_contributors", "total_commits") == [
            (int(count_deleted), 0)
        ]


def test_late_records_update_only_affected_days(spark, store):
    table = tables.FACT_DAILY_REPO_METRICS
    on_time_rows = [
        pull_request(day, day, created_at=f"2024-04-0{day}T08:00:00Z")
        for day in (1, 2, 3)
    ]
    repositories.load_repositories(store, pull_requests(spark, *on_time_rows))
    daily_metrics.apply_late_records(store, pull_requests(spark, *on_time_rows))
    daily_metrics.load_file_counts(store, make_file_counts(spark, 20240402))
    unaffected_rows = values(store.read(table).filter("date_key = 20240403"))

    moved_to_may_df = pull_requests(
        spark,
        pull_request(4, 1, seen="2024-07-01"),
        pull_request(5, 2, seen="2024-07-01"),
    )
    assert [
        daily_metrics.apply_late_records(store, moved_to_may_df) for _ in range(2)
    ] == [2, 0]
    assert values(
        store.read(table),
        "date_key",
        "open_prs",
        "active_contributors",
        "test_file_count",
    ) == [
        (20240402, 0, 0, 1),
        (20240403, 1, 1, 0),
        (20240506, 2, 1, 0),
    ]
    assert values(store.read(table).filter("date_key = 20240403")) == unaffected_rows
    assert store.read(table.change_log).filter("date_key = 20240403").isEmpty()


def test_rerun_overwrites_file_snapshot_for_same_day(spark, store):
    tracking_df = create_dataframe(
        spark, REPO_TRACKING.ddl, [(1, "acme", "app", True, None, None)]
    )
    for day, paths in [
        (1, ["a.py"]),
        (2, ["a.py"]),
        (2, ["a.py", "b.py", "test_a.py"]),
    ]:
        file_rows = [
            ("acme/app", date(2025, 3, day), "main", path, "blob", 1, at("2025-03-02"))
            for path in paths
        ]
        load_file_snapshots(
            store, create_dataframe(spark, REPO_FILES.ddl, file_rows), tracking_df
        )
    assert values(
        store.read(tables.FILE_SNAPSHOTS), "date_key", *tables.FILE_MEASURES
    ) == [
        (20250301, 0, 1, Decimal(0)),
        (20250302, 1, 2, Decimal("0.3333")),
    ]


def test_view_keeps_facts_with_missing_dimensions_and_prunes_unused_joins(spark, store):
    store.replace(
        tables.FACT_PULL_REQUESTS,
        create_dataframe(
            spark, "pr_key bigint, repo_key bigint, date_key int", [(1, 5, 0)]
        ),
    )
    load_calendar(store)
    VW_PULL_REQUESTS.create(store)
    assert values(
        spark.sql("SELECT pr_key, repo_full_name, year FROM vw_pull_requests")
    ) == [(1, None, None)]
    assert "Join" not in get_physical_plan(
        VW_PULL_REQUESTS.read(store, "pr_key", "date_key")
    )


def test_view_reflects_later_load_from_another_store_instance(spark, store):
    VW_PULL_REQUESTS.create(store, prefix="live_")
    load_pull_requests(
        Store(spark, store.root),
        pull_requests(spark, pull_request(1, 1)),
        reviews(spark),
    )
    assert values(
        spark.sql("SELECT repo_full_name, author_login FROM live_vw_pull_requests")
    ) == [("acme/app", "ada")]
