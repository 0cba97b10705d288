"""End-to-end job tests covering interruptions, restarts and late-arriving data."""

import json
import re
from dataclasses import replace
from decimal import Decimal

import pytest

from mergemart.analytics.cycle_time import cycle_time_by_week
from mergemart.analytics.review_coverage import first_response_times
from mergemart.analytics.summaries import repository_summary
from mergemart.cli import REPORTS, main
from mergemart.plans import full_load, incremental_load, payload_load
from mergemart.plans.payload_load import load_payloads, run_payload_load
from mergemart.quality.reconciliation import reconcile_facts
from mergemart.quality.validation import ValidationError
from mergemart.sources.landing import (
    PR_DETAILS,
    PR_PAYLOADS,
    RAW_PULL_REQUESTS,
    RAW_REVIEWS,
    REPO_METADATA,
    REVIEW_PAYLOADS,
    Landing,
)
from mergemart.sources.store import Store
from mergemart.staging.batches import get_watermark
from mergemart.staging.retention import purge_history
from mergemart.staging.tables import PULL_REQUEST_HISTORY
from mergemart.streaming.pull_requests import merge_daily_metrics
from mergemart.warehouse import increments, tables
from mergemart.warehouse.dates import create_warehouse
from mergemart.warehouse.star import DerivedStarSchema, StoredStarSchema
from mergemart.warehouse.views import VW_PULL_REQUESTS
from tests.helpers import (
    assert_same_rows,
    at,
    get_expected_result,
    create_dataframe,
    write_landing_file,
    pull_request,
    pull_requests,
    review,
    values,
)


def stop(*_arguments):
    raise InterruptedError


def make_pr_payload_record(ingest_pos, pr_number, seen="2024-06-01", **overrides):
    """Build a landing record containing a synthetic PR payload."""
    payload = {
        "id": 100 + pr_number,
        "number": pr_number,
        "state": "open",
        "created_at": "2024-05-07T08:00:00Z",
    } | overrides
    return ingest_pos, "acme", "app", json.dumps(payload), at(seen)


@pytest.fixture(scope="module")
def sample_warehouse(spark, sample_data, tmp_path_factory):
    """Load the smallest sample dataset into a warehouse via the CLI."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["init", root]) == 0
    assert main(["reload", str(sample_data / "sf0.001"), root]) == 0
    return Store(spark, root)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_on_stored_and_derived_star_schemas(
    spark, sample_data, sample_warehouse, name
):
    landing = Landing(spark, sample_data / "sf0.001")
    stored_rows = values(REPORTS[name](StoredStarSchema(sample_warehouse)))
    assert stored_rows and stored_rows == values(
        REPORTS[name](DerivedStarSchema(landing.pull_requests(), landing.reviews()))
    )


def test_reports_filter_by_repository_or_organisation(sample_warehouse):
    star_schema = StoredStarSchema(sample_warehouse)
    for report in (cycle_time_by_week, first_response_times):
        rows = values(report(star_schema))
        assert (
            values(report(star_schema, rows[0][0]))
            == [row for row in rows if row[0] == rows[0][0]]
            != rows
        )
    assert values(repository_summary(star_schema, "no such organisation")) == []


def test_cli_sql_queries_views(spark, sample_warehouse, tmp_path):
    output_path = str(tmp_path / "result")
    query = "SELECT count(repo_full_name) AS reviews FROM vw_reviews"
    assert main(["sql", sample_warehouse.root, query, "--output", output_path]) == 0
    assert values(spark.read.parquet(output_path)) == [
        (sample_warehouse.read(tables.FACT_REVIEWS).count(),)
    ]


def test_cli_report_filters_by_repository(sample_warehouse, capsys):
    selected_repo, other_repo = (
        name
        for (name,) in values(
            sample_warehouse.read(tables.DIM_REPOSITORIES), "full_name"
        )[:2]
    )
    assert (
        main(
            [
                "report",
                sample_warehouse.root,
                "responsiveness",
                "--repository",
                selected_repo,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert selected_repo in stdout and other_repo not in stdout


def test_cli_loads_enrichment_and_file_counts(
    spark, sample_data, sample_warehouse, tmp_path
):
    for job in ("enrich", "load-files", "merge-methods"):
        assert main([job, str(sample_data / "sf0.001"), sample_warehouse.root]) == 0
    store = Store(spark, sample_warehouse.root)
    assert not store.read(tables.DIM_USERS).filter("is_enriched").isEmpty()
    assert (
        not store.read(tables.FACT_DAILY_REPO_METRICS)
        .filter("test_file_count > 0")
        .isEmpty()
    )
    assert (
        not store.read(tables.FACT_PULL_REQUESTS)
        .filter("merge_method = 'rebase'")
        .isEmpty()
    )

    assert main(["compact", store.root]) == 0
    for name in ("test-files", "kpis"):
        assert main(["report", store.root, name, "--output", str(tmp_path / name)]) == 0
    loaded_repos = {
        name for (name,) in values(store.read(tables.DIM_REPOSITORIES), "full_name")
    }
    expected_trend = [
        row
        for row in values(
            get_expected_result(sample_data / "sf0.001", "file_snapshot_trend")
        )
        if row[0] in loaded_repos
    ]
    assert values(spark.read.parquet(str(tmp_path / "test-files"))) == expected_trend
    kpis_df = spark.read.parquet(str(tmp_path / "kpis"))
    assert_same_rows(
        kpis_df, get_expected_result(sample_data / "sf0.001", "warehouse_kpi_report")
    )


def test_cli_report_output_is_sorted_and_limited(sample_warehouse, capsys):
    assert main(["report", sample_warehouse.root, "merges", "--show", "3"]) == 0
    _, *printed_rows = [
        line.replace("|", " ").split()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert printed_rows == [
        list(map(str, row))
        for row in values(REPORTS["merges"](StoredStarSchema(sample_warehouse)))[:3]
    ]


def test_cli_sql_output_preserves_query_order(sample_warehouse, capsys):
    query = "SELECT DISTINCT year FROM dim_date ORDER BY 1 DESC"
    assert main(["sql", sample_warehouse.root, query, "--show", "2"]) == 0
    assert re.findall(r"\d{4}", capsys.readouterr().out) == ["2030", "2029"]


def test_reconciling_warehouse_with_itself_finds_no_differences(sample_warehouse):
    assert reconcile_facts(sample_warehouse, sample_warehouse).isEmpty()


def test_reload_fails_and_lists_missing_tables(landing, store, capsys):
    store.create(
        *[
            table
            for table in tables.STAR_TABLES
            if table not in (tables.DIM_USERS, tables.FACT_REVIEWS)
        ]
    )
    assert main(["reload", landing.folder, store.root]) == 1
    assert "missing tables: dim_users, fact_reviews" in capsys.readouterr().err


def test_full_reload_is_atomic_and_incremental_jobs_resume_from_it(
    landing, store, monkeypatch
):
    create_warehouse(store)
    store.replace(
        tables.FACT_PULL_REQUESTS,
        create_dataframe(
            store.spark, "pr_number bigint, date_key int", [(99, 20240101)]
        ),
    )
    write_landing_file(landing, RAW_PULL_REQUESTS, pull_request(1, 1))
    write_landing_file(landing, RAW_REVIEWS, review(1, 10, 2))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_load, "load_pull_request_facts", stop)
        full_load.full_reload(store, landing)
    assert values(store.read(tables.FACT_PULL_REQUESTS), "pr_number") == [(99,)]
    full_load.full_reload(store, landing)
    assert values(store.read(tables.FACT_PULL_REQUESTS), "pr_number") == [(1,)]
    assert not incremental_load.run_incremental_load(store, landing)
    merge_daily_metrics(
        store, pull_requests(store.spark, pull_request(2, 2, seen="2024-06-02"))
    )
    assert values(store.read(tables.FACT_DAILY_REPO_METRICS), "open_prs") == [(2,)]

    write_landing_file(
        landing, RAW_PULL_REQUESTS, pull_request(2, 2, seen="2024-06-02")
    )
    assert incremental_load.run_incremental_load(store, landing)
    assert values(
        store.read(tables.FACT_PULL_REQUESTS), "pr_number", "is_reviewed"
    ) == [(1, False), (2, True)]
    assert values(store.read(tables.FACT_DAILY_REPO_METRICS), "open_prs") == [(2,)]
    assert values(store.read(tables.FACT_REVIEWS), "github_review_id") == [(10,)]


def test_strict_reload_rolls_back_on_single_rejected_row(landing, store):
    store.create(*tables.STAR_TABLES)
    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        pull_request(1, 1),
        pull_request(2, 2, title="x" * 1025),
    )
    write_landing_file(landing, RAW_REVIEWS)
    with pytest.raises(ValidationError, match="fact_pull_requests: 1 x unloadable"):
        full_load.full_reload(store, landing, validation="fail")
    assert all(store.is_empty(table) for table in tables.STAR_TABLES)


def test_strict_reload_rolls_back_when_login_exceeds_max_length(landing, store):
    store.create(*tables.STAR_TABLES)
    write_landing_file(
        landing, RAW_PULL_REQUESTS, pull_request(1, 1, author_login="x" * 256)
    )
    write_landing_file(landing, RAW_REVIEWS)
    with pytest.raises(ValidationError, match=r"dim_users: 1 x max_length\(login\)"):
        full_load.full_reload(store, landing, validation="fail")
    assert all(store.is_empty(table) for table in tables.STAR_TABLES)


def test_renamed_repository_keeps_surrogate_key_and_name_keyed_jobs_fail(
    landing, store, capsys
):
    create_warehouse(store)
    write_landing_file(landing, RAW_REVIEWS)
    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        pull_request(1, 1),
        pull_request(2, 1, repo_full_name="acme/renamed"),
    )
    dim_snapshots = []
    for pos, name in enumerate(["acme/app", "acme/renamed"]):
        write_landing_file(
            landing,
            REPO_METADATA,
            {"ingest_pos": pos, "github_repo_id": 7, "full_name": name},
        )
        full_load.reload_by_repository_id(store, landing)
        dim_snapshots.append(
            values(store.read(tables.DIM_REPOSITORIES), "full_name", "repo_key")
        )
        assert (
            values(VW_PULL_REQUESTS.read(store, "repo_full_name", "repo_key"))
            == dim_snapshots[-1]
        )
    assert len(dim_snapshots[0]) == 2 and dim_snapshots[1] == [
        ("acme/renamed", dict(dim_snapshots[0])["acme/app"])
    ]
    assert main(["nightly", landing.folder, store.root]) == 1
    assert "reload-by-id" in capsys.readouterr().err


def test_late_records_retract_facts_and_first_review_flags(
    spark, landing, store, tmp_path
):
    create_warehouse(store)
    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        pull_request(1, 1),
        pull_request(2, 2),
        pull_request(3, 3),
    )
    write_landing_file(
        landing, RAW_REVIEWS, review(1, 10, 1), review(2, 20, 2), review(3, 30, 3)
    )
    incremental_load.run_incremental_load(store, landing)
    # An older extraction has PR 3 created after its review. Review 10 moves to PR 2, and review 20 to a later time.
    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        pull_request(4, 3, seen="2024-05-20", created_at="2024-05-07T00:00:00Z"),
    )
    later_timestamps = {"seen": "2024-07-01", "submitted_at": "2024-05-06T11:00:00Z"}
    write_landing_file(
        landing,
        RAW_REVIEWS,
        review(4, 10, 2, **later_timestamps),
        review(5, 20, 2, **later_timestamps),
    )
    incremental_load.run_incremental_load(store, landing)

    reloaded_store = Store(spark, tmp_path / "reloaded")
    create_warehouse(reloaded_store)
    full_load.full_reload(reloaded_store, landing)
    assert values(
        store.read(tables.FACT_REVIEWS), "github_review_id", "is_first_review"
    ) == [(10, False), (20, False)]
    assert values(
        reconcile_facts(store, reloaded_store),
        "record_key",
        "finding",
        "changed_columns",
    ) == [
        ("10", "changed", "github_pr_id,submitted_at"),
        ("20", "changed", "submitted_at"),
        ("30", "only_reload", None),
        ("acme/app#101", "changed", "is_reviewed"),
        ("acme/app#103", "changed", "created_at"),
    ]


def test_interleaved_feeds_and_purge_do_not_lose_data(
    landing, store, tmp_path, monkeypatch
):
    def get_staged_bytes():
        return sum(
            path.stat().st_size
            for path in tmp_path.glob(f"store/{PULL_REQUEST_HISTORY.name}/**/*.parquet")
        )

    create_warehouse(store)
    for empty_source in (RAW_REVIEWS, PR_DETAILS, REVIEW_PAYLOADS):
        write_landing_file(landing, empty_source)
    write_landing_file(
        landing, RAW_PULL_REQUESTS, pull_request(1, 1), pull_request(2, 2)
    )
    incremental_load.run_incremental_load(store, landing)
    write_landing_file(landing, RAW_PULL_REQUESTS, pull_request(3, 3))
    write_landing_file(
        landing,
        PR_PAYLOADS,
        make_pr_payload_record(7, 5, seen="2024-05-20"),
        make_pr_payload_record(8, 5),
    )
    load_payloads(store, landing, "first")

    write_landing_file(
        landing,
        PR_PAYLOADS,
        make_pr_payload_record(9, 6, seen="2024-05-20"),
        make_pr_payload_record(10, 6),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(payload_load, "load_records", stop)
        load_payloads(store, landing, "second")
    write_landing_file(
        landing, RAW_PULL_REQUESTS, pull_request(11, 4, seen="2024-06-02")
    )
    incremental_load.run_incremental_load(store, landing)

    bytes_before_purge = get_staged_bytes()
    purge_history(store)
    store.release_replaced()
    assert get_staged_bytes() < bytes_before_purge
    staged_rows = values(store.read(PULL_REQUEST_HISTORY), "ingest_pos", "run_id")
    assert staged_rows == [(8, "first"), (9, "second"), (10, "second")]
    load_payloads(store, landing, "third")
    assert values(store.read(tables.FACT_PULL_REQUESTS), "pr_number") == [
        (number,) for number in range(1, 7)
    ]
    assert values(
        store.read(tables.FACT_DAILY_REPO_METRICS), "date_key", "open_prs"
    ) == [(20240506, 4), (20240507, 2)]


def test_detail_is_applied_whether_it_arrives_before_or_after_pull_request(
    landing, store
):
    write_landing_file(landing, REVIEW_PAYLOADS)
    for run_index, (payload_pr_number, detail_pr_number) in enumerate([(1, 2), (2, 1)]):
        write_landing_file(
            landing, PR_PAYLOADS, make_pr_payload_record(run_index, payload_pr_number)
        )
        detail = (
            run_index,
            "acme",
            "app",
            detail_pr_number,
            detail_pr_number * 10,
            0,
            1,
            None,
            at("2024-06-01"),
        )
        write_landing_file(landing, PR_DETAILS, detail)
        assert run_payload_load(store, landing, f"run {run_index}")
    assert values(
        store.read(tables.FACT_PULL_REQUESTS), "pr_number", "lines_added"
    ) == [(1, 10), (2, 20)]
    version = store.version
    assert not run_payload_load(store, landing, "idle run") and store.version == version


def test_incremental_load_handles_interruption_and_out_of_order_reviews(
    landing, store, monkeypatch
):
    create_warehouse(store)
    write_landing_file(
        landing,
        RAW_PULL_REQUESTS,
        pull_request(1, 1),
        pull_request(2, 2),
        pull_request(3, 3, seen="2024-07-01"),
    )
    write_landing_file(
        landing,
        RAW_REVIEWS,
        review(1, 10, 1),
        review(2, 30, 3),
        review(3, 11, 1, seen="2024-07-01", submitted_at="2024-05-06T09:00:00Z"),
        review(4, 20, 2, seen="2024-07-01"),
    )
    assert incremental_load.run_incremental_load(
        store, landing, through={RAW_PULL_REQUESTS: 2, RAW_REVIEWS: 2}
    )
    initial_keys = values(store.read(tables.FACT_PULL_REQUESTS), "pr_number", "pr_key")
    quarantined_df = store.read(tables.QUARANTINED_REVIEWS)
    assert values(quarantined_df, "github_review_id", "reason") == [
        (30, "unknown_pull_request")
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(increments, "restate_reviews", stop)
        incremental_load.run_incremental_load(store, landing)
    assert get_watermark(Store(store.spark, store.root), RAW_PULL_REQUESTS) == 2

    assert incremental_load.run_incremental_load(store, landing)
    facts_df = store.read(tables.FACT_PULL_REQUESTS)
    assert values(facts_df, "pr_number", "pr_key")[:2] == initial_keys
    assert values(facts_df, "is_reviewed") == [(True,)] * 3
    assert values(
        store.read(tables.FACT_REVIEWS),
        "github_review_id",
        "is_first_review",
        "response_time_hours",
    ) == [
        (10, False, Decimal(2)),
        (11, True, Decimal(1)),
        (20, True, Decimal(2)),
        (30, True, Decimal(2)),
    ]
    assert values(store.read(tables.FACT_DAILY_REPO_METRICS), "open_prs") == [(3,)]
    assert store.read(tables.QUARANTINED_REVIEWS).isEmpty()

    version = store.version
    assert not incremental_load.run_incremental_load(store, landing)
    assert store.version == version


def test_failed_payload_load_resumes_from_staging(landing, store):
    # Synthetic payload whose PR number fails validation but violates no table constraint.
    payload = json.dumps(
        {"id": 5, "number": 0, "state": "open", "created_at": "2024-05-06T08:00:00Z"}
    )
    write_landing_file(
        landing, PR_PAYLOADS, *[(1, "acme", "app", payload, at("2024-06-01"))] * 2
    )
    write_landing_file(landing, PR_DETAILS)
    write_landing_file(landing, REVIEW_PAYLOADS)

    with pytest.raises(ValidationError, match="pr_number_not_positive"):
        load_payloads(store, landing, "run 1", validation="fail")
    assert values(store.read(PULL_REQUEST_HISTORY), "raw_payload", "run_id") == [
        (payload, "run 1")
    ]
    assert store.is_empty(tables.FACT_PULL_REQUESTS)

    load_payloads(store, replace(landing, folder=f"{landing.folder}/gone"), "run 1")
    assert values(store.read(tables.FACT_PULL_REQUESTS), "github_pr_id") == [(5,)]
