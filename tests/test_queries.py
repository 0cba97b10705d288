"""Validate every built-in query against an independent reference implementation.

The queries run on the smallest sample tables, augmented with many edge-case records.
"""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from mergemart.cli import discover_queries
from mergemart.expected_results import build_expected_sql
from mergemart.sources.landing import PR_PAYLOADS, RAW_PULL_REQUESTS, RAW_REVIEWS
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    get_expected_result,
    inspecting_writes,
    write_landing_file,
    get_physical_plan,
    values,
)
from tests.odd_records import write_with_edge_case_records

QUERIES = discover_queries()

SURROGATE_KEYS = {"repo_key", "user_key", "pr_key", "review_key"}
EQUIVALENT_QUERIES = {"stream_daily_metrics": "daily_activity"}

# Jobs that read other inputs, mapped to (reference query name, SQL template that replaces each raw table).
FROM_PAYLOADS_SQL = "SELECT * REPLACE (ingest_pos + (1::BIGINT << 60) AS ingest_pos) FROM ({flattened}) WHERE {has_key}"
INPUT_OVERRIDE_CASES = {
    "payloads_to_warehouse": ("warehouse_account", FROM_PAYLOADS_SQL),
    "incremental_payload_load": ("sized_nightly_facts", FROM_PAYLOADS_SQL),
    "shared_warehouse_upkeep": (
        "nightly_facts_per_day",
        f"SELECT * FROM {{raw}} UNION ALL BY NAME {FROM_PAYLOADS_SQL}",
    ),
}
CANONICAL_REPO_NAME_SQL = """SELECT r.* REPLACE (coalesce(repository, repo_full_name) AS repo_full_name)
    FROM {raw} r LEFT JOIN identities USING (repo_full_name)"""
# An incremental job must produce the same result regardless of batch boundaries.
BATCH_SPLIT_CASES = {
    "payloads_in_two_runs": ("payloads_to_warehouse", {"run_count": 2}),
    "reconciliation_after_one_run": ("warehouse_reconciliation", {"run_count": 1}),
}
SEPARATELY_TESTED_QUERIES = {
    "approx_active_contributors",
    "approx_latency_percentiles",
    "renamed_repository_load",
    "reviewer_influence_rank",
    "surrogate_key_assignment",
    "warehouse_constraint_audit",
}
ML_QUERIES = {
    "cycle_time_prediction",
    "merge_outcome_prediction",
    "reviewer_recommendation",
}


@pytest.fixture(scope="module")
def folder(sample_data, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_with_edge_case_records(sample_data / "sf0.001", landing_dir)
    return landing_dir


@pytest.fixture(scope="module")
def run(spark, folder, request):
    """Get a query's result by name. Each small query uses one core, so selected cases are precomputed in parallel."""

    def execute_query(case):
        name, options = BATCH_SPLIT_CASES.get(case, (case, {}))
        rows = QUERIES[name](spark, str(folder), **options)
        assert_native_joins_on_keys(rows)
        return rows.toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    with inspecting_writes(assert_native_joins_on_keys):
        futures = {
            name: pool.submit(execute_query, name)
            for name in [item.callspec.params["case"] for item in selected_tests]
        }
        yield lambda name: (
            futures[name].result() if name in futures else execute_query(name)
        )
        pool.shutdown(cancel_futures=True)


def assert_native_joins_on_keys(rows):
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def override_input_records(connection, sql_template):
    for raw_table, flatten_query, key_predicate in [
        (
            "raw_pull_requests",
            "pr_payload_flatten",
            "github_pr_id IS NOT NULL AND pr_number IS NOT NULL",
        ),
        ("raw_reviews", "review_payload_flatten", "github_review_id IS NOT NULL"),
    ]:
        records_sql = sql_template.format(
            raw=raw_table,
            flattened=build_expected_sql(flatten_query),
            has_key=key_predicate,
        )
        connection.execute(f"CREATE TABLE other AS {records_sql}")
        connection.execute(
            f"DROP VIEW {raw_table}; ALTER TABLE other RENAME TO {raw_table}"
        )
    return connection


def get_column_types(table):
    """Return column names and types, omitting surrogate keys and time zones (the engines label zones differently)."""
    fields = [column for column in table.schema if column.name not in SURROGATE_KEYS]
    return [(column.name, str(column.type).partition("[")[0]) for column in fields]


@pytest.mark.parametrize(
    "case",
    [
        *BATCH_SPLIT_CASES,
        *sorted(QUERIES.keys() - SEPARATELY_TESTED_QUERIES - ML_QUERIES),
    ],
)
def test_query_matches_its_sql(run, folder, case):
    name, _ = BATCH_SPLIT_CASES.get(case, (case, {}))
    if name in INPUT_OVERRIDE_CASES:
        reference_query, sql_template = INPUT_OVERRIDE_CASES[name]
        expected = (
            override_input_records(connect_duckdb(folder), sql_template)
            .sql(build_expected_sql(reference_query))
            .to_arrow_table()
        )
    else:
        expected = get_expected_result(folder, EQUIVALENT_QUERIES.get(name, name))
    result = run(case)
    assert expected.num_rows > 0
    assert get_column_types(result) == get_column_types(expected)
    assert_same_rows(result, expected)
    for column in SURROGATE_KEYS.intersection(result.column_names):
        keys = result[column].to_pylist()
        assert min(keys) > 0 and len(set(keys)) == len(keys)


@pytest.mark.parametrize(
    "name",
    [
        "clean_record_validation",
        "column_limit_audit",
        "open_pr_backlog_daily",
        "org_quarter_scorecard",
        "referential_integrity_audit",
        "stream_pull_request_upsert",
        "transform_kpi_summary",
        "warehouse_full_reload",
    ],
)
def test_empty_input_returns_zero_counts_or_no_rows(spark, landing, name):
    for table in (RAW_PULL_REQUESTS, RAW_REVIEWS, PR_PAYLOADS):
        write_landing_file(landing, table)
    assert_same_rows(
        QUERIES[name](spark, landing.folder), get_expected_result(landing.folder, name)
    )


def test_catalogue_lists_every_query():
    catalogue = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == sorted(
        QUERIES
    )


def test_surrogate_keys_are_unique_and_increase_across_batches(run, folder):
    result = run("surrogate_key_assignment")
    assert_same_rows(result, get_expected_result(folder, "surrogate_key_assignment"))
    keys = values(result, "pr_key", "first_batch", "first_load_key")
    assert len({key for key, _, _ in keys}) == len(keys)
    assert [batch for _, batch, _ in keys] == sorted(batch for _, batch, _ in keys)
    assert all(
        first_key == (key if batch == 1 else None) for key, batch, first_key in keys
    )


def test_renamed_repository_loads_under_canonical_name(spark, sample_data):
    renamed_repos_dir = sample_data / "sf0.01"
    connection = connect_duckdb(renamed_repos_dir)
    connection.execute(
        f"CREATE TABLE identities AS {build_expected_sql('repository_identities')}"
    )
    connection.execute(
        """CREATE TABLE loaded AS
        SELECT repository, repository_id AS github_repo_id, repository_name AS full_name, count(*) AS name_count
        FROM identities SEMI JOIN raw_pull_requests USING (repo_full_name) GROUP BY ALL"""
    )
    expected = (
        override_input_records(connection, CANONICAL_REPO_NAME_SQL)
        .sql(
            f"""
        SELECT * EXCLUDE (repository, repo_full_name, lines_added)
        FROM loaded JOIN ({build_expected_sql("warehouse_account")}) ON repository = repo_full_name"""
        )
        .to_arrow_table()
    )
    result = QUERIES["renamed_repository_load"](spark, str(renamed_repos_dir)).toArrow()
    assert get_column_types(result) == get_column_types(expected)
    assert_same_rows(result, expected)
    assert max(result["name_count"].to_pylist()) > 1


def test_plan_check_detects_cross_join_during_load(spark, store):
    with inspecting_writes(assert_native_joins_on_keys), pytest.raises(AssertionError):
        store.replace(
            RAW_REVIEWS,
            spark.range(2)
            .toDF("ingest_pos")
            .crossJoin(spark.range(2).toDF("pr_number")),
        )


def test_contributor_hll_sketches_are_built_before_shuffle(spark, folder):
    plan = get_physical_plan(QUERIES["approx_active_contributors"](spark, str(folder)))
    assert "Exchange" not in plan[plan.rindex("partial_hll_sketch_agg") :]


def test_org_repo_summary_filters_raw_reviews_once(spark, folder):
    plans = []
    with inspecting_writes(lambda rows: plans.append(get_physical_plan(rows))):
        summary_df = QUERIES["org_repo_summary"](spark, str(folder))
    assert len(plans) == 1 and "StartsWith" in plans[0]
    assert not any("raw_reviews" in path for path in summary_df.inputFiles())


def test_warehouse_violates_only_unenforced_login_length_constraint(run, folder):
    violation_counts = values(run("warehouse_constraint_audit"))
    long_login_count = sum(
        len(login) > 255
        for (login,) in values(get_expected_result(folder, "dim_users_load"), "login")
    )
    assert ("dim_users", "max_length(login)", long_login_count) in violation_counts
    assert sum(count for _, _, count in violation_counts) == long_login_count


def test_latency_percentile_rank_error_is_within_half_a_percent(run, folder):
    actual = {row[:3]: row[3:] for row in values(run("approx_latency_percentiles"))}
    exact = {
        row[:3]: row[3]
        for row in values(get_expected_result(folder, "sorted_latencies"))
    }
    assert actual.keys() == exact.keys()
    for group, hours in exact.items():
        count, *percentiles = actual[group]
        assert count == len(hours)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert hours[min_rank - 1] <= value <= hours[max_rank - 1]


def test_contributor_estimates_are_close_to_exact_counts(run, folder):
    actual = values(run("approx_active_contributors"))
    exact = values(get_expected_result(folder, "exact_active_contributors"))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_influence_scores_match_exact_pagerank(run, folder):
    edges = values(get_expected_result(folder, "review_edges"))
    users = sorted({user for edge in edges for user in edge[:2]})
    weights = np.zeros((len(users), len(users)))
    for author, reviewer, weight in edges:
        weights[users.index(author), users.index(reviewer)] = weight
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(len(users)) - 0.85 * transition_matrix.T,
        np.full(len(users), 0.15 / len(users)),
    )

    actual = values(run("reviewer_influence_rank"))
    assert [row[:2] for row in actual] == list(
        zip(users, weights.sum(axis=0), strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(exact, rel=0.01)
    assert sum(row[2] for row in actual) == pytest.approx(1)
