"""Predefined end-to-end jobs. Each loads a warehouse in a scratch store and returns a report on it."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from mergemart.analytics.headline import compute_weekly_kpis
from mergemart.analytics.summaries import repository_summary
from mergemart.operators.joins import lookup_join
from mergemart.plans.full_load import full_reload, load_history, reload_by_repository_id
from mergemart.plans.graphql_sweep import load_graphql_sweeps, build_sweep_report
from mergemart.plans.incremental_load import FLAT_INPUTS, backfill, run_incremental_load
from mergemart.plans.payload_load import load_payloads, run_payload_load
from mergemart.quality.constraints import count_constraint_violations
from mergemart.quality.reconciliation import reconcile_facts
from mergemart.sources.landing import REPO_FILES, REPO_TRACKING, Landing
from mergemart.sources.store import Store
from mergemart.staging.batches import plan_run_boundaries
from mergemart.staging.loads import PAYLOAD_INPUTS
from mergemart.staging.retention import purge_history
from mergemart.warehouse import tables
from mergemart.warehouse.daily_metrics import load_file_counts
from mergemart.warehouse.dates import create_warehouse
from mergemart.warehouse.file_snapshots import count_files
from mergemart.warehouse.repositories import get_repository_keys
from mergemart.warehouse.star import StoredStarSchema
from mergemart.warehouse.views import VW_PULL_REQUESTS, VW_REVIEWS, create_views

_NIGHTLY_FACT = (
    *("repo_full_name", "github_pr_id", "pr_number", "title", "created_at"),
    *("state", "merged_at", "cycle_time_hours", "is_reviewed", "last_extracted_at"),
)
_PULL_REQUEST_COUNTS = ("pr_count", "merged_count", "reviewed_count")
_OTHER_COUNTS = ("review_count", "first_review_count", "daily_rows")


def warehouse_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from all raw records and return a summary of each repository."""
    store = _create_warehouse(spark)
    full_reload(store, Landing(spark, data_dir))
    return repository_summary(StoredStarSchema(store), weigh_by_reviews=True)


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema and count the stored rows that violate each constraint."""
    store = _create_warehouse(spark)
    full_reload(store, Landing(spark, data_dir))
    return count_constraint_violations(store)


def warehouse_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw records twice and report each table's input, skipped and stored row counts for the second load."""
    landing = Landing(spark, data_dir)
    store = _create_warehouse(spark)
    load_history(store, landing.pull_requests(), landing.reviews())
    load_stats = [
        store.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(counts.offered).cast("bigint").alias("offered"),
            lit(counts.skipped).cast("bigint").alias("skipped"),
            count("*").alias("row_count"),
        )
        for table, counts in load_history(
            store, landing.pull_requests(), landing.reviews()
        ).items()
    ]
    return reduce(lambda left, right: left.union(right), load_stats)


def payloads_to_warehouse(
    spark: SparkSession, data_dir: str, run_count: int = 1
) -> DataFrame:
    """Load landed JSON responses into the star schema and count the facts per repository."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    for cutoff in plan_run_boundaries(store, landing, PAYLOAD_INPUTS, run_count):
        load_payloads(store, landing, str(uuid.uuid4()), through=cutoff)
    repo_name = col("full_name").alias("repo_full_name")
    return _count_facts_per_repository(store).select(
        repo_name, *_PULL_REQUEST_COUNTS, "lines_added", *_OTHER_COUNTS
    )


def renamed_repository_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema by repository id, and count each repository's names and facts."""
    store = _create_warehouse(spark)
    reload_by_repository_id(store, Landing(spark, data_dir))
    repo_columns = ("github_repo_id", "full_name", "name_count")
    return _count_facts_per_repository(store).select(
        *repo_columns, *_PULL_REQUEST_COUNTS, *_OTHER_COUNTS
    )


def daily_incremental_load(
    spark: SparkSession, data_dir: str, run_count: int = 3
) -> DataFrame:
    """Return the PR facts after loading all landed records in ``run_count`` nightly runs."""
    return VW_PULL_REQUESTS.read(
        _build_nightly_warehouse(spark, data_dir, run_count), *_NIGHTLY_FACT
    )


def incremental_review_facts(
    spark: SparkSession, data_dir: str, run_count: int = 3
) -> DataFrame:
    """Return the nightly job's review facts, including early-arriving ones, with first reviews resolved across runs."""
    submission_columns = (
        "github_review_id",
        "review_key",
        "repo_full_name",
        "github_pr_id",
        "submitted_at",
        "date_key",
    )
    outcome_columns = (
        "review_state",
        "response_time_hours",
        "comments_count",
        "is_first_review",
    )
    return VW_REVIEWS.read(
        _build_nightly_warehouse(spark, data_dir, run_count),
        *submission_columns,
        *outcome_columns
    )


def incremental_payload_load(
    spark: SparkSession, data_dir: str, run_count: int = 3
) -> DataFrame:
    """Load all JSON responses in ``run_count`` nightly runs and return the PR facts with size and review metrics."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    for cutoff in plan_run_boundaries(store, landing, PAYLOAD_INPUTS, run_count):
        run_payload_load(store, landing, str(uuid.uuid4()), cutoff)
    review_metrics = (
        store.read(tables.FACT_REVIEWS)
        .groupBy("pr_key")
        .agg(
            count("*").alias("review_count"),
            F.max(when(col("is_first_review"), col("response_time_hours"))).alias(
                "first_response_hours"
            ),
        )
    )
    facts = VW_PULL_REQUESTS.read(
        store, "pr_key", *_NIGHTLY_FACT, "lines_added", "lines_deleted", "files_changed"
    )
    return (
        facts.join(review_metrics, "pr_key", "left")
        .fillna({"review_count": 0})
        .drop("pr_key")
    )


def shared_warehouse_upkeep(
    spark: SparkSession, data_dir: str, run_count: int = 2
) -> DataFrame:
    """Return daily fact counts and activity per repository after interleaving flat loads, payload loads and purges."""
    landing = Landing(spark, data_dir)
    store = _create_warehouse(spark)
    cutoffs = [
        plan_run_boundaries(store, landing, inputs, run_count)
        for inputs in (FLAT_INPUTS, PAYLOAD_INPUTS)
    ]
    for flat_cutoff, payload_cutoff in zip(*cutoffs, strict=True):
        run_incremental_load(store, landing, flat_cutoff)
        run_payload_load(store, landing, str(uuid.uuid4()), payload_cutoff)
        purge_history(store)
        store.release_replaced()

    join_keys = list(tables.FACT_DAILY_REPO_METRICS.key)
    daily_metrics = store.read(tables.FACT_DAILY_REPO_METRICS)
    for table, name in (
        (tables.FACT_PULL_REQUESTS, "pr_facts"),
        (tables.FACT_REVIEWS, "review_facts"),
    ):
        daily_metrics = daily_metrics.join(
            store.read(table).groupBy(join_keys).agg(count("*").alias(name)),
            join_keys,
            "full",
        )
    with_repo_names = lookup_join(
        daily_metrics.fillna(0, ["pr_facts", "review_facts"]),
        get_repository_keys(store),
        ["repo_key"],
    )
    return with_repo_names.select(
        *tables.REPOSITORY_DAY_KEY,
        "pr_facts",
        "review_facts",
        *tables.ACTIVITY_MEASURES
    )


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, run_count: int = 3
) -> DataFrame:
    """Return the facts that differ between nightly incremental loads and a full reload of the same records."""
    landing = Landing(spark, data_dir)
    reload_store = _create_warehouse(spark)
    load_history(reload_store, landing.pull_requests(), landing.reviews())
    return reconcile_facts(
        _build_nightly_warehouse(spark, data_dir, run_count), reload_store
    )


def warehouse_kpi_report(
    spark: SparkSession, data_dir: str, repository: str | None = None
) -> DataFrame:
    """Return all five KPIs per repository and week, queried through views created before the load."""
    landing = Landing(spark, data_dir)
    store = _create_warehouse(spark)
    create_views(store, prefix="kpi_")
    with store.transaction():
        load_history(store, landing.pull_requests(), landing.reviews())
        load_file_counts(
            store, count_files(landing.read(REPO_FILES), landing.read(REPO_TRACKING))
        )
    return compute_weekly_kpis(spark, repository, prefix="kpi_")


def graphql_sweep_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs of each repository fetched via GraphQL, and whether its latest listing finished paginating."""
    store = Store.scratch(spark)
    load_graphql_sweeps(store, Landing(spark, data_dir))
    return build_sweep_report(store)


def _count_facts_per_repository(store: Store) -> DataFrame:
    """Return the repository dimension joined to each repository's fact counts."""
    pr_counts = (
        store.read(tables.FACT_PULL_REQUESTS)
        .groupBy("repo_key")
        .agg(
            count("*").alias("pr_count"),
            count_if(col("state") == "merged").alias("merged_count"),
            count_if("is_reviewed").alias("reviewed_count"),
            F.sum("lines_added").alias("lines_added"),
        )
    )
    review_counts = (
        store.read(tables.FACT_REVIEWS)
        .groupBy("repo_key")
        .agg(
            count("*").alias("review_count"),
            count_if("is_first_review").alias("first_review_count"),
        )
    )
    day_counts = (
        store.read(tables.FACT_DAILY_REPO_METRICS)
        .groupBy("repo_key")
        .agg(count("*").alias("daily_rows"))
    )
    summary = store.read(tables.DIM_REPOSITORIES)
    for counts in (pr_counts, review_counts, day_counts):
        summary = summary.join(counts, "repo_key", "left")
    return summary.fillna(0)


def _build_nightly_warehouse(
    spark: SparkSession, data_dir: str, run_count: int
) -> Store:
    store = _create_warehouse(spark)
    backfill(store, Landing(spark, data_dir), run_count)
    return store


def _create_warehouse(spark: SparkSession) -> Store:
    store = Store.scratch(spark)
    create_warehouse(store)
    return store
