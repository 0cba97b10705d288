"""The daily fact table: PR activity and test-file counts per repository and day.

The two groups of measures are loaded separately. Each batch contains only its own columns, so
neither load overwrites the other's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, count_if, isnull, lit

from mergemart.cleaning.pull_requests import parse_pull_request_records
from mergemart.operators.dedup import latest_first_order
from mergemart.operators.rules import first_violation, required
from mergemart.operators.upsert import (
    MergePolicy,
    keep_best,
    get_affected_partitions,
    upsert,
)
from mergemart.sources.store import Changes, Store
from mergemart.warehouse.dates import get_stored_calendar
from mergemart.warehouse.loading import LoadCounts, filter_accepted, load
from mergemart.warehouse.repositories import with_repo_key
from mergemart.warehouse.tables import (
    ACTIVITY_MEASURES,
    FACT_DAILY_REPO_METRICS,
    FILE_MEASURES,
    LATEST_PULL_REQUESTS,
    REPOSITORY_DAY_KEY,
)

_DROP_EMPTY_DAYS = MergePolicy(
    delete_where="active_contributors = 0 AND NOT has_file_snapshot"
)


def daily_activity(
    pull_requests: DataFrame, count_deleted_users: bool = True
) -> DataFrame:
    """Count open PRs, merged PRs, commits and distinct authors per repository and creation date.

    PRs from deleted users have a null login. They count as a single author if
    ``count_deleted_users`` is true, and add nothing to the author count otherwise.
    """
    author_count = count_distinct("author_login")
    if count_deleted_users:
        author_count += F.max(isnull("author_login").cast("int"))
    return pull_requests.groupBy(*REPOSITORY_DAY_KEY).agg(
        count_if(isnull("merged_at") & isnull("closed_at")).alias("open_prs"),
        F.count("merged_at").alias("merged_prs"),
        coalesce(F.sum("commits_count"), lit(0)).alias("total_commits"),
        author_count.alias("active_contributors"),
    )


def load_daily_activity(
    store: Store, pull_requests: DataFrame, reset_file_counts: bool = False
) -> LoadCounts:
    """Upsert daily activity from clean PRs. The input must include every PR for each day it covers.

    With ``reset_file_counts``, those days are fully overwritten and their test-file counts are reset.
    """
    activity = daily_activity(pull_requests)
    defaults = FACT_DAILY_REPO_METRICS.defaults
    if reset_file_counts:
        activity = activity.withColumns(
            {
                name: lit(defaults.get(name))
                for name in (*FILE_MEASURES, "has_file_snapshot")
            }
        )
    with store.transaction():
        return load(
            store, FACT_DAILY_REPO_METRICS, _validate_daily_rows(store, activity)
        )


def load_file_counts(store: Store, snapshots: DataFrame) -> LoadCounts:
    """Upsert test-file snapshots, skipping those with an unknown repository or date."""
    counts = snapshots.select(
        *REPOSITORY_DAY_KEY, *FILE_MEASURES, lit(True).alias("has_file_snapshot")
    )
    with store.transaction():
        return load(store, FACT_DAILY_REPO_METRICS, _validate_daily_rows(store, counts))


def apply_late_records(store: Store, raw_pull_requests: DataFrame) -> int:
    """Ingest new, updated or late-arriving PR records and recompute the affected days.

    Distinct author counts are not additive, and a PR may move to a different day, so the latest
    record of every PR is stored and the affected days are re-aggregated from those records.
    The stored activity must therefore come from this function or from one of the end-to-end jobs,
    which also maintain those records. Returns the number of days inserted or updated.
    """
    with store.transaction():
        pr_changes = keep_best(
            store,
            LATEST_PULL_REQUESTS,
            parse_pull_request_records(raw_pull_requests),
            latest_first_order(),
        )
        return refresh_daily_activity(store, pr_changes)


def refresh_daily_activity(store: Store, pr_changes: Changes) -> int:
    """Re-aggregate each repository-day with added, removed or updated PRs, and upsert the rows that differ.

    A day with no remaining PRs is deleted unless it has a file snapshot.
    """
    if not pr_changes:
        return 0
    with store.transaction():
        day_keys, count = store.hold_counted(pr_changes.touched(*REPOSITORY_DAY_KEY))
        partitions = get_affected_partitions(LATEST_PULL_REQUESTS, day_keys)
        pull_requests = store.read(
            LATEST_PULL_REQUESTS, partitions, near=day_keys, count=count
        )
        activity = day_keys.join(
            daily_activity(pull_requests), list(REPOSITORY_DAY_KEY), "left"
        ).fillna(0, ACTIVITY_MEASURES)
        return upsert(
            store,
            FACT_DAILY_REPO_METRICS,
            filter_accepted(_validate_daily_rows(store, activity)),
            _DROP_EMPTY_DAYS,
        )


def _validate_daily_rows(store: Store, df: DataFrame) -> DataFrame:
    rules = [
        required("unknown_repository", "repo_key"),
        required("time_missing", "date_key"),
        get_stored_calendar(store).rule(),
    ]
    return with_repo_key(store, df).withColumn("reason", first_violation(rules))
