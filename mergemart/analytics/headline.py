"""Headline KPIs from a loaded warehouse. Only stored facts are used, so quarantined records are excluded."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, isnotnull, lag, max_by

from mergemart.analytics.file_trends import with_snapshot_deltas
from mergemart.analytics.review_coverage import compute_merged_coverage
from mergemart.analytics.throughput import count_merges_by_week
from mergemart.functions.decimals import mean, percentage
from mergemart.functions.times import date_from_key, utc_date, week_start
from mergemart.operators.joins import lookup_join
from mergemart.sources.store import Store
from mergemart.warehouse.star import StarSchema, get_repository_names
from mergemart.warehouse.tables import FILE_MEASURES, REPOSITORY_DAY_KEY
from mergemart.warehouse.views import VIEWS, VW_DAILY_METRICS

_WEEK_KEYS = ["repo_full_name", "week_start"]


def compute_weekly_kpis(
    spark: SparkSession, repository: str | None = None, prefix: str = ""
) -> DataFrame:
    """Compute merges, cycle time, review coverage, response time and test-file counts per repository and UTC week.

    Reads the views registered by ``create_views`` with the same ``prefix``, so results reflect the latest load.
    Only weeks with a merge, a first review or a file snapshot are included.
    """
    views = [spark.table(prefix + view.name) for view in VIEWS]
    if repository is not None:
        views = [view.filter(col("repo_full_name") == repository) for view in views]
    pull_requests, reviews, daily_metrics = views

    merge_stats = _group_by_repo_week(
        pull_requests.filter(isnotnull("merged_at")), utc_date("merged_at")
    ).agg(
        count("*").alias("merged_prs"),
        mean("cycle_time_hours", 2).alias("avg_cycle_hours"),
        percentage(count_if("is_reviewed"), count("*")).alias("coverage_pct"),
    )
    response_stats = _group_by_repo_week(
        reviews.filter("is_first_review"), utc_date("submitted_at")
    ).agg(
        count("*").alias("first_reviews"),
        mean("response_time_hours", 2).alias("avg_response_hours"),
    )
    file_stats = _group_by_repo_week(
        daily_metrics.filter(isnotnull("test_coverage_ratio")),
        date_from_key(col("date_key")),
    ).agg(max_by("test_file_count", "date_key").alias("test_file_count"))
    previous_count = lag("test_file_count").over(
        Window.partitionBy("repo_full_name").orderBy("week_start")
    )
    file_stats = file_stats.withColumn(
        "test_file_change", col("test_file_count") - previous_count
    )
    return (
        merge_stats.join(response_stats, _WEEK_KEYS, "full")
        .join(file_stats, _WEEK_KEYS, "full")
        .fillna(0, ["merged_prs", "first_reviews"])
    )


def weekly_merges(star: StarSchema, repository: str | None = None) -> DataFrame:
    """Count merged PRs in the fact table per repository and week label."""
    return count_merges_by_week(
        _with_repo_name(star, star.pull_requests("repo_key", "merged_at"), repository)
    )


def coverage_of_merges(star: StarSchema, repository: str | None = None) -> DataFrame:
    """Return the percentage of merged PR facts with any review and with a pre-merge review, per repository."""
    facts = star.pull_requests("repo_key", "pr_key", "merged_at"), star.reviews(
        "repo_key", "pr_key", "submitted_at"
    )
    return compute_merged_coverage(
        *[
            _with_repo_name(star, df, repository).withColumnRenamed(
                "pr_key", "pr_number"
            )
            for df in facts
        ]
    )


def read_test_file_trend(store: Store, repository: str | None = None) -> DataFrame:
    """Read test-file snapshots from the daily facts and add deltas from the previous snapshot."""
    snapshots = VW_DAILY_METRICS.read(
        store, *REPOSITORY_DAY_KEY, *FILE_MEASURES, "has_file_snapshot"
    ).filter("has_file_snapshot")
    return with_snapshot_deltas(
        snapshots
        if repository is None
        else snapshots.filter(col("repo_full_name") == repository)
    )


def _group_by_repo_week(df: DataFrame, date_col: Column) -> GroupedData:
    return df.groupBy("repo_full_name", week_start(date_col).alias("week_start"))


def _with_repo_name(
    star: StarSchema, facts: DataFrame, repository: str | None
) -> DataFrame:
    return lookup_join(
        facts, get_repository_names(star, repository), ["repo_key"], "inner"
    )
