"""Cycle time: how long pull requests take from creation to merge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    flatten,
    grouping,
    inline,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    sort_array,
    struct,
    unix_date,
    when,
)

from mergemart.functions.decimals import mean, safe_divide
from mergemart.functions.names import org_name
from mergemart.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    utc_date,
    week_label,
    week_start,
)
from mergemart.operators.joins import lookup_join
from mergemart.operators.medians import (
    histogram_bucket,
    exact_median,
    median_from_buckets,
    find_median_cells,
)
from mergemart.operators.subtotals import ALL
from mergemart.session import materialize
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY
from mergemart.warehouse.star import StarSchema, get_repository_names

# Exclusive upper bound on changed lines for each size band.
SIZE_BANDS = {"xs": 10, "s": 100, "m": 1000}
LARGEST_BAND = "l"

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_REPO = "repo_full_name"


def cycle_time_by_week(star: StarSchema, repository: str | None = None) -> DataFrame:
    """Return merged PR count and mean cycle time per repository and merge week, optionally for one repository."""
    hours_col = "cycle_time_hours"
    merged_prs = star.pull_requests("repo_key", "merged_at", hours_col).filter(
        isnotnull("merged_at")
    )
    return (
        lookup_join(
            merged_prs, get_repository_names(star, repository), ["repo_key"], "inner"
        )
        .withColumn("week_start", week_start(utc_date("merged_at")))
        .groupBy(_REPO, "week_start")
        .agg(
            week_label("week_start").alias("week"),
            count("*").alias("pr_count"),
            mean(hours_col, 2).alias("avg_cycle_hours"),
            safe_divide(F.sum(hours_col), count(hours_col) * 24, 10, 2).alias(
                "avg_cycle_days"
            ),
        )
    )


def compute_rolling_cycle_time(
    pull_requests: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute the exact rolling mean and median cycle time per repository and merge date.

    Daily histograms are merged into one per trailing window. Individual PRs are then joined back only
    for the buckets that contain the median. A day belongs to at most ``window_days`` windows, so the
    collected arrays do not grow with the number of PRs.
    """
    merges = materialize(
        pull_requests.select(
            _REPO,
            unix_date(utc_date("merged_at")).alias("day"),
            seconds_between("created_at", "merged_at").alias("seconds"),
        ).filter(col("seconds") >= 0)
    ).select("*", histogram_bucket("seconds"))

    rolling_window = (
        Window.partitionBy(_REPO).orderBy("day").rangeBetween(1 - window_days, 0)
    )
    histograms = (
        merges.groupBy(_REPO, "day", "bucket")
        .agg(count("*").alias("count"), F.sum("seconds").alias("seconds"))
        # Skew is bounded here: a repository has at most days * buckets rows, regardless of PR count.
        .repartition(_REPO)
        .groupBy(_REPO, "day")
        .agg(
            F.sum("count").alias("merged_today"),
            F.sum("seconds").alias("seconds"),
            collect_list(struct("bucket", "count", "day")).alias("cells"),
        )
        .select(
            _REPO,
            date_from_unix_date("day").alias("merge_date"),
            "merged_today",
            F.sum("merged_today").over(rolling_window).alias("total"),
            F.sum("seconds").over(rolling_window).alias("total_seconds"),
            sort_array(flatten(collect_list("cells").over(rolling_window))).alias(
                "cells"
            ),
        )
    )
    summary_cols = ["merge_date", "merged_today", "total", "total_seconds"]
    join_keys = [_REPO, "day", "bucket"]
    median_cells = (
        find_median_cells(histograms)
        .groupBy(*join_keys)
        .agg(collect_list(struct(*summary_cols, "below")).alias("periods"))
    )
    candidates = lookup_join(merges, median_cells, join_keys, "inner").select(
        _REPO, "seconds", inline("periods")
    )
    return median_from_buckets(candidates, [_REPO, *summary_cols], "seconds").select(
        _REPO,
        "merge_date",
        "merged_today",
        col("total").alias(f"merged_{window_days}d"),
        (col("total_seconds") / col("total") / SECONDS_PER_HOUR).alias("mean_hours"),
        (col("median") / SECONDS_PER_HOUR).alias("median_hours"),
    )


def summarize_by_pr_size(
    pull_requests: DataFrame, reviews: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return PR and merge counts, reviews per PR and median cycle time by repository language and size band."""
    languages = (
        metadata.dropna(subset="language")
        .groupBy(col("full_name").alias(_REPO))
        .agg(max_by("language", "ingest_pos").alias("language"))
    )
    lines_changed = col("lines_added") + col("lines_deleted")
    size_band = when(lines_changed.isNull(), "unknown")
    for name, upper_bound in SIZE_BANDS.items():
        size_band = size_band.when(lines_changed < upper_bound, name)

    with_review_counts = pull_requests.join(
        reviews.groupBy(*PULL_REQUEST_NATURAL_KEY).count(),
        list(PULL_REQUEST_NATURAL_KEY),
        "left",
    )
    with_size_band = materialize(
        lookup_join(with_review_counts, languages, [_REPO]).select(
            coalesce("language", lit("unknown")).alias("language"),
            size_band.otherwise(LARGEST_BAND).alias("size_band"),
            isnotnull("merged_at").alias("is_merged"),
            coalesce("count", lit(0)).alias("review_count"),
            seconds_between("created_at", "merged_at").alias("seconds"),
        )
    )
    group_cols = ["language", "size_band"]
    medians = exact_median(with_size_band, group_cols, "seconds").select(
        *group_cols, (col("median") / SECONDS_PER_HOUR).alias("median_cycle_hours")
    )
    totals = with_size_band.groupBy(*group_cols).agg(
        count("*").alias("pr_count"),
        count_if("is_merged").alias("merged_count"),
        avg("review_count").alias("avg_reviews"),
    )
    return totals.join(medians, group_cols, "left")


def compute_latency_percentiles(
    prs_with_first_review: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate percentiles of cycle time and time to first review, per organisation and overall.

    ``prs_with_first_review`` is the output of ``with_first_review``. The relative rank error is at most
    ``1 / accuracy``; sketches are built map-side and then merged.
    """
    latencies = prs_with_first_review.select(
        org_name(_REPO).alias("org_name"),
        col("cycle_time_hours").alias("cycle"),
        col("hours_to_first_review").alias("first_review"),
    ).unpivot("org_name", None, "metric", "hours")
    is_overall = grouping("org_name") == 1
    return (
        latencies.filter(col("hours") >= 0)
        .groupingSets([["metric", "org_name"], ["metric"]], "metric", "org_name")
        .agg(
            when(is_overall, "all").otherwise("org").alias("scope"),
            count("*").alias("value_count"),
            percentile_approx("hours", list(PERCENTILES.values()), accuracy).alias(
                "values"
            ),
        )
        .select(
            "metric",
            "scope",
            coalesce("org_name", lit(ALL)).alias("org_name"),
            "value_count",
            *[
                col("values")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ],
        )
    )
