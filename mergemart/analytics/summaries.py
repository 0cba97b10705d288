"""Summary metrics: overall, per repository, and per organisation and quarter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from mergemart.cleaning.pull_requests import clean_pull_requests
from mergemart.cleaning.reviews import clean_reviews
from mergemart.functions.decimals import percentage, safe_divide
from mergemart.functions.times import is_weekend, quarter_label, utc_date
from mergemart.operators.joins import lookup_join
from mergemart.operators.subtotals import with_subtotals
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY
from mergemart.warehouse.star import StarSchema, get_repository_names
from mergemart.warehouse.users import extract_logins


def compute_overall_summary(
    raw_pull_requests: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Compute one row of unrounded metrics over the cleaned records, without applying validation filters."""
    pull_requests = clean_pull_requests(raw_pull_requests)
    review_stats = (
        clean_reviews(raw_reviews, pull_requests)
        .groupBy(*PULL_REQUEST_NATURAL_KEY)
        .agg(
            count("*").alias("reviews"),
            bool_or("is_first_review").alias("has_first_review"),
            F.max(when(col("is_first_review"), col("response_time_hours"))).alias(
                "first_response_hours"
            ),
        )
    )
    # The full outer join keeps orphaned reviews, whose rows must not be counted as PRs.
    is_pull_request = isnotnull("ingest_pos")
    pr_count = count_if(is_pull_request)
    reviewed_count = count_if(is_pull_request & isnotnull("reviews"))
    metrics = pull_requests.join(
        review_stats, list(PULL_REQUEST_NATURAL_KEY), "full"
    ).agg(
        pr_count.alias("pr_count"),
        count("merged_at").alias("merged_count"),
        avg("cycle_time_hours").alias("avg_cycle_hours"),
        (avg("cycle_time_hours") / 24).alias("avg_cycle_days"),
        reviewed_count.alias("reviewed_count"),
        try_divide(reviewed_count * 100, pr_count).alias("review_coverage_pct"),
        coalesce(F.sum("reviews"), lit(0)).alias("review_count"),
        count_if("has_first_review").alias("first_review_count"),
        avg("first_response_hours").alias("avg_first_response_hours"),
    )
    return metrics.select(
        "*",
        raw_pull_requests.agg(count_distinct("repo_full_name"))
        .scalar()
        .alias("repo_count"),
        extract_logins(raw_pull_requests, raw_reviews)
        .agg(count("*"))
        .scalar()
        .alias("user_count"),
    )


def repository_summary(
    star: StarSchema, organisation: str | None = None, weigh_by_reviews: bool = False
) -> DataFrame:
    """Return PRs, reviews, mean cycle time and review coverage per repository, optionally for one organisation.

    If ``weigh_by_reviews`` is set, the mean is weighted by each PR's review count, with a minimum weight of 1.
    """
    repo_names = get_repository_names(star, organisation=organisation)
    review_counts = (
        star.reviews("pr_key").groupBy("pr_key").agg(count("*").alias("review_count"))
    )
    weight = coalesce("review_count", lit(1)) if weigh_by_reviews else lit(1)
    hours = col("cycle_time_hours")
    metrics = (
        star.pull_requests("pr_key", "repo_key", "cycle_time_hours", "is_reviewed")
        .join(review_counts, "pr_key", "left")
        .groupBy("repo_key")
        .agg(
            count("*").alias("pr_count"),
            F.sum("review_count").alias("review_count"),
            safe_divide(
                F.sum(hours * weight), F.sum(when(hours.isNotNull(), weight)), 10, 1
            ).alias("avg_cycle_hours"),
            percentage(count_if("is_reviewed"), count("*")).alias(
                "review_coverage_pct"
            ),
        )
    )
    return (
        repo_names.join(metrics, "repo_key", "left")
        .fillna(0, subset=["pr_count", "review_count"])
        .drop("repo_key")
    )


def quarterly_scorecard(star: StarSchema) -> DataFrame:
    """Return delivery metrics per organisation and PR creation quarter, with subtotals and a grand total."""
    created_date = utc_date("created_at")
    facts = star.pull_requests(
        "repo_key",
        "author_key",
        "created_at",
        "state",
        "is_reviewed",
        "cycle_time_hours",
    )
    per_author = (
        lookup_join(facts, get_repository_names(star), ["repo_key"])
        .groupBy("org_name", quarter_label(created_date).alias("quarter"), "author_key")
        .agg(
            count("*").alias("opened"),
            count_if(col("state") == "merged").alias("merged"),
            count_if(is_weekend(created_date)).alias("on_weekend"),
            count_if("is_reviewed").alias("reviewed"),
            F.sum("cycle_time_hours").alias("hours"),
            count("cycle_time_hours").alias("timed"),
        )
    )
    return with_subtotals(
        per_author,
        F.sum("opened").alias("pr_count"),
        F.sum("merged").alias("merged_count"),
        F.sum("on_weekend").alias("weekend_count"),
        count_distinct("author_key").alias("author_count"),
        safe_divide(F.sum("hours"), F.sum("timed"), 10, 1).alias("avg_cycle_hours"),
        percentage(F.sum("reviewed"), F.sum("opened")).alias("review_coverage_pct"),
        org="org_name",
        quarter="quarter",
    )
