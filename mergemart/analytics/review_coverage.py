"""Review coverage, response time and approval metrics for pull requests.

Reviews are pre-aggregated to one row per PR before they are joined to the PRs, so heavily
reviewed PRs do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from mergemart.functions.decimals import mean, percentage
from mergemart.functions.times import hours_between
from mergemart.operators.joins import flag_matching, lookup_join
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY
from mergemart.warehouse.star import StarSchema, get_repository_names
from mergemart.warehouse.users import bot_ids

# Review states that set or clear a verdict; comments leave it unchanged.
VERDICT_STATES = ("APPROVED", "CHANGES_REQUESTED", "DISMISSED")


def with_first_review(pull_requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each PR's review count, first review ID and timestamp, and hours to first review."""
    sort_key = when(
        isnotnull("submitted_at"), struct("submitted_at", "github_review_id")
    )
    joined = _with_review_aggregates(
        pull_requests, reviews, review_count=count("*"), first=F.min(sort_key)
    )
    return joined.withColumns(
        {
            "review_count": coalesce("review_count", lit(0)),
            "first_review_id": col("first.github_review_id"),
            "first_review_at": col("first.submitted_at"),
            "hours_to_first_review": hours_between("created_at", "first.submitted_at"),
        }
    ).drop("first")


def first_response_times(star: StarSchema, repository: str | None = None) -> DataFrame:
    """Return the mean, minimum and maximum time to first review per repository, optionally for one repository."""
    hours_col = "response_time_hours"
    response_stats = (
        star.reviews("repo_key", "is_first_review", hours_col)
        .filter("is_first_review")
        .groupBy("repo_key")
        .agg(
            count("*").alias("first_review_count"),
            mean(hours_col, 2).alias("avg_response_hours"),
            F.min(hours_col).alias("min_response_hours"),
            F.max(hours_col).alias("max_response_hours"),
        )
    )
    with_repo_names = get_repository_names(star, repository).join(
        response_stats, "repo_key", "left"
    )
    return with_repo_names.fillna({"first_review_count": 0}).drop(
        "repo_key", "org_name"
    )


def compute_merged_coverage(pull_requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the percentage of merged PRs with any review and with a pre-merge review, per repository."""
    merged_prs = pull_requests.filter(isnotnull("merged_at"))
    return (
        _with_review_aggregates(
            merged_prs, reviews, review_count=count("*"), first_at=F.min("submitted_at")
        )
        .groupBy("repo_full_name")
        .agg(
            count("*").alias("merged_prs"),
            count("review_count").alias("reviewed_prs"),
            count_if(col("first_at") <= col("merged_at")).alias(
                "reviewed_before_merge"
            ),
        )
        .withColumns(
            {
                "coverage_pct": percentage(col("reviewed_prs"), col("merged_prs")),
                "before_merge_pct": percentage(
                    col("reviewed_before_merge"), col("merged_prs")
                ),
            }
        )
    )


def compute_human_coverage(
    pull_requests: DataFrame, reviews: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count human-reviewed, bot-only and unreviewed PRs per repository."""
    flagged_reviews = flag_matching(
        reviews, bot_ids(profiles, "reviewer_id"), ["reviewer_id"], "is_bot"
    )
    return (
        _with_review_aggregates(
            pull_requests, flagged_reviews, only_bots=bool_and("is_bot")
        )
        .groupBy("repo_full_name")
        .agg(
            count("*").alias("pr_count"),
            count_if(~col("only_bots")).alias("human_reviewed"),
            count_if("only_bots").alias("bot_only"),
            count_if(isnull("only_bots")).alias("unreviewed"),
        )
        .withColumn(
            "human_coverage_pct", percentage(col("human_reviewed"), col("pr_count"))
        )
    )


def count_approvals_at_merge(pull_requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviewers approving or requesting changes on each PR as of merge time, excluding its author."""
    merged_prs = pull_requests.filter(isnotnull("merged_at")).select(
        *PULL_REQUEST_NATURAL_KEY, "merged_at", "author_id"
    )
    verdicts = reviews.filter(
        col("review_state").isin(*VERDICT_STATES) & isnotnull("reviewer_id")
    )
    latest_verdicts = (
        lookup_join(verdicts, merged_prs, PULL_REQUEST_NATURAL_KEY, "inner")
        .filter(
            (col("submitted_at") <= col("merged_at"))
            & ~col("reviewer_id").eqNullSafe(col("author_id"))
        )
        .groupBy(*PULL_REQUEST_NATURAL_KEY, "reviewer_id")
        .agg(
            max_by("review_state", struct("submitted_at", "github_review_id")).alias(
                "stance"
            )
        )
    )
    count_exprs = {
        "approvals": count_if(col("stance") == "APPROVED"),
        "change_requests": count_if(col("stance") == "CHANGES_REQUESTED"),
    }
    overall_verdict = (
        when(col("change_requests") > 0, "changes_requested")
        .when(col("approvals") > 0, "approved")
        .otherwise("unapproved")
    )
    with_counts = _with_review_aggregates(
        merged_prs, latest_verdicts, **count_exprs
    ).fillna(0, subset=list(count_exprs))
    return with_counts.withColumn("verdict", overall_verdict).drop("author_id")


def compute_cycle_time_phases(
    pull_requests: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Split each merged PR's cycle time into pickup, review and merge-wait phases.

    Only peer reviews between creation and merge count. The review phase runs from the first such review to the
    last approval; either defaults to the merge time if missing. The three phases sum to the cycle time.
    """
    merged_prs = pull_requests.filter("cycle_time_hours >= 0")
    pr_intervals = merged_prs.select(
        *PULL_REQUEST_NATURAL_KEY, "created_at", "merged_at", "author_id"
    )
    eligible_reviews = lookup_join(
        reviews, pr_intervals, PULL_REQUEST_NATURAL_KEY, "inner"
    ).filter(
        "submitted_at BETWEEN created_at AND merged_at AND (reviewer_id = author_id) IS NOT TRUE"
    )
    with_review_stats = _with_review_aggregates(
        merged_prs,
        eligible_reviews,
        first_at=F.min("submitted_at"),
        approved_at=F.max(when(col("review_state") == "APPROVED", col("submitted_at"))),
        change_requests=count_if(col("review_state") == "CHANGES_REQUESTED"),
    )
    review_start = coalesce("first_at", "merged_at")
    review_end = coalesce("approved_at", "merged_at")
    return with_review_stats.select(
        *PULL_REQUEST_NATURAL_KEY,
        "cycle_time_hours",
        hours_between("created_at", review_start).alias("pickup_hours"),
        hours_between(review_start, review_end).alias("review_hours"),
        hours_between(review_end, "merged_at").alias("merge_wait_hours"),
        coalesce("change_requests", lit(0)).alias("change_requests"),
    )


def _with_review_aggregates(
    pull_requests: DataFrame, reviews: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-PR review aggregates, which are null for PRs without reviews."""
    review_stats = reviews.groupBy(*PULL_REQUEST_NATURAL_KEY).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return pull_requests.join(review_stats, list(PULL_REQUEST_NATURAL_KEY), "left")
