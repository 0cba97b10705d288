"""Reviewer, author and contributor activity metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    trunc,
    xxhash64,
)

from mergemart.functions.decimals import safe_divide
from mergemart.functions.names import org_name
from mergemart.functions.times import (
    SECONDS_PER_HOUR,
    month_label,
    parse_timestamp,
    seconds_between,
    utc_date,
)
from mergemart.operators.dedup import top_n_per_key
from mergemart.operators.joins import lookup_join
from mergemart.operators.medians import exact_median
from mergemart.operators.subtotals import with_subtotals
from mergemart.session import materialize
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY
from mergemart.warehouse.star import StarSchema


def activity_by_verdict(star: StarSchema) -> DataFrame:
    """Return review, PR and repository counts and mean response time per reviewer and review state."""
    group_cols = ["reviewer_key", "review_state"]
    per_repository = (
        star.reviews(
            *group_cols,
            "repo_key",
            "pr_key",
            "is_first_review",
            "comments_count",
            "response_time_hours"
        )
        .dropna(subset="reviewer_key")
        .groupBy(*group_cols, "repo_key")
        .agg(
            count("*").alias("reviews"),
            count_distinct("pr_key").alias("pull_requests"),
            count_if("is_first_review").alias("first_reviews"),
            count_if(col("comments_count") > 0).alias("commented"),
            F.sum("response_time_hours").alias("hours"),
            count("response_time_hours").alias("timed"),
        )
    )
    measures = {
        "review_count": F.sum("reviews"),
        "pr_count": F.sum("pull_requests"),
        "repo_count": count("*"),
        "first_review_count": F.sum("first_reviews"),
        "commented_count": F.sum("commented"),
        "avg_response_hours": safe_divide(F.sum("hours"), F.sum("timed"), 10, 2),
    }
    activity = per_repository.groupBy(*group_cols).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    users = star.users().select(
        col("user_key").alias("reviewer_key"),
        col("github_user_id").alias("reviewer_user_id"),
        col("login").alias("reviewer_login"),
    )
    with_logins = lookup_join(activity, users, ["reviewer_key"])
    return with_logins.select(
        "reviewer_user_id", "review_state", "reviewer_login", *measures
    )


def get_top_reviewers(reviews: DataFrame, n: int = 3) -> DataFrame:
    """Return each repository's top ``n`` reviewers by PR count, with their share of its reviewed PRs."""
    repo_col = "repo_full_name"
    per_pull_request = (
        reviews.dropna(subset="reviewer_id")
        .groupBy(repo_col, "reviewer_id", "pr_number")
        .count()
    )
    reviewer_stats = per_pull_request.groupBy(repo_col, "reviewer_id").agg(
        count("*").alias("pr_count"), F.sum("count").alias("review_count")
    )
    reviewed_pr_counts = per_pull_request.groupBy(repo_col).agg(
        count_distinct("pr_number").alias("reviewed_prs")
    )
    top_reviewers = top_n_per_key(
        reviewer_stats,
        [repo_col],
        [desc("pr_count"), desc("review_count"), "reviewer_id"],
        n,
    )
    pr_share = (col("pr_count") / col("reviewed_prs")).alias("pr_share")
    return top_reviewers.join(reviewed_pr_counts, repo_col).select(
        repo_col, "rank", "reviewer_id", "pr_count", "review_count", pr_share
    )


def summarize_delivery_by_author(
    pull_requests: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return PR and merge counts, median cycle time, and peer reviews received and given per author.

    Authors are grouped by ID to handle login changes. Peer reviews exclude self-reviews and reviews of unknown PRs.
    """
    cycle_seconds = seconds_between("created_at", "merged_at").alias("seconds")
    prs = materialize(
        pull_requests.select(
            *PULL_REQUEST_NATURAL_KEY, "author_id", "merged_at", cycle_seconds
        )
    )
    review_counts = lookup_join(
        reviews.groupBy(*PULL_REQUEST_NATURAL_KEY, "reviewer_id").count(),
        prs,
        PULL_REQUEST_NATURAL_KEY,
        "inner",
    )
    peer_reviews = review_counts.filter("(reviewer_id = author_id) IS NOT TRUE")
    peer_counts = materialize(
        peer_reviews.select(*PULL_REQUEST_NATURAL_KEY, "reviewer_id", "count")
    )
    reviews_received = peer_counts.groupBy(*PULL_REQUEST_NATURAL_KEY).agg(
        F.sum("count").alias("received")
    )
    reviews_given = peer_counts.groupBy(col("reviewer_id").alias("author_id")).agg(
        F.sum("count").alias("given")
    )

    prs_with_author = prs.dropna(subset="author_id")
    totals = (
        prs_with_author.join(reviews_received, list(PULL_REQUEST_NATURAL_KEY), "left")
        .groupBy("author_id")
        .agg(
            count("*").alias("pr_count"),
            count_distinct("repo_full_name").alias("repo_count"),
            count("merged_at").alias("merged_count"),
            coalesce(F.sum("received"), lit(0)).alias("reviews_received"),
            count_if(isnotnull("merged_at") & isnull("received")).alias(
                "merged_unreviewed"
            ),
        )
    )
    medians = exact_median(prs_with_author, ["author_id"], "seconds")
    return (
        totals.join(medians, "author_id", "left")
        .join(reviews_given, "author_id", "left")
        .select(
            "author_id",
            "pr_count",
            "repo_count",
            "merged_count",
            (col("median") / SECONDS_PER_HOUR).alias("median_cycle_hours"),
            "reviews_received",
            "merged_unreviewed",
            coalesce("given", lit(0)).alias("reviews_given"),
        )
    )


def active_contributors(
    raw_pull_requests: DataFrame, raw_reviews: DataFrame, hll_precision: int = 14
) -> DataFrame:
    """Estimate distinct active logins per organisation and month, with subtotals and a grand total.

    Builds one HyperLogLog sketch per organisation and month, with a standard error of 0.8% at the
    default precision. Totals merge those sketches to avoid rescanning the input.
    """

    def extract_activity(
        df: DataFrame, login_col: str, timestamp_col: str
    ) -> DataFrame:
        return df.dropna(subset=login_col).select(
            org_name("repo_full_name").alias("org_name"),
            trunc(utc_date(parse_timestamp(col(timestamp_col))), "month").alias(
                "month"
            ),
            # HLL sketches ignore empty strings, so hash the login to count them too.
            xxhash64(login_col).alias("login_hash"),
        )

    sketches = (
        extract_activity(raw_pull_requests, "author_login", "created_at")
        .union(extract_activity(raw_reviews, "reviewer_login", "submitted_at"))
        .dropna(subset="month")
        .groupBy("org_name", month_label(col("month")).alias("month"))
        .agg(hll_sketch_agg("login_hash", hll_precision).alias("sketch"))
    )
    contributors = hll_sketch_estimate(hll_union_agg("sketch")).alias("contributors")
    return with_subtotals(sketches, contributors, org="org_name", month="month")
