"""Audits of raw and clean records that surface potential constraint violations before a load."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    struct,
    when,
)

from mergemart.cleaning.pull_requests import clean_pull_requests
from mergemart.cleaning.reviews import get_latest_reviews
from mergemart.functions.names import format_repo_reference, fallback_repo_id
from mergemart.operators.dedup import find_duplicate_keys
from mergemart.operators.joins import lookup_join
from mergemart.sources.landing import (
    PULL_REQUEST_NATURAL_KEY,
    RAW_PULL_REQUESTS,
    RAW_REVIEWS,
)
from mergemart.sources.tables import Table
from mergemart.warehouse.dates import build_date_dimension
from mergemart.warehouse.pull_request_facts import MAX_TITLE_LENGTH
from mergemart.warehouse.star import DerivedStarSchema

# Declared maximum length of each staging column, in code points.
COLUMN_LIMITS = {
    RAW_PULL_REQUESTS: {
        "repo_full_name": 512,
        "title": MAX_TITLE_LENGTH,
        "state": 20,
        "author_login": 255,
        "base_branch": 255,
        "head_branch": 255,
        "merge_commit_sha": 40,
        "run_id": 255,
    },
    RAW_REVIEWS: {
        "repo_full_name": 512,
        "reviewer_login": 255,
        "state": 30,
        "commit_id": 40,
        "html_url": 1024,
        "run_id": 255,
    },
}


def find_ambiguous_keys(
    raw_pull_requests: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Return the key values that should be unique but map to multiple entities, such as a reused login."""
    repo = "repo_full_name"
    pull_requests = raw_pull_requests.select(
        repo, "pr_number", "github_pr_id"
    ).distinct()
    reviews = raw_reviews.select(
        "github_review_id", *PULL_REQUEST_NATURAL_KEY
    ).distinct()
    authors = raw_pull_requests.select(
        col("author_login").alias("login"), col("author_id").alias("user_id")
    )
    accounts = (
        authors.union(raw_reviews.select("reviewer_login", "reviewer_id"))
        .dropna()
        .distinct()
    )
    repo_ids = (
        raw_pull_requests.select(repo)
        .distinct()
        .select(fallback_repo_id(repo).alias("repo_id"))
    )

    def find_collisions(check_name: str, mappings: DataFrame, *key: str) -> DataFrame:
        return find_duplicate_keys(mappings, key).select(
            lit(check_name).alias("check_name"),
            concat_ws("#", *key).alias("key_value"),
            col("count").alias("partner_count"),
        )

    return _union(
        [
            find_collisions("pr_id", pull_requests, repo, "github_pr_id"),
            find_collisions("pr_number", pull_requests, repo, "pr_number"),
            find_collisions("review_id", reviews, "github_review_id"),
            find_collisions("user_id", accounts, "user_id"),
            find_collisions("login", accounts, "login"),
            find_collisions("repo_id", repo_ids, "repo_id"),
        ]
    )


def count_orphaned_references(
    raw_pull_requests: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Count the orphaned rows for each foreign key from clean PRs and reviews to a repository, user, date or PR.

    References are aggregated by value before joining to their targets, so one join covers all seven foreign keys.
    """
    pr_reference = format_repo_reference(*PULL_REQUEST_NATURAL_KEY)
    pr_foreign_keys = {
        "pr_repository": ("repository", col("repo_full_name")),
        "pr_author": ("user", col("author_login")),
        "pr_date": ("day", col("date_key")),
    }
    review_foreign_keys = {
        "review_repository": ("repository", col("repo_full_name")),
        "review_reviewer": ("user", col("reviewer_login")),
        "review_date": ("day", col("date_key")),
        "review_pull_request": ("pull_request", pr_reference),
    }
    spark = raw_reviews.sparkSession
    star = DerivedStarSchema(raw_pull_requests, raw_reviews)
    target_keys = _union(
        df.select(
            lit(kind).alias("kind"),
            value.cast("string").alias("value"),
            lit(True).alias("found"),
        )
        for kind, df, value in [
            ("repository", star.repositories(), col("full_name")),
            ("user", star.users(), col("login")),
            ("day", build_date_dimension(spark), col("date_key")),
            (
                "pull_request",
                raw_pull_requests.select(*PULL_REQUEST_NATURAL_KEY).distinct(),
                pr_reference,
            ),
        ]
    )
    references = _explode_foreign_keys(
        clean_pull_requests(raw_pull_requests), pr_foreign_keys
    ).union(_explode_foreign_keys(get_latest_reviews(raw_reviews), review_foreign_keys))
    is_orphan = isnotnull("value") & isnull("found")
    counts = (
        references.groupBy("link", "kind", "value")
        .count()
        .join(target_keys, ["kind", "value"], "left")
        .groupBy("link")
        .agg(
            F.sum("count").alias("checked"),
            F.sum(when(isnull("value"), col("count"))).alias("null_refs"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    all_foreign_keys = spark.range(1, numPartitions=1).select(
        explode(lit([*pr_foreign_keys, *review_foreign_keys])).alias("link")
    )
    return all_foreign_keys.join(counts, "link", "left").fillna(0)


def audit_column_limits(raw_df: DataFrame, table: Table) -> DataFrame:
    """Profile each text column of a raw table: null count, maximum length and number of values over the limit."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("max_allowed"),
            count_if(isnull(name)).alias("null_count"),
            count_if(length(name) > limit).alias("too_long"),
            F.max(length(name)).alias("max_length"),
        )
        for name, limit in COLUMN_LIMITS[table].items()
    ]
    column_stats = raw_df.agg(array(*profiles).alias("profiles"))
    return column_stats.select(lit(table.name).alias("source"), inline("profiles"))


def count_duplicates_per_extraction(raw_df: DataFrame, table: Table) -> DataFrame:
    """Count the new keys, previously seen keys and duplicate rows within each extraction.

    A duplicate conflicts if it differs from the retained record in any column other than ingest position and
    run id. Only records whose key is duplicated within an extraction are compared, so only they are shuffled in full.
    """
    dedup_key = [*table.key, "extracted_at"]
    content_columns = [
        name for name in table.columns if name not in ("ingest_pos", "run_id")
    ]
    key_counts = raw_df.groupBy(dedup_key).count()
    variants = (
        lookup_join(raw_df, key_counts.filter("count > 1"), dedup_key, "semi")
        .groupBy(content_columns)
        .agg(count("*").alias("copies"), F.min("ingest_pos").alias("first_pos"))
    )
    identical_counts = variants.groupBy(dedup_key).agg(
        min_by("copies", "first_pos").alias("like_kept")
    )
    per_extraction = (
        key_counts.join(identical_counts, dedup_key, "left")
        .fillna({"like_kept": 1})
        .groupBy("extracted_at")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("key_count"),
            F.sum("like_kept").alias("like_kept"),
        )
    )
    first_seen = raw_df.groupBy(*table.key).agg(
        F.min("extracted_at").alias("extracted_at")
    )
    new_key_counts = first_seen.groupBy("extracted_at").agg(
        count("*").alias("new_keys")
    )
    return (
        per_extraction.join(new_key_counts, "extracted_at", "left")
        .fillna({"new_keys": 0})
        .select(
            lit(table.name).alias("source"),
            "extracted_at",
            "row_count",
            "new_keys",
            (col("key_count") - col("new_keys")).alias("known_keys"),
            (col("row_count") - col("key_count")).alias("dropped_rows"),
            (col("row_count") - col("like_kept")).alias("conflicting_rows"),
        )
    )


def find_review_count_mismatches(
    listed_pull_requests: DataFrame, fetched_reviews: DataFrame
) -> DataFrame:
    """Return the PRs whose fetched review count does not match the total reported by the code host."""
    reported = col("reported_count")
    fetched = col("fetched_count")
    finding = (
        when(isnull("is_listed"), "unlisted_pr")
        .when(reported.isNull(), "total_unknown")
        .when(fetched < reported, "reviews_missing")
        .when(fetched > reported, "reviews_extra")
    )
    reported_counts = listed_pull_requests.select(
        *PULL_REQUEST_NATURAL_KEY,
        col("review_count").alias("reported_count"),
        lit(True).alias("is_listed")
    )
    fetched_counts = fetched_reviews.groupBy(*PULL_REQUEST_NATURAL_KEY).agg(
        count("*").alias("fetched_count")
    )
    joined = reported_counts.join(
        fetched_counts, list(PULL_REQUEST_NATURAL_KEY), "full"
    ).fillna({"fetched_count": 0})
    return (
        joined.withColumn("finding", finding).dropna(subset="finding").drop("is_listed")
    )


def _explode_foreign_keys(
    df: DataFrame, foreign_keys: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    entries = [
        struct(
            lit(name).alias("link"),
            lit(kind).alias("kind"),
            value.cast("string").alias("value"),
        )
        for name, (kind, value) in foreign_keys.items()
    ]
    return df.select(inline(array(*entries)))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), dfs)
