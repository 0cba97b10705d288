"""Parse and deduplicate raw review records, and compute metrics relative to their pull requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, when

from mergemart.functions.times import date_key, hours_between, parse_timestamp, utc_date
from mergemart.operators.dedup import first_per_key, latest_first_order
from mergemart.operators.joins import lookup_join
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY, REVIEW_NATURAL_KEY

# States of a submitted review. Adding PENDING gives every state the source API defines.
SUBMITTED_STATES = ("APPROVED", "CHANGES_REQUESTED", "COMMENTED", "DISMISSED")
REVIEW_STATES = (*SUBMITTED_STATES, "PENDING")


def first_review_ordering() -> list[Column]:
    """Return the sort order used to select a PR's first review."""
    return [asc_nulls_last("submitted_at"), *latest_first_order()]


def review_records(raw: DataFrame) -> DataFrame:
    """Parse every raw record, for jobs that do their own deduplication."""
    return _with_date_key(_parse_columns(raw))


def get_latest_reviews(raw: DataFrame) -> DataFrame:
    """Return the latest parsed record for each review."""
    return _with_date_key(
        first_per_key(_parse_columns(raw), REVIEW_NATURAL_KEY, latest_first_order())
    )


def clean_reviews(
    raw: DataFrame,
    pull_requests: DataFrame,
    superseded_can_be_first: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per review, with its response time and first-review flag.

    By default the first review is selected from all records, so a PR has no first review if its
    earliest record has been superseded. Pass ``superseded_can_be_first=False`` to consider only
    the latest record of each review. ``carry`` lists PR columns to copy to the PR's reviews.
    """
    latest = get_latest_reviews(raw)
    return with_review_metrics(
        latest,
        pull_requests,
        _parse_columns(raw) if superseded_can_be_first else latest,
        carry,
    )


def with_review_metrics(
    reviews: DataFrame,
    pull_requests: DataFrame,
    candidates: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``response_time_hours`` and ``is_first_review``, selecting the first review from ``candidates``.

    Both are null when ``submitted_at`` is null. To avoid ranking all of a PR's reviews in one task,
    the earliest is found by a top-1 reduction and joined back along with the PR's creation time.
    """
    first_reviews = first_per_key(
        candidates, PULL_REQUEST_NATURAL_KEY, first_review_ordering()
    )
    pr_lookup = pull_requests.select(
        *PULL_REQUEST_NATURAL_KEY, *carry, col("created_at").alias("_pr_created_at")
    ).join(
        first_reviews.select(
            *PULL_REQUEST_NATURAL_KEY, col("ingest_pos").alias("_first_pos")
        ),
        list(PULL_REQUEST_NATURAL_KEY),
        "full",
    )
    metrics = {
        "response_time_hours": hours_between("_pr_created_at", "submitted_at"),
        "is_first_review": when(
            isnotnull("submitted_at"), col("ingest_pos") == col("_first_pos")
        ),
    }
    enriched_reviews = lookup_join(
        reviews, pr_lookup, PULL_REQUEST_NATURAL_KEY
    ).withColumns(metrics)
    return enriched_reviews.drop("_pr_created_at", "_first_pos")


def _parse_columns(raw: DataFrame) -> DataFrame:
    """Rename ``state``, parse ``submitted_at`` and derive ``comments_count``.

    The source API has no per-review comment count, so a non-empty body counts as one comment.
    """
    return raw.withColumnRenamed("state", "review_state").withColumns(
        {
            "submitted_at": parse_timestamp(col("submitted_at")),
            "comments_count": when(col("body_length") > 0, 1)
            .otherwise(0)
            .cast("bigint"),
        }
    )


def _with_date_key(df: DataFrame) -> DataFrame:
    return df.withColumn("date_key", date_key(utc_date("submitted_at")))
