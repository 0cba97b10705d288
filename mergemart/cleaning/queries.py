"""Predefined cleaning jobs that read from a landing zone and write to a scratch store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from mergemart.cleaning.pull_requests import clean_pull_requests, flag_reviewed
from mergemart.cleaning.reviews import clean_reviews, get_latest_reviews
from mergemart.cleaning.tables import (
    CLEAN_PULL_REQUESTS,
    CLEAN_REVIEWS,
    rebuild_clean_tables,
    write_clean_table,
)
from mergemart.defaults import CUT_OFF
from mergemart.sources.landing import Landing
from mergemart.sources.store import Store
from mergemart.sources.tables import Table

logger = logging.getLogger(__name__)

REVIEW_FLAGS = Table(
    "review_flags",
    "repo_full_name string, pr_number bigint, github_pr_id bigint, is_reviewed boolean",
)


def pr_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean PR table: one typed row per PR, with cycle time and date key."""
    raw = Landing(spark, data_dir).pull_requests()
    store = Store.scratch(spark)
    write_clean_table(store, CLEAN_PULL_REQUESTS, clean_pull_requests(raw), raw)
    return store.read(CLEAN_PULL_REQUESTS).drop("extracted_at")


def review_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean review table: one typed row per review, with response time and first-review flag."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    raw = landing.reviews()
    write_clean_table(
        store,
        CLEAN_REVIEWS,
        clean_reviews(raw, clean_pull_requests(landing.pull_requests())),
        raw,
    )
    return store.read(CLEAN_REVIEWS).drop("extracted_at")


def pr_reviewed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every PR with a flag indicating whether it has at least one review."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    flagged_prs = flag_reviewed(
        clean_pull_requests(landing.pull_requests()),
        get_latest_reviews(landing.reviews()),
    )
    counts = store.replace(
        REVIEW_FLAGS, flagged_prs, measures={"reviewed": count_if("is_reviewed")}
    )
    logger.info("%(reviewed)d of %(row_count)d PRs have a review", counts)
    return store.read(REVIEW_FLAGS)


def staging_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = CUT_OFF
) -> DataFrame:
    """Rebuild the clean tables at the point in time ``as_of`` and return row counts per repository."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    rebuild_clean_tables(store, landing.pull_requests(), landing.reviews(), as_of)
    pr_counts = (
        store.read(CLEAN_PULL_REQUESTS)
        .groupBy("repo_full_name")
        .agg(
            count("*").alias("pr_count"),
            count("merged_at").alias("merged_count"),
            count_if(isnull("merged_at") & isnull("closed_at")).alias("open_count"),
            count_if("is_reviewed").alias("reviewed_count"),
        )
    )
    review_counts = (
        store.read(CLEAN_REVIEWS)
        .groupBy("repo_full_name")
        .agg(count("*").alias("review_count"))
    )
    return pr_counts.join(review_counts, "repo_full_name", "full").fillna(0)
