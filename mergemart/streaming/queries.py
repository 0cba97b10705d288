"""Entry points for the streaming jobs. Each replays the landed tables into a scratch store and runs to completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mergemart.functions.times import date_from_key
from mergemart.sources.landing import (
    PR_PAYLOADS,
    RAW_PULL_REQUESTS,
    RAW_REVIEWS,
    REVIEW_PAYLOADS,
    Landing,
)
from mergemart.sources.store import Store
from mergemart.streaming.payloads import land_payloads, build_landing_report
from mergemart.streaming.pull_requests import (
    LIVE_PULL_REQUESTS,
    keep_daily_metrics_current,
    keep_pull_requests_live,
)
from mergemart.streaming.review_activity import (
    MEASURES,
    REVIEW_ACTIVITY,
    keep_review_activity_current,
)
from mergemart.streaming.review_watch import REVIEW_WATCH, watch_first_reviews
from mergemart.streaming.runner import replay
from mergemart.warehouse.tables import ACTIVITY_MEASURES, REPOSITORY_DAY_KEY
from mergemart.warehouse.views import VW_DAILY_METRICS


def stream_payload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both payload streams and count the staged and quarantined rows per extraction date."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    land_payloads(
        store, replay(landing, PR_PAYLOADS), replay(landing, REVIEW_PAYLOADS)
    ).awaitTermination()
    return build_landing_report(store)


def stream_pull_request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live PR table, which holds the most recently updated record of each PR."""
    store = Store.scratch(spark)
    keep_pull_requests_live(
        store, replay(Landing(spark, data_dir), RAW_PULL_REQUESTS)
    ).awaitTermination()
    return store.read(LIVE_PULL_REQUESTS).drop("date_key", "extracted_at", "month_key")


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's daily PR activity after processing the stream of PR records."""
    store = Store.scratch(spark)
    keep_daily_metrics_current(
        store, replay(Landing(spark, data_dir), RAW_PULL_REQUESTS)
    ).awaitTermination()
    return VW_DAILY_METRICS.read(store, *REPOSITORY_DAY_KEY, *ACTIVITY_MEASURES)


def stream_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviews, approvals, PRs and reviewers per repository and day from the review stream."""
    store = Store.scratch(spark)
    keep_review_activity_current(
        store, replay(Landing(spark, data_dir), RAW_REVIEWS)
    ).awaitTermination()
    review_date = date_from_key(col("date_key")).alias("review_date")
    return store.read(REVIEW_ACTIVITY).select("repo_full_name", review_date, *MEASURES)


def stream_first_review_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PR's first-review status: reviewed within a day, closed before review, waiting, or overdue."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    watch_first_reviews(
        store, replay(landing, RAW_PULL_REQUESTS), replay(landing, RAW_REVIEWS)
    ).awaitTermination()
    return store.read(REVIEW_WATCH).drop("date_key", "month_key")
