"""Daily review counts from a stream in which the same review arrives many times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, when
from pyspark.sql.streaming import StreamingQuery

from mergemart.cleaning.reviews import review_records
from mergemart.operators.upsert import insert_missing, get_affected_partitions, upsert
from mergemart.sources.store import Store
from mergemart.sources.tables import BY_MONTH, Table
from mergemart.streaming.runner import start_merge_stream
from mergemart.warehouse.tables import REPOSITORY_DAY_KEY

MEASURES = ("review_count", "approved_count", "pr_count", "reviewer_count")

# What the counts are taken from: each different sighting, once.
REVIEW_OBSERVATIONS = Table(
    "review_sightings",
    """repo_full_name string, date_key int, github_review_id bigint, review_state string,
    pr_number bigint, reviewer_id bigint, month_key int""",
    key=(
        *REPOSITORY_DAY_KEY,
        "github_review_id",
        "review_state",
        "pr_number",
        "reviewer_id",
    ),
    partitioning=BY_MONTH,
)
REVIEW_ACTIVITY = Table(
    "review_activity",
    """repo_full_name string, date_key int, review_count bigint, approved_count bigint,
    pr_count bigint, reviewer_count bigint, month_key int""",
    key=REPOSITORY_DAY_KEY,
    partitioning=BY_MONTH,
)


def keep_review_activity_current(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep, per repository and day of submission, the distinct reviews, approvals, PRs and people."""
    return start_merge_stream(
        review_sightings(records),
        store,
        "review_activity",
        merge_review_activity,
        every,
    )


def review_sightings(raw_reviews: DataFrame) -> DataFrame:
    """The columns of each record that are counted. Choosing them on the stream prunes its scan."""
    return REVIEW_OBSERVATIONS.narrow(review_records(raw_reviews))


def merge_review_activity(store: Store, sightings: DataFrame) -> None:
    """Store the unseen ones of a batch of ``review_sightings``, and count just their days again."""
    with store.transaction():
        if unseen := insert_missing(
            store, REVIEW_OBSERVATIONS, sightings.dropna(subset="date_key").distinct()
        ):
            days = unseen.touched(*REPOSITORY_DAY_KEY)
            known = store.read(
                REVIEW_OBSERVATIONS,
                get_affected_partitions(REVIEW_OBSERVATIONS, days),
                like=days,
            )
            upsert(store, REVIEW_ACTIVITY, _aggregate_daily_counts(known))


def _aggregate_daily_counts(sightings: DataFrame) -> DataFrame:
    approved_id = when(col("review_state") == "APPROVED", col("github_review_id"))
    return sightings.groupBy(*REPOSITORY_DAY_KEY).agg(
        count_distinct("github_review_id").alias("review_count"),
        count_distinct(approved_id).alias("approved_count"),
        count_distinct("pr_number").alias("pr_count"),
        count_distinct("reviewer_id").alias("reviewer_count"),
    )
