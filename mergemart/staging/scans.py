"""Select the PR records for a run to process, by lookback window or by high-water mark."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from mergemart.functions.times import parse_timestamp
from mergemart.operators.dedup import first_per_key, latest_first_order
from mergemart.operators.joins import lookup_join, semi_join
from mergemart.operators.upsert import insert_missing
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY, RAW_PULL_REQUESTS
from mergemart.sources.store import Store
from mergemart.sources.tables import BY_EXTRACTION_MONTH, Table
from mergemart.staging.batches import get_latest_extraction_time
from mergemart.staging.tables import DELIVERY_KEY

LOOKBACK = timedelta(days=90)
SCAN_STATES = ("open", "closed", "all")

UPDATED_PULL_REQUESTS = Table(
    "updated_pull_requests",
    f"{RAW_PULL_REQUESTS.ddl}, extract_month int",
    key=DELIVERY_KEY,
    partitioning=BY_EXTRACTION_MONTH,
)
# Each repository's current high-water mark (``new_mark``) and the counts from the scan that set it.
HIGH_WATER_MARKS = Table(
    "high_water_marks",
    """repo_full_name string, old_mark timestamp, new_mark timestamp,
    selected_rows bigint, skipped_rows bigint, changed_prs bigint""",
)


def get_lookback_start(
    raw: DataFrame, lookback: timedelta = LOOKBACK
) -> datetime | None:
    """Return the latest extraction time minus ``lookback``, or ``None`` if there are no records."""
    latest = get_latest_extraction_time(raw)
    return latest - lookback if latest else None


def scan_pull_requests(
    raw: DataFrame, state: str = "all", since: datetime | None = None
) -> DataFrame:
    """Return the latest record of each PR that is in ``state`` and was created at or after ``since``.

    To avoid losing records to malformed timestamps, ``created_at`` is parsed leniently, and a PR whose
    creation time is still null is kept.
    """
    if state not in SCAN_STATES:
        raise ValueError(
            f"state must be one of {', '.join(SCAN_STATES)}, not {state!r}"
        )
    selected = first_per_key(raw, PULL_REQUEST_NATURAL_KEY, latest_first_order())
    selected = selected.withColumn(
        "created_at", parse_timestamp(col("created_at"), lenient=True)
    )
    if state != "all":
        selected = selected.filter(col("state") == state)
    if since is not None:
        selected = selected.filter(coalesce(col("created_at") >= lit(since), lit(True)))
    return selected


def scan_reviews(raw_reviews: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Return the review records that belong to the given PRs."""
    return semi_join(raw_reviews, pull_requests, PULL_REQUEST_NATURAL_KEY)


def seed_high_water_marks(store: Store, processed: DataFrame) -> None:
    """Initialize each repository's high-water mark to the latest ``updated_at`` of its processed records."""
    latest_update = F.max(parse_timestamp(col("updated_at"))).alias("new_mark")
    store.replace(
        HIGH_WATER_MARKS, processed.groupBy("repo_full_name").agg(latest_update)
    )


def scan_updates(store: Store, new_records: DataFrame) -> int:
    """Insert the records updated after their repository's high-water mark, then advance the marks.

    A record is also selected if its ``updated_at`` cannot be parsed or its repository has no mark yet.
    Returns the number of records inserted.
    """
    with store.transaction():
        marks = store.read(HIGH_WATER_MARKS).select(
            "repo_full_name", col("new_mark").alias("old_mark")
        )
        records = lookup_join(new_records, marks, ["repo_full_name"])
        records = records.withColumn("_updated", parse_timestamp(col("updated_at")))
        is_selected = coalesce(col("_updated") > col("old_mark"), lit(True))
        inserted_count = insert_missing(
            store, UPDATED_PULL_REQUESTS, records.filter(is_selected)
        ).measured["row_count"]

        scan_stats = records.groupBy("repo_full_name").agg(
            F.max("_updated").alias("_updated"),
            count_if(is_selected).alias("selected_rows"),
            count_if(~is_selected).alias("skipped_rows"),
            count_distinct(when(is_selected, col("pr_number"))).alias("changed_prs"),
        )
        marks_with_stats = marks.join(scan_stats, "repo_full_name", "full").fillna(0)
        store.replace(
            HIGH_WATER_MARKS,
            marks_with_stats.withColumn("new_mark", greatest("old_mark", "_updated")),
        )
    return inserted_count
