"""Parse and deduplicate raw pull request (PR) records. Invalid records are not filtered out here."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from mergemart.functions.times import date_key, hours_between, parse_timestamp, utc_date
from mergemart.operators.dedup import first_per_key, latest_first_order
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY

PULL_REQUEST_STATES = ("open", "closed", "merged")

_TIME_COLUMNS = ("created_at", "updated_at", "merged_at", "closed_at")

# Maps source API counter names to warehouse column names.
_COUNTER_RENAMES = {
    "changed_files": "files_changed",
    "commits": "commits_count",
    "comments": "comments_count",
    "review_comments": "review_comments_count",
}


def clean_pull_requests(raw: DataFrame) -> DataFrame:
    """Return the latest record for each PR, with its cycle time and creation date key."""
    return _with_derived_columns(
        first_per_key(
            _parse_columns(raw), PULL_REQUEST_NATURAL_KEY, latest_first_order()
        )
    )


def pull_request_versions(raw: DataFrame) -> DataFrame:
    """Return one clean row per PR and extraction, keeping the first duplicate from overlapping pages."""
    return _with_derived_columns(
        first_per_key(
            _parse_columns(raw),
            [*PULL_REQUEST_NATURAL_KEY, "extracted_at"],
            ["ingest_pos"],
        )
    )


def parse_pull_request_records(raw: DataFrame) -> DataFrame:
    """Convert every raw record to the clean schema, for upserts that do their own deduplication."""
    return _with_derived_columns(_parse_columns(raw))


def flag_reviewed(pull_requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Set ``is_reviewed`` to whether a PR has a match in ``reviews``, regardless of review state or time."""
    # Neither side is skewed on the join key, so a plain join may reuse their existing partitioning.
    reviewed_keys = (
        reviews.select(*PULL_REQUEST_NATURAL_KEY)
        .distinct()
        .withColumn("_found", lit(True))
    )
    joined = pull_requests.join(reviewed_keys, list(PULL_REQUEST_NATURAL_KEY), "left")
    return joined.withColumn("is_reviewed", isnotnull("_found")).drop("_found")


def with_merged_state(pull_requests: DataFrame) -> DataFrame:
    """Set ``state`` to ``merged`` for merged PRs, which the source API reports as ``closed``."""
    return pull_requests.withColumn(
        "state", when(isnotnull("merged_at"), "merged").otherwise(col("state"))
    )


def _parse_columns(raw: DataFrame) -> DataFrame:
    """Parse timestamps and rename counter columns.

    Parsing before the shuffle reduces shuffle size and stops downstream filters from re-parsing.
    """
    timestamps = {name: parse_timestamp(col(name)) for name in _TIME_COLUMNS}
    return raw.withColumns(timestamps).withColumnsRenamed(_COUNTER_RENAMES)


def _with_derived_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "cycle_time_hours": hours_between("created_at", "merged_at"),
            "date_key": date_key(utc_date("created_at")),
            "is_reviewed": lit(False),
        }
    )
