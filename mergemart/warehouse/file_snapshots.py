"""Daily counts of test and production files, from listings of each repository's file tree."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, when

from mergemart.functions.decimals import safe_divide
from mergemart.functions.globs import globs_to_regex, matches_regex
from mergemart.functions.times import date_key
from mergemart.operators.dedup import first_per_key
from mergemart.operators.joins import lookup_join
from mergemart.operators.upsert import upsert
from mergemart.sources.store import Store
from mergemart.staging.tracking import get_tracking_settings
from mergemart.warehouse.tables import FILE_SNAPSHOTS


def count_files(files: DataFrame, tracking: DataFrame) -> DataFrame:
    """Count test and production files on the default branch per tracked repository and day.

    An interrupted listing is retried the same day, so only each day's latest listing is used. All listings
    are aggregated before the latest is selected, which avoids a second scan of the paths.
    """
    tracked_repos = (
        get_tracking_settings(tracking)
        .filter("track_test_files")
        .select(
            "repo_full_name",
            col("default_branch").alias("branch"),
            globs_to_regex("patterns").alias("regex"),
        )
    )
    snapshot_key = ["repo_full_name", "snapshot_date"]
    # Keep directories and submodules with a null path so that a listing with no files still produces a row.
    file_path = when(col("entry_type") == "blob", col("path"))
    listing_counts = (
        lookup_join(files, tracked_repos, ["repo_full_name", "branch"], "inner")
        .select(
            *snapshot_key,
            "extracted_at",
            file_path.alias("path"),
            matches_regex(file_path, "regex").alias("is_test")
        )
        .distinct()
        .groupBy(*snapshot_key, "extracted_at")
        .agg(
            count("path").alias("file_count"),
            count_if("is_test").alias("test_file_count"),
        )
    )
    file_count = col("file_count")
    test_count = col("test_file_count")
    return first_per_key(listing_counts, snapshot_key, [desc("extracted_at")]).select(
        "repo_full_name",
        date_key("snapshot_date").alias("date_key"),
        test_count,
        (file_count - test_count).alias("production_file_count"),
        safe_divide(test_count, file_count, 6, 4).alias("test_coverage_ratio"),
    )


def load_file_snapshots(store: Store, files: DataFrame, tracking: DataFrame) -> int:
    """Upsert the file counts. A rerun overwrites the snapshot for the same repository and day."""
    return upsert(store, FILE_SNAPSHOTS, count_files(files, tracking))
