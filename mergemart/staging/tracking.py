"""Apply defaults to the manually maintained list of tracked repositories and report their status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    count_distinct,
    desc,
    isnotnull,
    lit,
    size,
    when,
)

from mergemart.functions.names import full_name
from mergemart.operators.dedup import first_per_key

DEFAULT_BRANCH = "main"

# Test file patterns used when a repository does not configure its own.
DEFAULT_TEST_PATTERNS = ("test_*.py", "*_test.py", "spec_*.py", "*_spec.py")


def get_tracking_settings(tracking: DataFrame) -> DataFrame:
    """Return the settings from each configured repository's last entry, with defaults applied."""
    entries = tracking.withColumn("repo_full_name", full_name("org", "repo")).dropna(
        subset="repo_full_name"
    )
    custom_patterns = array_distinct(array_compact("test_file_patterns"))
    patterns = when(size(custom_patterns) > 0, custom_patterns).otherwise(
        lit(list(DEFAULT_TEST_PATTERNS))
    )
    return first_per_key(entries, ["repo_full_name"], [desc("entry_no")]).select(
        "repo_full_name",
        coalesce("track_test_files", lit(False)).alias("track_test_files"),
        coalesce("default_branch", lit(DEFAULT_BRANCH)).alias("default_branch"),
        patterns.alias("patterns"),
    )


def get_tracking_status(tracking: DataFrame, raw_pull_requests: DataFrame) -> DataFrame:
    """Return the settings, PR count and last extraction time of each repository that is configured or has data."""
    repo_stats = raw_pull_requests.groupBy("repo_full_name").agg(
        count_distinct("pr_number").alias("pr_count"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    return (
        get_tracking_settings(tracking)
        .join(repo_stats, "repo_full_name", "full")
        .select(
            "repo_full_name",
            isnotnull("patterns").alias("is_configured"),
            "track_test_files",
            "default_branch",
            array_join("patterns", ",").alias("patterns"),
            coalesce("pr_count", lit(0)).alias("pr_count"),
            "last_extracted_at",
        )
    )
