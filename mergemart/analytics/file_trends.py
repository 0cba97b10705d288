"""Test-file trends across each repository's snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, first, lag

from mergemart.functions.times import date_from_key


def with_snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    """Return each daily snapshot with deltas from the repository's previous and first snapshots."""
    repo_window = Window.partitionBy("repo_full_name").orderBy("snapshot_date")
    snapshot_date = col("snapshot_date")
    file_count = col("test_file_count")
    ratio = col("test_coverage_ratio")
    return snapshots.withColumn("snapshot_date", date_from_key(col("date_key"))).select(
        "repo_full_name",
        snapshot_date,
        file_count,
        ratio,
        datediff(snapshot_date, lag(snapshot_date).over(repo_window)).alias(
            "days_since_previous"
        ),
        (file_count - lag(file_count).over(repo_window)).alias("test_file_change"),
        (ratio - lag(ratio).over(repo_window))
        .cast("decimal(6,4)")
        .alias("ratio_change"),
        (file_count - first(file_count).over(repo_window)).alias("change_since_first"),
    )
