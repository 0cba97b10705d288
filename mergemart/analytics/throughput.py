"""Throughput metrics: weekly merge counts and the daily backlog of open pull requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from mergemart.functions.times import utc_date, week_label, week_start
from mergemart.warehouse.dates import DEFAULT_CALENDAR, Calendar

_REPO = "repo_full_name"


def count_merges_by_week(pull_requests: DataFrame, iso_year: bool = False) -> DataFrame:
    """Count merged PRs per repository and week label. See ``week_label`` for calendar vs. ISO years."""
    return (
        pull_requests.filter(isnotnull("merged_at"))
        .groupBy(_REPO, week_label(utc_date("merged_at"), iso_year).alias("week_str"))
        .agg(count("*").alias("merge_count"))
    )


def compute_merge_trend(
    pull_requests: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute weekly merge counts with the week-over-week change and a running total.

    Includes every ISO week from a repository's first merge to its last.
    """
    merge_date = utc_date("merged_at")
    week_window = Window.partitionBy(_REPO).orderBy("week_start")
    # Fill gaps by expanding each week with merges to cover the empty weeks before the next one.
    fill_end = coalesce(
        date_sub(lead("week_start").over(week_window), 7), col("week_start")
    )
    weekly_counts = (
        pull_requests.filter(merge_date.between(*calendar))
        .groupBy(_REPO, week_start(merge_date).alias("week_start"))
        .count()
        .withColumn(
            "days_on", sequence(lit(0), datediff(fill_end, "week_start"), lit(7))
        )
        .withColumn("days_on", explode("days_on"))
        .select(
            _REPO,
            date_add("week_start", "days_on").alias("week_start"),
            when(col("days_on") == 0, col("count")).otherwise(0).alias("merge_count"),
        )
    )
    return weekly_counts.select(
        _REPO,
        "week_start",
        week_label("week_start", iso_year=True).alias("iso_week"),
        "merge_count",
        (col("merge_count") - lag("merge_count").over(week_window)).alias("change"),
        F.sum("merge_count").over(week_window).alias("total_merged"),
    )


def compute_daily_backlog(pull_requests: DataFrame, calendar: Calendar) -> DataFrame:
    """Count PRs opened, ended, merged and open at end of day, per repository and ``calendar`` day.

    The backlog is a running sum of +1 (opened) and -1 (ended) events, which avoids exploding each
    PR into one row per open day. Days on which all four counts are 0 are omitted.
    """
    ended_at = coalesce("merged_at", "closed_at")
    is_valid = (utc_date("created_at") >= calendar.first) & coalesce(
        ended_at >= col("created_at"), lit(True)
    )
    events = (
        pull_requests.filter(is_valid)
        .select(
            _REPO,
            "merged_at",
            utc_date("created_at").alias("opened"),
            utc_date(ended_at).alias("ended"),
        )
        .unpivot([_REPO, "merged_at"], ["opened", "ended"], "event", "day")
        .filter(col("day") <= calendar.last)
    )
    has_ended = col("event") == "ended"
    conditions = {
        "opened_prs": ~has_ended,
        "ended_prs": has_ended,
        "merged_prs": has_ended & isnotnull("merged_at"),
    }
    day_window = Window.partitionBy(_REPO).orderBy("day")
    fill_end = coalesce(date_sub(lead("day").over(day_window), 1), lit(calendar.last))
    fill_days = when(col("open_prs") > 0, datediff("until", "day")).otherwise(0)
    return (
        events.groupBy(_REPO, "day")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        .withColumns(
            {
                "open_prs": F.sum(col("opened_prs") - col("ended_prs")).over(
                    day_window
                ),
                "until": fill_end,
            }
        )
        .withColumn("days_on", explode(sequence(lit(0), fill_days)))
        .select(
            _REPO,
            date_add("day", "days_on").alias("snapshot_date"),
            *[
                when(col("days_on") == 0, col(name)).otherwise(0).alias(name)
                for name in conditions
            ],
            "open_prs",
        )
    )
