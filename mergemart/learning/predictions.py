"""Predict pull request cycle time and merge probability.

Features describe the change as proposed. Comments, reviews and closing times are excluded to avoid
data leakage, since they are not available at prediction time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    weekday,
    when,
)

from mergemart.functions.times import is_weekend, utc_date
from mergemart.learning.regression import fit
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY

GROUP_COLUMNS = ("repo_full_name", "author_id")

# ln(1 + hours) for 100 years. Caps predictions so that outlier inputs cannot cause an overflow.
_MAX_LOG_HOURS = 13.7
_FRIDAY = 4
# Parallel floating-point sums vary slightly between runs; rounding makes the output reproducible.
_DECIMALS = 6


def predict_cycle_times(pull_requests: DataFrame, cut_off: datetime) -> DataFrame:
    """Train on merged PRs created before ``cut_off`` and predict cycle times for the later ones.

    Cycle times are roughly log-normal, so the model is fitted to ``ln(1 + hours)``.
    """
    features = _build_features()
    merged_prs = pull_requests.filter(col("cycle_time_hours") >= 0).withColumns(
        features
    )
    is_training = col("created_at") < lit(cut_off)
    training_data = merged_prs.filter(is_training).withColumn(
        "label", log1p("cycle_time_hours")
    )
    model = fit(training_data, "label", list(features), GROUP_COLUMNS, is_binary=False)
    predicted_hours = expm1(least(greatest("log_hours", lit(0.0)), lit(_MAX_LOG_HOURS)))
    return model.predict(merged_prs.filter(~is_training), "log_hours").select(
        *PULL_REQUEST_NATURAL_KEY,
        col("cycle_time_hours").alias("actual_hours"),
        F.round(predicted_hours, _DECIMALS).alias("predicted_hours"),
    )


def predict_merge_outcomes(pull_requests: DataFrame, cut_off: datetime) -> DataFrame:
    """Train on merged or closed PRs created before ``cut_off`` and predict merge probability for the rest."""
    features = _build_features()
    was_merged = when(isnotnull("merged_at"), True).when(isnotnull("closed_at"), False)
    dataset = pull_requests.dropna(subset="created_at").withColumns(
        {**features, "was_merged": was_merged}
    )
    is_training = (col("created_at") < lit(cut_off)) & isnotnull("was_merged")
    training_data = dataset.filter(is_training).withColumn(
        "label", col("was_merged").cast("double")
    )
    model = fit(training_data, "label", list(features), GROUP_COLUMNS, is_binary=True)
    return model.predict(dataset.filter(~is_training), "probability").select(
        *PULL_REQUEST_NATURAL_KEY,
        "was_merged",
        F.round("probability", _DECIMALS).alias("merge_probability"),
    )


def _build_features() -> dict[str, Column]:
    """Build log-scaled size features with missing-value indicators, plus draft and creation-day flags."""
    sizes = {
        "lines": col("lines_added") + col("lines_deleted"),
        "files": col("files_changed"),
        "commits": col("commits_count"),
    }
    created_date = utc_date("created_at")
    features = {
        **{f"log_{name}": log1p(size) for name, size in sizes.items()},
        **{f"{name}_unknown": log1p(size).isNull() for name, size in sizes.items()},
        "is_draft": col("draft"),
        "on_friday": weekday(created_date) == _FRIDAY,
        "on_weekend": is_weekend(created_date),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }
