"""Predefined prediction queries that read from a landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mergemart.cleaning.pull_requests import clean_pull_requests
from mergemart.cleaning.reviews import get_latest_reviews
from mergemart.defaults import CUT_OFF
from mergemart.learning.predictions import predict_cycle_times, predict_merge_outcomes
from mergemart.learning.recommendations import suggest_reviewers
from mergemart.sources.landing import USER_PROFILES, Landing


def cycle_time_prediction(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return actual and predicted hours to merge for merged PRs created on or after ``cut_off``."""
    return predict_cycle_times(
        clean_pull_requests(Landing(spark, data_dir).pull_requests()), cut_off
    )


def merge_outcome_prediction(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Predict merge probability for PRs created on or after ``cut_off`` and earlier PRs still open."""
    return predict_merge_outcomes(
        clean_pull_requests(Landing(spark, data_dir).pull_requests()), cut_off
    )


def reviewer_recommendation(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Recommend three reviewers for each PR created on or after ``cut_off``."""
    landing = Landing(spark, data_dir)
    pull_requests = clean_pull_requests(landing.pull_requests())
    reviews = get_latest_reviews(landing.reviews())
    return suggest_reviewers(
        pull_requests, reviews, landing.read(USER_PROFILES), cut_off
    )
