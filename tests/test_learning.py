"""Test model accuracy on held-out PRs, and behaviour with little or no training data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from mergemart.cleaning.pull_requests import clean_pull_requests
from mergemart.cleaning.reviews import get_latest_reviews
from mergemart.defaults import CUT_OFF
from mergemart.learning import queries
from mergemart.learning.predictions import predict_cycle_times, predict_merge_outcomes
from mergemart.learning.recommendations import suggest_reviewers
from mergemart.sources.landing import USER_PROFILES, Landing
from tests.helpers import (
    at,
    get_expected_result,
    pull_request,
    pull_requests,
    review,
    reviews,
    values,
)

LATER_TIMESTAMPS = {
    "created_at": "2025-02-03T08:00:00Z",
    "merged_at": "2025-02-03T09:00:00Z",
}


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def clean(folder):
    return get_expected_result(folder, "pr_clean")


def test_cycle_time_predictions_outperform_median_baseline(spark, folder, clean):
    labelled_rows = [
        row
        for row in values(clean, "created_at", "cycle_time_hours")
        if None not in row
    ]
    training_hours = [
        hours
        for created_at, hours in labelled_rows
        if hours >= 0 and created_at < CUT_OFF
    ]
    held_out_hours = [
        hours
        for created_at, hours in labelled_rows
        if hours >= 0 and created_at >= CUT_OFF
    ]
    rows = values(
        queries.cycle_time_prediction(spark, folder), "actual_hours", "predicted_hours"
    )
    assert [hours for hours, _ in rows] == sorted(held_out_hours)

    actual, predicted = np.log1p(rows).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.87 * np.abs(actual - np.log1p(np.median(training_hours))).mean()
    )


def test_merge_outcome_auc_meets_threshold(spark, folder):
    rows = values(
        queries.merge_outcome_prediction(spark, folder),
        "was_merged",
        "merge_probability",
    )
    assert all(0 <= probability <= 1 for _, probability in rows)
    merged, abandoned = (
        np.array([score for label, score in rows if label is outcome])
        for outcome in (True, False)
    )
    assert (merged[:, None] > abandoned).mean() >= 0.62


@pytest.mark.parametrize("predict", [predict_cycle_times, predict_merge_outcomes])
def test_held_out_labels_do_not_leak_into_predictions(spark, sample_data, predict):
    original_df = clean_pull_requests(
        Landing(spark, sample_data / "sf0.001").pull_requests()
    )
    is_before_cutoff = col("created_at") < lit(CUT_OFF)
    altered_df = original_df.withColumns(
        {
            "cycle_time_hours": col("cycle_time_hours")
            * when(is_before_cutoff, 1).otherwise(50),
            "merged_at": when(is_before_cutoff, col("merged_at")),
        }
    )
    before, after = (
        [row[-1] for row in values(predict(df, CUT_OFF))]
        for df in (original_df, altered_df)
    )
    assert before and before == after


@pytest.mark.parametrize("predict", [predict_cycle_times, predict_merge_outcomes])
@pytest.mark.parametrize("example_count", [0, 1, 3])
def test_predicts_with_missing_features_and_little_or_no_training_data(
    spark, predict, example_count
):
    examples = [
        pull_request(1, 1, merged_at="2024-05-07T08:00:00Z"),
        pull_request(2, 2, merged_at="2024-05-09T08:00:00Z"),
        pull_request(3, 3, closed_at="2024-05-09T08:00:00Z"),
    ]
    cold_start_pr = pull_request(
        9,
        9,
        repo_full_name="new/repository",
        author_id=None,
        commits=-7,
        **LATER_TIMESTAMPS
    )
    raw_df = pull_requests(spark, *examples[:example_count], cold_start_pr)
    ((*_, prediction),) = values(predict(clean_pull_requests(raw_df), CUT_OFF))
    assert math.isfinite(prediction) and prediction >= 0


# The weight was tuned on Q4 2024. Later PRs were held out from tuning and serve only as a regression check.
@pytest.mark.parametrize(
    ("start", "end", "share"),
    [(at("2024-10-01"), CUT_OFF, 1), (CUT_OFF, at("2100-01-01"), 0.95)],
)
def test_suggestions_are_valid_and_match_popularity_baseline_hit_rate(
    spark, folder, clean, start, end, share
):
    bots = {user for (user,) in values(get_expected_result(folder, "bot_ids"))}
    reviewers_by_pr = defaultdict(set)
    suggestions_by_pr = defaultdict(list)
    review_counts = defaultdict(Counter)
    for repo, number, user in values(
        get_expected_result(folder, "review_clean"),
        "repo_full_name",
        "pr_number",
        "reviewer_id",
    ):
        reviewers_by_pr[repo, number].add(user)
    for repo, number, rank, user in values(
        queries.reviewer_recommendation(spark, folder, start)
    ):
        suggestions_by_pr[repo, number].append(user)
        assert rank == len(suggestions_by_pr[repo, number])

    hits = baseline_hits = 0
    for created_at, repo, number, author in values(
        clean, "created_at", "repo_full_name", "pr_number", "author_id"
    ):
        peer_reviewers = reviewers_by_pr[repo, number] - bots - {author, None}
        if created_at and created_at < start:
            review_counts[repo].update(peer_reviewers)
        elif created_at:
            candidates = [
                user
                for _, user in sorted(
                    (-n, user) for user, n in review_counts[repo].items()
                )
                if user != author
            ]
            suggestions = suggestions_by_pr.pop((repo, number), [])
            assert (
                len(suggestions)
                == len(set(suggestions) & set(candidates))
                == min(3, len(candidates))
            )
            hits += created_at < end and not peer_reviewers.isdisjoint(suggestions)
            baseline_hits += created_at < end and not peer_reviewers.isdisjoint(
                candidates[:3]
            )
    assert not suggestions_by_pr
    assert hits >= share * baseline_hits > 100


def test_frequent_author_outranks_slightly_more_active_reviewer_except_on_own_pull_requests(
    spark,
):
    authors_and_reviewers = [(5, 6)] * 3 + [(1, 5)] * 2 + [(1, None)] * 9
    pr_records = [
        pull_request(pos, pos, author_id=author)
        for pos, (author, _) in enumerate(authors_and_reviewers)
    ]
    pr_records += [
        pull_request(pos, pos, author_id=author, **LATER_TIMESTAMPS)
        for pos, author in [(20, None), (21, 5)]
    ]
    review_records = [
        review(pos, pos, pos, reviewer_id=user)
        for pos, (_, user) in enumerate(authors_and_reviewers)
    ]
    clean_dfs = clean_pull_requests(
        pull_requests(spark, *pr_records)
    ), get_latest_reviews(reviews(spark, *review_records))
    suggestions_df = suggest_reviewers(
        *clean_dfs, USER_PROFILES.empty(spark), CUT_OFF, count=1
    )
    assert values(suggestions_df, "pr_number", "reviewer_id") == [(20, 5), (21, 6)]
