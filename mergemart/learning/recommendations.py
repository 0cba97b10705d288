"""Recommend reviewers for new pull requests based on review history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from mergemart.analytics.networks import get_peer_reviews
from mergemart.operators.dedup import top_n_per_key
from mergemart.operators.joins import lookup_join
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY
from mergemart.warehouse.users import bot_ids

# Weight of an authored PR relative to a review in the same repository. Of 0, 0.25, 0.5, 1 and 2, this value
# performed best when predicting Q4 2024 from the previous three quarters.
AUTHORSHIP_WEIGHT = 2.0

_REPO = "repo_full_name"


def suggest_reviewers(
    pull_requests: DataFrame,
    reviews: DataFrame,
    profiles: DataFrame,
    cutoff: datetime,
    count: int = 3,
) -> DataFrame:
    """Rank up to ``count`` reviewers for each PR created at or after ``cutoff``, excluding its author and bots.

    The author is the only per-PR exclusion, so each repository's top ``count + 1`` candidates cover
    all of its PRs. This avoids joining every PR to every candidate.
    """
    is_historical = col("created_at") < lit(cutoff)
    candidates = compute_involvement_scores(
        pull_requests.filter(is_historical), reviews
    )
    human_candidates = lookup_join(
        candidates, bot_ids(profiles, "reviewer_id"), ["reviewer_id"], "anti"
    )
    shortlists = (
        top_n_per_key(
            human_candidates, [_REPO], [desc("score"), "reviewer_id"], count + 1
        )
        .groupBy(_REPO)
        .agg(
            sort_array(collect_list(struct("rank", "reviewer_id")))[
                "reviewer_id"
            ].alias("shortlist")
        )
    )
    suggested_ids = F.slice(array_except("shortlist", array("author_id")), 1, count)
    return (
        lookup_join(pull_requests.filter(~is_historical), shortlists, [_REPO], "inner")
        .select(
            *PULL_REQUEST_NATURAL_KEY,
            posexplode(suggested_ids).alias("rank", "reviewer_id")
        )
        .withColumn("rank", col("rank") + 1)
    )


def compute_involvement_scores(
    pull_requests: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute a ``score`` per repository and past reviewer as a weighted count of PRs reviewed and authored.

    Review counts alone underrate core maintainers, who author many PRs and cannot review their own.
    """
    reviewed = get_peer_reviews(pull_requests, reviews).select(
        _REPO, "reviewer_id", lit(True).alias("is_review")
    )
    authored = pull_requests.select(_REPO, "author_id", lit(False))
    weight = when(col("is_review"), 1.0).otherwise(AUTHORSHIP_WEIGHT)
    return (
        reviewed.union(authored)
        .groupBy(_REPO, "reviewer_id")
        .agg(F.sum(weight).alias("score"), bool_or("is_review").alias("has_reviewed"))
        .filter("has_reviewed")
        .drop("has_reviewed")
    )
