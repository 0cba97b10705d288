"""Infer the merge method of each merged PR.

The code host's PR responses omit the method, and the merge commit's parents, which would reveal it, are not
extracted. It is therefore inferred from how teams typically use the three methods, and every value is stored
with its basis. Without evidence the method stays null, unless the caller supplies a default.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, when

from mergemart.operators.dedup import first_per_key, latest_first_order
from mergemart.operators.joins import lookup_join
from mergemart.operators.upsert import upsert
from mergemart.sources.store import Store
from mergemart.warehouse.repositories import with_repo_key
from mergemart.warehouse.tables import FACT_PULL_REQUESTS

MERGE_METHODS = ("merge", "squash", "rebase")


def infer_merge_methods(
    pull_requests: DataFrame, default: str | None = None
) -> DataFrame:
    """Filter clean PRs to the merged ones and add ``merge_method`` and ``merge_method_basis``.

    ``branch_built_on``: another PR still targeted the head branch after the merge. Squashing or
    rebasing would have rewritten that PR's base commits, so ``merge`` is inferred.
    ``single_commit``: there was nothing to squash, so ``rebase`` is inferred.
    ``default``: no heuristic applies, so ``default`` is used. If it is not given, both columns stay null.
    """
    if default not in (*MERGE_METHODS, None):
        raise ValueError(
            f"default must be one of {', '.join(MERGE_METHODS)}, not {default!r}"
        )
    ended_at = coalesce("merged_at", "closed_at")
    base_branches = (
        pull_requests.filter(~col("base_branch").eqNullSafe(col("head_branch")))
        .groupBy("repo_full_name", col("base_branch").alias("head_branch"))
        .agg(
            bool_or(ended_at.isNull()).alias("_still_targeted"),
            F.max(ended_at).alias("_targeted_until"),
        )
    )
    has_stacked_pr = col("_still_targeted") | (
        col("_targeted_until") > col("merged_at")
    )
    is_single_commit = col("commits_count") == 1
    basis = when(has_stacked_pr, "branch_built_on").when(
        is_single_commit, "single_commit"
    )
    inferred_cols = {
        "merge_method": when(has_stacked_pr, "merge")
        .when(is_single_commit, "rebase")
        .otherwise(default),
        "merge_method_basis": basis.otherwise("default" if default else None),
    }
    merged_prs = lookup_join(
        pull_requests.filter(isnotnull("merged_at")),
        base_branches,
        ["repo_full_name", "head_branch"],
    )
    return merged_prs.withColumns(inferred_cols).drop(
        "_still_targeted", "_targeted_until"
    )


def fill_merge_methods(
    store: Store, pull_requests: DataFrame, default: str | None = None
) -> int:
    """Backfill the inferred merge method on each merged PR fact. Later loads preserve it."""
    key = FACT_PULL_REQUESTS.key
    with store.transaction():
        inferred = with_repo_key(store, infer_merge_methods(pull_requests, default))
        methods = first_per_key(inferred, key, latest_first_order()).select(
            *key, "merge_method", "merge_method_basis"
        )
        merged_prs = (
            store.read(FACT_PULL_REQUESTS)
            .filter(isnotnull("merged_at"))
            .select(*key, "date_key")
        )
        return upsert(store, FACT_PULL_REQUESTS, merged_prs.join(methods, list(key)))
