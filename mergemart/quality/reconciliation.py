"""Reconcile the facts of two warehouses to show what a full reload would change in an incrementally loaded one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, struct, when

from mergemart.functions.names import format_repo_reference
from mergemart.sources.store import Store
from mergemart.warehouse.tables import STAR_TABLES
from mergemart.warehouse.views import VW_PULL_REQUESTS, VW_REVIEWS, View

COMPARED_PULL_REQUEST_COLUMNS = (
    "pr_number",
    "title",
    "created_at",
    "state",
    "merged_at",
    "cycle_time_hours",
    "is_reviewed",
)
COMPARED_REVIEW_COLUMNS = (
    "repo_full_name",
    "github_pr_id",
    "submitted_at",
    "review_state",
    "response_time_hours",
    "comments_count",
    "is_first_review",
)


def reconcile_facts(nightly_store: Store, reload_store: Store) -> DataFrame:
    """Return one row per fact that is ``only_nightly``, ``only_reload`` or ``changed``, with its ``changed_columns``.

    Facts are joined on the code host's ids, so surrogate keys and load times are ignored. Nothing is written.
    """

    def diff_view(
        view: View, join_keys: Sequence[str], record_key: Column, columns: Sequence[str]
    ) -> DataFrame:
        left, right = (
            view.read(store, *join_keys, *columns).select(
                *join_keys, struct(*columns).alias(side)
            )
            for side, store in (("nightly", nightly_store), ("reload", reload_store))
        )
        unmatched_finding = when(isnull("reload"), "only_nightly").when(
            isnull("nightly"), "only_reload"
        )
        finding = unmatched_finding.otherwise("changed")
        changed_columns = [
            when(expr(f"NOT nightly.{name} <=> reload.{name}"), name)
            for name in columns
        ]
        return (
            left.join(right, list(join_keys), "full")
            .filter("NOT nightly <=> reload")
            .select(
                lit(view.fact.name).alias("table_name"),
                record_key.alias("record_key"),
                finding.alias("finding"),
                when(finding == "changed", concat_ws(",", *changed_columns)).alias(
                    "changed_columns"
                ),
            )
        )

    for store in (nightly_store, reload_store):
        store.require(*STAR_TABLES)
    pr_id_columns = ("repo_full_name", "github_pr_id")
    review_id_column = "github_review_id"
    pr_diff = diff_view(
        VW_PULL_REQUESTS,
        pr_id_columns,
        format_repo_reference(*pr_id_columns),
        COMPARED_PULL_REQUEST_COLUMNS,
    )
    return pr_diff.union(
        diff_view(
            VW_REVIEWS,
            [review_id_column],
            col(review_id_column).cast("string"),
            COMPARED_REVIEW_COLUMNS,
        )
    )
