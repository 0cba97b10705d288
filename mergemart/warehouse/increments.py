"""Incremental fact table maintenance for late-arriving and out-of-order records.

A late record may be a PR's earliest version, supersede a loaded record, or supply the missing PR for
orphaned reviews. The warehouse therefore persists the typed records, identifies the facts that new records
can affect, and restates only those from their full history. The resulting facts depend only on the
records, not on which runs or feeds delivered them.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from mergemart.cleaning.pull_requests import flag_reviewed
from mergemart.cleaning.reviews import first_review_ordering
from mergemart.functions.times import hours_between
from mergemart.operators.dedup import first_per_key, latest_first_order
from mergemart.operators.joins import (
    null_safe_semi_join,
    lookup_join,
    split_by_bloom_filter,
)
from mergemart.operators.rules import first_violation
from mergemart.operators.upsert import MergePolicy, keep_best, merge
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY, REVIEW_NATURAL_KEY
from mergemart.sources.store import Changes, Store
from mergemart.warehouse import tables
from mergemart.warehouse.dates import get_stored_calendar
from mergemart.warehouse.loading import update_quarantine
from mergemart.warehouse.pull_request_facts import (
    PULL_REQUEST_POLICY,
    to_pull_request_facts,
    pull_request_constraints,
    validate_pull_requests,
)
from mergemart.warehouse.repositories import get_repository_keys, with_repo_key
from mergemart.warehouse.review_facts import (
    REVIEW_POLICY,
    to_review_facts,
    validate_reviews,
)
from mergemart.warehouse.users import get_user_keys_by_login, with_user_key

PULL_REQUEST_ID = ("repo_full_name", "github_pr_id")

_PR_NUMBER_KEY = ("repo_key", "pr_number")

# is_reviewed depends on the fact's PR number, so it is also taken from the first version.
_VERSION_POLICY = replace(
    PULL_REQUEST_POLICY,
    order=("extracted_at", "ingest_pos"),
    keep_first=(*PULL_REQUEST_POLICY.keep_first, "is_reviewed"),
)


class BatchChanges(NamedTuple):
    """The changes that a batch of records made to each of ``tables.STATE_TABLES``."""

    versions: Changes
    newest: Changes
    reviews: Changes
    first_reviews: Changes


def upsert_source_records(
    store: Store, pull_requests: DataFrame, reviews: DataFrame
) -> BatchChanges:
    """Write typed records to the state tables, preserving data loaded by other feeds."""

    def write_pull_requests() -> list[Changes]:
        versions = tables.PULL_REQUEST_VERSIONS
        latest = tables.LATEST_PULL_REQUESTS
        version_order = ["ingest_pos", desc("detail_pos")]
        keys = count = None
        if not store.is_empty(versions):
            # The version key includes the PR key, so both merges can share one materialized set of keys.
            keys, count = store.hold_counted(pull_requests.select(*versions.key))
        return store.together(
            lambda: keep_best(
                store,
                versions,
                pull_requests,
                version_order,
                PULL_REQUEST_NATURAL_KEY,
                keys=keys,
                count=count,
            ),
            lambda: keep_best(
                store,
                latest,
                pull_requests,
                latest_first_order(),
                keys=keys,
                count=count,
            ),
        )

    def write_reviews() -> list[Changes]:
        # Sorting reviews by PR improves compression, both in these files and in downstream shuffles.
        appended = store.append(
            tables.REVIEW_RECORDS,
            reviews.sortWithinPartitions(*PULL_REQUEST_NATURAL_KEY),
        )
        first_reviews = tables.FIRST_REVIEW_RECORDS
        return [
            appended,
            keep_best(
                store,
                first_reviews,
                reviews,
                first_review_ordering(),
                keys=reviews,
                count=appended.count,
            ),
        ]

    pr_changes, review_changes = store.together(write_pull_requests, write_reviews)
    return BatchChanges(*pr_changes, *review_changes)


def restate_from_versions(store: Store, arrivals: BatchChanges) -> None:
    """Restate the affected PR and review facts, applying their versions in extraction order.

    Prior PR and review records are scanned twice: once to find the affected keys and once to fetch their records.
    All later steps read only those records and the batch's own files.
    """
    versions, _, reviews, first_reviews = arrivals

    newly_reviewed = _find_matching_prior_records(
        store,
        versions,
        first_reviews.after.select(*PULL_REQUEST_NATURAL_KEY),
        first_reviews.count,
    )
    pr_ids, id_count = store.hold_counted(
        _union_distinct(
            PULL_REQUEST_ID, versions.before, versions.after, newly_reviewed
        )
    )
    records, count = _union_with_prior_records(store, versions, pr_ids, id_count)
    fact_changes = restate_pull_requests(
        store,
        pr_ids,
        records.drop("is_new"),
        _VERSION_POLICY,
        are_flagged=False,
        count=count,
    )

    relinked = _find_matching_prior_records(
        store,
        reviews,
        *store.hold_counted(find_relinked_pr_numbers(store, fact_changes))
    )
    affected_ids, affected_count = store.hold_counted(
        _union_distinct(REVIEW_NATURAL_KEY, relinked, first_reviews.before)
    )
    review_ids = reviews.after.select(*REVIEW_NATURAL_KEY).union(affected_ids)
    records, _ = _union_with_prior_records(
        store, reviews, review_ids, reviews.count + affected_count
    )
    restate_reviews(store, affected_ids, records)


def restate_pull_requests(
    store: Store,
    ids: DataFrame,
    records: DataFrame,
    policy: MergePolicy,
    are_flagged: bool = True,
    count: int | None = None,
) -> Changes:
    """Rebuild the facts for ``ids`` from ``records`` using ``policy``, deleting those with no valid record.

    Both DataFrames are read several times. Records of other PRs are ignored. Records are collapsed per PR first,
    so surrogate keys are looked up once per fact, as is ``is_reviewed`` unless ``are_flagged`` is true.
    Pass ``count`` to avoid counting the records.
    """
    table = tables.FACT_PULL_REQUESTS
    calendar = get_stored_calendar(store)
    is_valid = isnull(first_violation(pull_request_constraints(calendar)))
    (keyed_ids, id_count), author_keys, reviewed_prs = store.together(
        lambda: store.hold_counted(with_repo_key(store, ids)),
        lambda: store.hold(
            get_user_keys_by_login(store, records.select("author_login"), count)
        ),
        lambda: (
            None
            if are_flagged
            else store.hold(_get_reviewed_pr_numbers(store, records, count))
        ),
    )

    def with_reviewed_flag(df: DataFrame) -> DataFrame:
        return df if are_flagged else flag_reviewed(df, reviewed_prs)

    def merge_facts() -> Changes:
        matched_ids = keyed_ids.dropna(subset="repo_key")
        collapsed = policy.fold(
            replace(table, key=PULL_REQUEST_ID),
            to_pull_request_facts(records.filter(is_valid)),
        )
        facts = with_reviewed_flag(
            matched_ids.join(collapsed, list(PULL_REQUEST_ID), "left")
        ).withColumnRenamed("opened_by", "author_login")
        batch = with_user_key(facts, author_keys, "author").withColumnRenamed(
            "author_login", "opened_by"
        )
        overwrite_policy = MergePolicy(
            keep_known=("author_key",), delete_where="created_at IS NULL"
        )
        return merge(
            store, table, batch, overwrite_policy, keys=matched_ids, count=id_count
        )

    def quarantine_rejected() -> None:
        """Update the quarantine. Only PR numbers that have an invalid record or are already quarantined can change it."""
        quarantine = tables.QUARANTINED_PULL_REQUESTS
        maybe_orphaned, _ = split_by_bloom_filter(
            records,
            keyed_ids.filter("repo_key IS NULL").select(*PULL_REQUEST_ID),
            id_count,
        )
        candidate_keys = _union_distinct(
            PULL_REQUEST_NATURAL_KEY,
            records.filter(~is_valid),
            maybe_orphaned,
            store.read(quarantine),
        )
        candidates, _ = split_by_bloom_filter(
            records, *store.hold_counted(candidate_keys)
        )
        # The ids are unique, so an inner join is safe. Spark would repeat a semi join, and its sort of the ids, per union branch.
        affected = null_safe_semi_join(candidates, ids, "inner").select(
            *records.columns
        )
        latest = with_reviewed_flag(
            first_per_key(affected, PULL_REQUEST_NATURAL_KEY, latest_first_order())
        )
        update_quarantine(
            store,
            quarantine,
            store.hold(validate_pull_requests(with_repo_key(store, latest), calendar)),
        )

    return store.together(merge_facts, quarantine_rejected)[0]


def find_relinked_pr_numbers(store: Store, changes: Changes) -> DataFrame:
    """Return the repositories and PR numbers whose PR fact was added, replaced, deleted or given a new ``created_at``."""
    columns = [*_PR_NUMBER_KEY, "github_pr_id", "created_at"]
    diff = (
        changes.before.select(columns)
        .union(changes.after.select(columns))
        .groupBy(columns)
        .count()
        .filter("count = 1")
    )
    return lookup_join(diff, get_repository_keys(store), ["repo_key"]).select(
        *PULL_REQUEST_NATURAL_KEY
    )


def restate_reviews(store: Store, ids: DataFrame, records: DataFrame) -> None:
    """Rebuild the review facts for ``ids`` from ``records``, using each review's first record per extraction.

    A review is its PR's first review if its latest record is the earliest of all records referencing that PR.
    Other reviews are ignored unless one of their records is flagged ``is_new``. The records are read twice.
    """
    table = tables.FACT_REVIEWS
    calendar = get_stored_calendar(store)
    measures = {
        "response_time_hours": hours_between("created_at", "submitted_at"),
        "is_first_review": when(
            isnotnull("submitted_at"), col("ingest_pos") == col("first_pos")
        ),
    }
    joined = lookup_join(
        records, _get_review_targets(store, records), PULL_REQUEST_NATURAL_KEY
    ).withColumns(measures)
    # Only the quarantine table stores these columns, so null them out for accepted records.
    quarantine_cols = {
        name: when(isnotnull("reason"), col(name))
        for name in (*PULL_REQUEST_NATURAL_KEY, "reviewer_id")
    }
    validated = validate_reviews(joined, calendar).withColumns(quarantine_cols)
    resolved, count = store.hold_counted(_resolve_review_versions(ids, validated))
    user_keys = store.hold(
        get_user_keys_by_login(store, resolved.select("reviewer_login"), count)
    )

    batch = with_user_key(resolved.drop("rejected"), user_keys, "reviewer")
    # A record with a null PR number had no match in the PR join, so its repo_key still needs to be looked up.
    rejected = with_repo_key(
        store, resolved.filter("rejected IS NOT NULL").select("rejected.*")
    )
    accepted_keys = resolved.filter("rejected IS NULL").select(*REVIEW_NATURAL_KEY)
    policy = MergePolicy(keep_known=("reviewer_key",), delete_where="pr_key IS NULL")
    store.together(
        lambda: merge(store, table, batch, policy, keys=resolved, count=count),
        lambda: update_quarantine(
            store,
            tables.QUARANTINED_REVIEWS,
            validate_reviews(rejected, calendar),
            accepted_keys,
        ),
    )


def _get_review_targets(store: Store, records: DataFrame) -> DataFrame:
    """Return the PR fact and the earliest review's ``ingest_pos`` for each repository and PR number in ``records``."""
    pr_numbers, count = store.hold_counted(
        with_repo_key(store, records.select(*PULL_REQUEST_NATURAL_KEY).distinct())
    )
    candidates = store.read(
        tables.FACT_PULL_REQUESTS, near=pr_numbers.select(*_PR_NUMBER_KEY), count=count
    )
    candidates = candidates.select(
        *_PR_NUMBER_KEY, "pr_key", "github_pr_id", "created_at"
    )
    first_reviews = store.read(
        tables.FIRST_REVIEW_RECORDS,
        near=pr_numbers.select(*PULL_REQUEST_NATURAL_KEY),
        count=count,
    )
    first_reviews = first_reviews.select(
        *PULL_REQUEST_NATURAL_KEY, col("ingest_pos").alias("first_pos")
    )
    pr_facts = first_per_key(candidates, _PR_NUMBER_KEY, ["github_pr_id"])
    return pr_numbers.join(first_reviews, list(PULL_REQUEST_NATURAL_KEY), "left").join(
        pr_facts, list(_PR_NUMBER_KEY), "left"
    )


def _resolve_review_versions(ids: DataFrame, validated: DataFrame) -> DataFrame:
    """Collapse each affected review's valid versions in one shuffle. ``rejected`` holds its latest version if invalid."""
    review_window = Window.partitionBy(*REVIEW_NATURAL_KEY)
    marker_rows = ids.withColumns({"is_id": lit(True), "is_new": lit(True)})
    combined = validated.unionByName(marker_rows, allowMissingColumns=True).repartition(
        *REVIEW_NATURAL_KEY
    )
    affected = combined.withColumn(
        "is_wanted", F.max("is_new").over(review_window)
    ).filter("is_wanted AND is_id IS NULL")
    record_struct = struct("pr_key", *tables.QUARANTINED_REVIEWS.columns)
    latest_first_window = review_window.orderBy(*latest_first_order())
    versions = first_per_key(
        affected, [*REVIEW_NATURAL_KEY, "extracted_at"], ["ingest_pos"]
    ).withColumns(
        {
            "first_of": first(when(col("is_first_review"), col("pr_key"))).over(
                latest_first_window
            ),
            "rejected": first(when(isnotnull("reason"), record_struct)).over(
                latest_first_window
            ),
            # Rejected versions get a null ordering value, so the fold skips them.
            "turn": when(isnull("reason"), col("extracted_at")),
        }
    )
    table_by_review = replace(
        tables.FACT_REVIEWS, key=(*REVIEW_NATURAL_KEY, "first_of", "rejected")
    )
    facts = replace(REVIEW_POLICY, order=("turn",)).fold(
        table_by_review, to_review_facts(versions), ["reviewer_login"]
    )
    pr_key = when(isnotnull("github_review_id"), col("pr_key"))
    flagged = facts.withColumns(
        {"pr_key": pr_key, "is_first_review": expr("pr_key <=> first_of")}
    )
    return flagged.drop("first_of", "turn")


def _get_reviewed_pr_numbers(
    store: Store, records: DataFrame, count: int | None
) -> DataFrame:
    pr_numbers = records.select(*PULL_REQUEST_NATURAL_KEY)
    return store.read(tables.FIRST_REVIEW_RECORDS, near=pr_numbers, count=count).select(
        *PULL_REQUEST_NATURAL_KEY
    )


def _find_matching_prior_records(
    store: Store, changes: Changes, keys: DataFrame, count: int
) -> DataFrame:
    """Return the records stored before ``changes`` that match ``keys``, which has ``count`` rows."""
    return store.read(changes.table, like=keys, near=keys, count=count, besides=changes)


def _union_with_prior_records(
    store: Store, changes: Changes, ids: DataFrame, id_count: int
) -> tuple[DataFrame, int]:
    """Union new records, flagged ``is_new``, with materialized prior ones that may match ``ids``. Also return the row count."""
    prior_records, prior_count = store.hold_counted(
        store.read(changes.table, near=ids, count=id_count, besides=changes)
    )
    new_records = changes.after.withColumn("is_new", lit(True))
    return (
        new_records.unionByName(prior_records, allowMissingColumns=True),
        changes.count + prior_count,
    )


def _union_distinct(columns: Sequence[str], *dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [df.select(*columns) for df in dfs]).distinct()
