"""Incrementally load landed JSON responses through staging into the star schema, parsing only new payloads.

Staging is committed before the load starts, and each step tracks its own high-water marks. If the load fails, a
restart with the same ``run_id`` resumes from staging and does not read the payloads again.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mergemart.cleaning.pull_requests import flag_reviewed, parse_pull_request_records
from mergemart.cleaning.reviews import with_review_metrics, review_records
from mergemart.cleaning.tables import CLEAN_PULL_REQUESTS, CLEAN_REVIEWS
from mergemart.operators.dedup import first_per_key, latest_first_order
from mergemart.operators.joins import null_safe_semi_join
from mergemart.operators.upsert import merge
from mergemart.plans.incremental_load import load_records
from mergemart.quality.constraints import enforce_constraints
from mergemart.quality.validation import ValidationError, validate_clean_rows
from mergemart.sources.landing import (
    PULL_REQUEST_NATURAL_KEY,
    REVIEW_NATURAL_KEY,
    Landing,
)
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.staging import tables as staging
from mergemart.staging.batches import Cut
from mergemart.staging.loads import LOADED_THROUGH, STAGED_THROUGH, stage_new_payloads
from mergemart.staging.payloads import DETAIL_JOIN_KEY, with_details
from mergemart.warehouse import increments, tables
from mergemart.warehouse.increments import BatchChanges, restate_from_versions
from mergemart.warehouse.pull_request_facts import PULL_REQUEST_POLICY

# Offset added to payload ingest positions in the warehouse, so that payloads sort after all flat records.
FIRST_PAYLOAD_POSITION = 1 << 62


def run_payload_load(
    store: Store, landing: Landing, run_id: str, through: Cut | None = None
) -> bool:
    """Run one scheduled load, producing the same facts as the nightly job. Return whether anything was loaded."""
    stage_new_payloads(store, landing, run_id, through)
    return load_from_staging(store)


def load_payloads(
    store: Store,
    landing: Landing,
    run_id: str,
    validation: str = "report",
    through: Cut | None = None,
) -> bool:
    """Run one load via the clean tables, using only the latest records so that the facts match a full reload.

    See ``full_load.load_history`` for the ``validation`` modes.
    """
    stage_new_payloads(store, landing, run_id, through)
    with store.transaction():
        loaded = load_from_staging(
            store, partial(_restate_from_latest, validation=validation)
        )
        if loaded and validation == "fail":
            enforce_constraints(store)
    return loaded


def load_from_staging(
    store: Store, restate: Callable[[Store, BatchChanges], None] = restate_from_versions
) -> bool:
    """Load the rows staged by batch and streaming jobs since the last load, creating the star schema if needed."""
    with store.transaction():
        store.create(*tables.STAR_TABLES)
        last_staged = store.get_property(STAGED_THROUGH, 0)
        last_loaded = store.get_property(LOADED_THROUGH, 0)
        if last_staged == last_loaded:
            return False

        def read_pending(*sources: Table) -> DataFrame:
            df = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True),
                map(store.read, sources),
            )
            position = col("ingest_pos") + FIRST_PAYLOAD_POSITION
            return (
                df.filter(col("staging_no") > last_loaded)
                .drop("raw_payload")
                .withColumn("ingest_pos", position)
            )

        pull_requests = parse_pull_request_records(
            read_pending(staging.PULL_REQUEST_HISTORY, staging.LANDED_PULL_REQUESTS)
        )
        reviews = review_records(
            read_pending(staging.REVIEW_HISTORY, staging.LANDED_REVIEWS)
        )
        load_records(
            store,
            _join_size_details(
                store, pull_requests, read_pending(staging.DETAIL_HISTORY)
            ),
            reviews,
            restate,
        )
        store.set_property(LOADED_THROUGH, last_staged)
    return True


def _join_size_details(
    store: Store, new_records: DataFrame, new_details: DataFrame
) -> DataFrame:
    """Join the latest detail response to new PR records and to existing records with late-arriving details."""
    detail_keys, count = store.hold_counted(
        new_details.select(*DETAIL_JOIN_KEY).distinct()
    )
    # Flat records have no detail join key. The explicit filter lets the scan skip their files using Parquet statistics.
    matched_records = store.read(
        tables.PULL_REQUEST_VERSIONS, like=detail_keys, near=detail_keys, count=count
    ).filter("owner IS NOT NULL")
    records = tables.PULL_REQUEST_VERSIONS.conform(new_records).unionByName(
        matched_records
    )
    records, count = store.hold_counted(
        records.drop("lines_added", "lines_deleted", "files_changed", "detail_pos")
    )
    details = store.read(
        staging.DETAIL_HISTORY, near=records.select(*DETAIL_JOIN_KEY), count=count
    )
    return store.hold(
        with_details(records, details).withColumnRenamed(
            "changed_files", "files_changed"
        )
    )


def _restate_from_latest(store: Store, arrivals: BatchChanges, validation: str) -> None:
    """Clean, validate and reload the PRs referenced by the batch's PR records or by any version of its reviews."""
    review_pr_keys = store.read(
        tables.REVIEW_RECORDS, like=arrivals.reviews.touched(*REVIEW_NATURAL_KEY)
    ).select(*PULL_REQUEST_NATURAL_KEY)
    pr_keys = store.hold(
        review_pr_keys.union(
            arrivals.versions.after.select(*PULL_REQUEST_NATURAL_KEY)
        ).distinct()
    )
    review_ids = store.hold(
        store.read(tables.REVIEW_RECORDS, like=pr_keys)
        .select(*REVIEW_NATURAL_KEY)
        .distinct()
    )
    reviews = store.hold(
        first_per_key(
            store.read(tables.REVIEW_RECORDS, like=review_ids),
            REVIEW_NATURAL_KEY,
            latest_first_order(),
        )
    )
    latest_versions = first_per_key(
        store.read(tables.PULL_REQUEST_VERSIONS, like=pr_keys),
        PULL_REQUEST_NATURAL_KEY,
        latest_first_order(),
    )
    pull_requests = store.hold(flag_reviewed(latest_versions, reviews))
    first_reviews = store.read(tables.FIRST_REVIEW_RECORDS, like=pr_keys)
    merge_results = store.together(
        lambda: merge(store, CLEAN_PULL_REQUESTS, pull_requests),
        lambda: merge(
            store,
            CLEAN_REVIEWS,
            with_review_metrics(
                null_safe_semi_join(reviews, pr_keys), pull_requests, first_reviews
            ),
        ),
    )
    validate_clean_rows(
        store, merge_results[0].after, merge_results[1].after, validation
    )

    pr_ids = store.hold(merge_results[0].touched(*increments.PULL_REQUEST_ID))
    records = store.read(CLEAN_PULL_REQUESTS, near=pr_ids)
    fact_changes = increments.restate_pull_requests(
        store, pr_ids, records, PULL_REQUEST_POLICY
    )
    pr_keys = store.hold(
        pr_keys.union(increments.find_relinked_pr_numbers(store, fact_changes))
    )
    reviews = store.hold(store.read(CLEAN_REVIEWS, like=pr_keys))
    increments.restate_reviews(store, reviews.select(*REVIEW_NATURAL_KEY), reviews)
    if validation == "fail":
        for quarantine in (
            tables.QUARANTINED_PULL_REQUESTS,
            tables.QUARANTINED_REVIEWS,
        ):
            if count := store.read(quarantine, like=pr_keys).count():
                raise ValidationError(quarantine, {"unloadable": count})
