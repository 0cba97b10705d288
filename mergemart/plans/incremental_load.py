"""Nightly incremental load: upsert the records that landed since the last run and advance the watermarks."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from mergemart.cleaning.pull_requests import parse_pull_request_records
from mergemart.cleaning.reviews import review_records
from mergemart.sources.landing import RAW_PULL_REQUESTS, RAW_REVIEWS, Landing
from mergemart.sources.store import Store
from mergemart.staging.batches import Cut, plan_run_boundaries, consume_new_rows
from mergemart.warehouse.daily_metrics import refresh_daily_activity
from mergemart.warehouse.from_raw import load_dimensions
from mergemart.warehouse.increments import (
    BatchChanges,
    upsert_source_records,
    restate_from_versions,
)
from mergemart.warehouse.tables import STAR_TABLES

FLAT_INPUTS = (RAW_PULL_REQUESTS, RAW_REVIEWS)

logger = logging.getLogger(__name__)


def run_incremental_load(
    store: Store, landing: Landing, through: Cut | None = None
) -> bool:
    """Load the raw records that landed after the stored watermarks, regardless of extraction time.

    Returns whether there were any new records. Watermarks are committed atomically with the tables, so
    an interrupted run neither loses nor duplicates data.
    """
    with store.transaction():
        store.require(*STAR_TABLES)
        new_rows = consume_new_rows(store, landing, FLAT_INPUTS, through)
        if not new_rows:
            logger.info("nothing has landed since the last run")
            return False
        load_records(
            store,
            parse_pull_request_records(new_rows[RAW_PULL_REQUESTS]),
            review_records(new_rows[RAW_REVIEWS]),
        )
    return True


def backfill(store: Store, landing: Landing, run_count: int) -> None:
    """Backfill a long history in ``run_count`` runs of roughly equal size, each committed separately."""
    for boundary in plan_run_boundaries(store, landing, FLAT_INPUTS, run_count):
        run_incremental_load(store, landing, boundary)


def load_records(
    store: Store,
    pull_requests: DataFrame,
    reviews: DataFrame,
    restate_facts: Callable[[Store, BatchChanges], None] = restate_from_versions,
) -> None:
    """Atomically load typed records from any feed into the dimensions, facts and daily metrics."""
    with store.transaction():
        changes, _ = store.together(
            lambda: upsert_source_records(store, pull_requests, reviews),
            lambda: load_dimensions(store, pull_requests, reviews),
        )
        store.together(
            lambda: restate_facts(store, changes),
            lambda: refresh_daily_activity(store, changes.newest),
        )
