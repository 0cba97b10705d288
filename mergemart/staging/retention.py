"""Purge staging history that has been loaded and superseded, retaining the records needed for a replay."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from mergemart.operators.dedup import first_per_key, latest_first_order
from mergemart.operators.joins import (
    null_safe_semi_join,
    can_broadcast,
    split_by_bloom_filter,
)
from mergemart.operators.upsert import get_affected_partitions
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY, REVIEW_NATURAL_KEY
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.staging.loads import LOADED_THROUGH
from mergemart.staging.tables import DELIVERY_KEY, PULL_REQUEST_HISTORY, REVIEW_HISTORY


def purge_history(store: Store, is_loaded: Column | None = None) -> None:
    """Delete loaded records from both history tables, except the latest record for each key.

    By default a record is loaded if it was staged before the last successful load from staging; other
    jobs' progress is ignored. Both tables are updated atomically. Use ``Store.release_replaced`` and
    ``Store.unused_folders`` to clean up the files that are no longer needed.
    """
    with store.transaction():
        if is_loaded is None:
            is_loaded = col("staging_no") <= store.get_property(LOADED_THROUGH, 0)
        store.together(
            lambda: _purge(
                store, PULL_REQUEST_HISTORY, PULL_REQUEST_NATURAL_KEY, is_loaded
            ),
            lambda: _purge(store, REVIEW_HISTORY, REVIEW_NATURAL_KEY, is_loaded),
        )


def _purge(
    store: Store, history: Table, key: tuple[str, ...], is_loaded: Column
) -> None:
    """Find obsolete records without reading payloads, and delete them by rewriting only the affected partitions."""
    records = store.read(history)
    latest = first_per_key(records, key, latest_first_order()).select(*DELIVERY_KEY)
    loaded = records.filter(is_loaded).select(*DELIVERY_KEY, "extracted_at")
    obsolete, obsolete_count = store.hold_counted(
        null_safe_semi_join(loaded, latest, "anti")
    )
    if obsolete_count:
        partitions = get_affected_partitions(history, obsolete)
        candidates, retained = split_by_bloom_filter(
            store.read(history, partitions), obsolete, obsolete_count
        )
        if not can_broadcast(obsolete_count):
            retained = retained.union(null_safe_semi_join(candidates, obsolete, "anti"))
        store.replace(history, retained, partitions)
