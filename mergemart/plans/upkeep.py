"""Standalone table maintenance jobs. They change the storage layout, never the warehouse's contents."""

import logging
from collections.abc import Sequence

from pyspark.sql.functions import array, explode

from mergemart.cleaning import tables as cleaning
from mergemart.quality import gate
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.staging import scans
from mergemart.staging import tables as staging
from mergemart.streaming import pull_requests, review_activity, review_watch
from mergemart.warehouse import key_registry
from mergemart.warehouse import tables as warehouse

_TABLE_MODULES = (
    warehouse,
    key_registry,
    staging,
    scans,
    cleaning,
    gate,
    pull_requests,
    review_activity,
    review_watch,
)
ALL_TABLES = tuple(
    dict.fromkeys(
        table
        for module in _TABLE_MODULES
        for table in vars(module).values()
        if isinstance(table, Table)
    )
)

logger = logging.getLogger(__name__)


def compact(store: Store, tables: Sequence[Table] = ALL_TABLES) -> None:
    """Merge each table's change log into its base data, and compact each multi-folder partition into one folder.

    Other partitions are not rewritten. Each table is committed separately, so loads can run in between.
    """
    for table in tables:
        with store.transaction():
            fragmented = {
                name
                for name, folders in store.folders(table).items()
                if len(folders) > 1
            }
            if not fragmented and not store.folders(table.change_log):
                continue
            partitions = (
                fragmented | _get_changed_partitions(store, table)
                if table.partitioning
                else None
            )
            write_stats = store.replace(
                table, table.gathered(store.read(table, partitions)), partitions
            )
            logger.info("%s: %d rows rewritten", table.name, write_stats["row_count"])


def _get_changed_partitions(store: Store, table: Table) -> set[str]:
    column = table.partitioning.column
    values = store.read(table.change_log).select(
        explode(array(column, f"replaced.{column}"))
    )
    return {str(value) for (value,) in values.dropna().distinct().collect()}
