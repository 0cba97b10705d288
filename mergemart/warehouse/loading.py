"""Shared load logic: upsert the rows that pass validation, quarantine the rest, and count both."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull

from mergemart.operators.joins import lookup_join, split_by_bloom_filter
from mergemart.operators.upsert import OVERWRITE, MergePolicy, upsert
from mergemart.session import cached
from mergemart.sources.store import Store
from mergemart.sources.tables import Table

logger = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Row counts for a load: input rows, rejected rows, and target rows inserted or updated."""

    offered: int
    skipped: int
    upserted: int


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, i.e. those with a null ``reason``."""
    return validated.filter(isnull("reason"))


def load(
    store: Store,
    table: Table,
    validated: DataFrame,
    policy: MergePolicy = OVERWRITE,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    quarantine: Table | None = None,
) -> LoadCounts:
    """Atomically upsert the accepted rows, transformed by ``prepare``, and quarantine the rejected rows.

    ``validated`` is evaluated only once and must have a ``reason`` column that is null for accepted rows.
    It must also contain the table's key columns, which ``prepare`` must not modify.
    """
    with cached(validated) as df:
        input_count, rejected_count = df.agg(F.count("*"), F.count("reason")).first()
        accepted = filter_accepted(df)
        count = input_count - rejected_count
        tasks = [
            lambda: (
                upsert(
                    store, table, prepare(accepted), policy, keys=accepted, count=count
                )
                if count
                else 0
            )
        ]
        if quarantine and (rejected_count or not store.is_empty(quarantine)):
            tasks.append(lambda: update_quarantine(store, quarantine, df))
        counts = LoadCounts(
            input_count, rejected_count, upserted=store.together(*tasks)[0]
        )
    logger.info("%s: %d rows offered, %d skipped, %d upserted", table.name, *counts)
    return counts


def update_quarantine(
    store: Store,
    quarantine: Table,
    validated: DataFrame,
    accepted_keys: DataFrame | None = None,
) -> None:
    """Upsert rejected rows into the quarantine table and delete the rows whose keys are now accepted.

    If ``validated`` contains only rejected rows, pass the keys of the accepted rows as ``accepted_keys``.
    """
    changes = validated.filter(isnotnull("reason"))
    if not store.is_empty(quarantine):
        quarantined_keys = store.read(quarantine).select(*quarantine.key)
        candidates, _ = split_by_bloom_filter(
            filter_accepted(validated) if accepted_keys is None else accepted_keys,
            quarantined_keys,
        )
        changes = changes.unionByName(
            lookup_join(candidates, quarantined_keys, quarantine.key, "semi"),
            allowMissingColumns=True,
        )
    upsert(store, quarantine, changes, MergePolicy(delete_where="reason IS NULL"))
