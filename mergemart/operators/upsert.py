"""Merge batches into stored tables.

Every merge is atomic and idempotent: repeating it writes nothing. Stored rows are filtered by the batch's
keys during the scan, regardless of batch size. Only those rows are shuffled with the batch, and only
changed rows are written.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    current_timestamp,
    desc,
    expr,
    lead,
    lit,
    row_number,
)

from mergemart.operators.dedup import first_per_key, fold, top_n_per_key
from mergemart.operators.joins import null_safe_semi_join
from mergemart.operators.keys import (
    KEY_BUCKET,
    assign_surrogate_keys,
    repartition_by_key_bucket,
)
from mergemart.sources.store import Changes, Store
from mergemart.sources.tables import Table

LOAD_TIME = "loaded_at"
_FROM_BATCH = "_from_batch"


@dataclass(frozen=True)
class MergePolicy:
    """Per-column conflict resolution for rows with the same key. Defaults to last write wins.

    ``keep_first`` columns are set on insert only; ``keep_known`` columns are not overwritten by
    null. ``order`` ranks rows that share a key within a batch, and may be omitted only if keys
    are unique. Merged rows that match the SQL condition ``delete_where`` are deleted. ``stamps``
    lists audit columns, which change detection ignores.
    """

    order: tuple[str, ...] = ()
    keep_first: tuple[str, ...] = ()
    keep_known: tuple[str, ...] = ()
    delete_where: str = "false"
    stamps: tuple[str, ...] = (LOAD_TIME,)

    def fold(
        self, table: Table, df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate ``df`` on the key of ``table``, as if its rows had been merged one at a time.

        ``extra_cols`` lists columns outside the table's schema, whose values are taken from the first row.
        """
        if not self.order:
            return df
        projected = df.drop(
            *set(df.columns) - {*table.columns, *table.key, *self.order, *extra_cols}
        )
        return fold(
            projected,
            table.key,
            self.order,
            (*self.keep_first, *extra_cols),
            self.keep_known,
        )


OVERWRITE = MergePolicy()


def merge(
    store: Store,
    table: Table,
    batch: DataFrame,
    policy: MergePolicy = OVERWRITE,
    keys: DataFrame | None = None,
    count: int | None = None,
) -> Changes:
    """Upsert the batch: insert rows with new keys and update rows with existing keys.

    Columns missing from the batch keep their stored value, or get the table's default on insert, so
    several loads can share a table. Existing rows keep their surrogate key.

    The batch is materialised to get its keys, unless ``keys`` provides all of them in a DataFrame that is
    cheap to read. Passing that DataFrame's row ``count``, or an upper bound, saves a scan of it.
    """
    update_cols = {*batch.columns, LOAD_TIME} - set(policy.keep_first)
    with store.transaction():
        df = _conform_batch(table, policy.fold(table, batch))
        is_deleted = f"({policy.delete_where}) IS TRUE"
        if store.is_empty(table):
            df = (
                _repartition_for_surrogate_keys(table, df)
                .filter(f"NOT {is_deleted}")
                .withColumn("change", lit("insert"))
            )
            return _assign_keys_and_write(store, table, df, store.append)

        if keys is None:
            df, count = store.hold_counted(df)
            keys = df
        df = _repartition_for_surrogate_keys(
            table, _union_with_stored(store, table, df, keys, count)
        )
        df = _select_rows_to_upsert(
            table,
            df,
            (KEY_BUCKET, *table.key) if table.surrogate_key else table.key,
            [desc(_FROM_BATCH)],
        )
        merge_exprs = {
            name: f"coalesce({name}, replaced.{name})" for name in policy.keep_known
        }
        merge_exprs |= {
            name: f"if(replaced IS NULL, {name}, replaced.{name})"
            for name in table.types.keys() - update_cols
        }
        is_unchanged = " AND ".join(
            f"{name} <=> replaced.{name}"
            for name in table.columns
            if name not in policy.stamps
        )
        changed = (
            df.selectExpr(
                *[f"{merge_exprs.get(name, name)} AS {name}" for name in df.columns]
            )
            .filter(
                f"if(replaced IS NULL, NOT {is_deleted}, {is_deleted} OR NOT ({is_unchanged}))"
            )
            .withColumn("change", expr(f"if({is_deleted}, 'delete', change)"))
        )
        return _assign_keys_and_write(store, table, changed, store.apply)


def upsert(
    store: Store,
    table: Table,
    batch: DataFrame,
    policy: MergePolicy = OVERWRITE,
    keys: DataFrame | None = None,
    count: int | None = None,
) -> int:
    """Run ``merge`` and return the number of rows inserted or updated."""
    return merge(store, table, batch, policy, keys, count).measured["upserted"]


def insert_missing(store: Store, table: Table, batch: DataFrame) -> Changes:
    """Append rows whose key is not yet in the table, leaving existing rows unchanged.

    Keys must be unique within the batch. In a partitioned table, a key must always map to the same partition.
    """
    with store.transaction():
        df = _conform_batch(table, batch)
        if not store.is_empty(table):
            df = store.hold(df)
            stored = store.read(
                table, get_affected_partitions(table, df), like=df.select(*table.key)
            )
            df = null_safe_semi_join(df, stored.select(*table.key), "anti")
        df = _repartition_for_surrogate_keys(table, df)
        return _assign_keys_and_write(
            store, table, df.withColumn("change", lit("insert")), store.append
        )


def keep_best(
    store: Store,
    table: Table,
    batch: DataFrame,
    order: Sequence[Column],
    cluster_by: Sequence[str] = (),
    keys: DataFrame | None = None,
    count: int | None = None,
) -> Changes:
    """For each key, keep the entire row that ranks first by ``order`` across the table and the batch.

    Ranking depends only on row values, so it does not matter in which batch a row arrives.
    The batch is read twice, once just for its keys, unless ``keys`` and ``count`` are given as in ``merge``.

    ``cluster_by`` is a subset of the key columns that forms small groups of similar rows. Each group is
    co-located in the shuffle and in storage, which improves compression.
    """

    def apply_clustering(df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(*table.key).repartition(*cluster_by)
            if cluster_by
            else df
        )

    with store.transaction():
        df = table.conform(batch, strict=True)
        if store.is_empty(table):
            return store.apply(
                table, first_per_key(apply_clustering(df), table.key, order)
            )
        if keys is None:
            keys, count = store.hold_counted(df.select(*table.key))
        df = _union_with_stored(store, table, df, keys, count)
        # The first two rows per key include the stored row, if any, and the batch's top-ranked row.
        candidates = top_n_per_key(
            apply_clustering(df), table.key, [_FROM_BATCH, *order], 2
        ).drop("rank")
        return store.apply(
            table,
            _select_rows_to_upsert(
                table, candidates, table.key, [*order, asc(_FROM_BATCH)]
            ),
        )


def get_affected_partitions(table: Table, df: DataFrame) -> list[str] | None:
    """Return the distinct partition values in ``df``, or ``None`` if the table is unpartitioned.

    Partitions are daily or monthly, so the date range bounds the number of values collected.
    """
    if not table.partitioning:
        return None
    return [
        value
        for (value,) in df.select(table.partitioning.value().cast("string"))
        .distinct()
        .collect()
    ]


def _union_with_stored(
    store: Store, table: Table, batch: DataFrame, keys: DataFrame, count: int | None
) -> DataFrame:
    """Union the batch with the stored rows that may match one of its ``keys``."""
    can_prune_partitions = table.partitioning and table.partitioning.source in table.key
    partitions = get_affected_partitions(table, keys) if can_prune_partitions else None
    stored = store.read(table, partitions, near=keys.select(*table.key), count=count)
    return batch.withColumn(_FROM_BATCH, lit(True)).unionByName(
        stored.withColumn(_FROM_BATCH, lit(False))
    )


def _repartition_for_surrogate_keys(table: Table, df: DataFrame) -> DataFrame:
    return repartition_by_key_bucket(df, table.key) if table.surrogate_key else df


def _select_rows_to_upsert(
    table: Table, df: DataFrame, key_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the batch rows that rank first for their key, with the stored row, if any, in ``replaced``."""
    window = Window.partitionBy(*key_cols).orderBy(*order)
    stored_row = expr(f"if({_FROM_BATCH}, NULL, struct({', '.join(table.columns)}))")
    ranked = df.withColumns(
        {"_rank": row_number().over(window), "replaced": lead(stored_row).over(window)}
    )
    change_type = expr("if(replaced IS NULL, 'insert', 'update')")
    return ranked.filter(f"_rank = 1 AND {_FROM_BATCH}").withColumn(
        "change", change_type
    )


def _conform_batch(table: Table, batch: DataFrame) -> DataFrame:
    missing_cols = table.defaults.keys() - set(batch.columns)
    fill_exprs = {
        name: lit(table.defaults[name]).cast(table.types[name])
        for name in sorted(missing_cols)
    }
    if LOAD_TIME in table.types:
        fill_exprs[LOAD_TIME] = current_timestamp()
    return table.conform(batch, strict=True).withColumns(fill_exprs)


def _assign_keys_and_write(
    store: Store, table: Table, df: DataFrame, write: Callable[..., Changes]
) -> Changes:
    """Assign surrogate keys, if the table uses them, and write the rows.

    The highest key is persisted so that keys are never reused, even after a delete.
    """
    last_key_property = f"last_key.{table.name}"
    last_key = store.get_property(last_key_property, 0)
    metrics = {"upserted": count_if(col("change") != "delete")}
    if table.surrogate_key:
        df = assign_surrogate_keys(df, table.key, table.surrogate_key, last_key)
        metrics["highest_key"] = F.max(table.surrogate_key)
    changes = write(table, df, metrics)
    if (changes.measured.get("highest_key") or 0) > last_key:
        store.set_property(last_key_property, changes.measured["highest_key"])
    return changes
