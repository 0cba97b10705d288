"""Parquet tables with atomic writes.

Spark cannot overwrite a Parquet table that it is reading, and a failed overwrite leaves a partially
written table. Every write therefore goes to a new folder, and a small versioned JSON snapshot lists
the folders that currently make up each table::

    <root>/<table>/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/_snapshots/<number>.json

Writes are invisible until the next snapshot is committed, and files are immutable. Tables are
merge-on-read: a merge appends the changed rows to ``<table>_changes``, and reads filter out superseded
rows until ``plans.upkeep.compact`` compacts the change log into the table. A store supports one writing
application at a time and any number of readers.
"""

import copy
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count_if, lit

from mergemart.operators.joins import (
    null_safe_semi_join,
    can_broadcast,
    split_by_bloom_filter,
)
from mergemart.session import PARQUET_CODEC, scratch_path, written
from mergemart.sources.filesystem import Folder
from mergemart.sources.tables import Table

_UNPARTITIONED = ""

# Subscriber name -> (store root, callback to run whenever this application commits to that store).
_subscribers: dict[str, tuple[str, Callable[["Store"], object]]] = {}


class MissingTablesError(LookupError):
    """Raised when a job requires tables that do not exist; ``names`` lists them."""

    def __init__(self, names: list[str]) -> None:
        super().__init__(f"missing tables: {', '.join(names)}")
        self.names = names


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The transaction is rolled back and should be retried."""


@dataclass(frozen=True)
class Changes:
    """The changes that one merge made to a table, read only from the files that the merge wrote."""

    table: Table
    measured: Mapping[str, Any]
    read_written: Callable[[], DataFrame]
    folders: Collection[str]

    def __bool__(self) -> bool:
        return self.count > 0

    @property
    def count(self) -> int:
        """The number of rows that were inserted, updated or deleted."""
        return self.measured["row_count"]

    @property
    def before(self) -> DataFrame:
        """The pre-images of the updated and deleted rows."""
        return self._log.filter("change <> 'insert'").select("replaced.*")

    @property
    def after(self) -> DataFrame:
        """The post-images of the inserted and updated rows."""
        return self.table.narrow(self._log.filter("change IS DISTINCT FROM 'delete'"))

    def touched(self, *columns: str) -> DataFrame:
        """Return the distinct values of ``columns`` across the pre-images and post-images."""
        return (
            self.before.select(*columns).union(self.after.select(*columns)).distinct()
        )

    @cached_property
    def _log(self) -> DataFrame:
        return self.table.change_log.conform(self.read_written())


class Store:
    """A transactional store of tables and small properties, such as watermarks, that are committed with them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._snapshot: dict[str, Any] = {"version": 0, "tables": {}, "properties": {}}
        self._writer = threading.Lock()
        self._in_transaction = ContextVar("in_transaction", default=False)
        self._held = ExitStack()
        self._own_folders: set[str] = set()
        self.refresh()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared checkpoint directory."""
        return cls(spark, scratch_path(spark))

    @property
    def version(self) -> int:
        """The snapshot version that this instance reads; 0 for a new store."""
        return self._snapshot["version"]

    def refresh(self) -> None:
        """Load the latest committed snapshot. Versions are contiguous, so an exponential search finds it."""
        latest_version, step = self.version, 1
        while step:
            if self._folder.is_file(_snapshot_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version > self.version:
            self._snapshot = json.loads(
                self._folder.read_text(_snapshot_name(latest_version))
            )

    def follow(self, name: str, callback: Callable[["Store"], object]) -> None:
        """Run ``callback`` now and whenever this application commits to the same root. Reusing ``name`` replaces it."""
        _subscribers[name] = (self.root, callback)
        callback(self)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back on error.

        A nested transaction joins the outer one. Other threads, such as other streams, block until it ends.
        """
        if self._in_transaction.get():
            yield
            return
        with self._writer, self._held:
            self.refresh()
            previous_snapshot = copy.deepcopy(self._snapshot)
            self._in_transaction.set(True)
            try:
                yield
                if self._snapshot != previous_snapshot:
                    self._publish()
            except BaseException:
                self._snapshot = previous_snapshot
                raise
            finally:
                self._in_transaction.set(False)
            for root, callback in list(_subscribers.values()):
                if root == self.root and self.version > previous_snapshot["version"]:
                    callback(self)

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run steps concurrently in one transaction and return their results. No two may write the same table."""
        with self.transaction(), ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(
                    copy_context().run, inheritable_thread_target(self.spark)(step)
                )
                for step in steps
            ]
            return [future.result() for future in futures]

    def hold(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` for the duration of the open transaction; see ``session.written``."""
        return self._held.enter_context(written(df))

    def hold_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``hold``, but also return the row count observed on write. If it is 0, later plans skip the scan."""
        observation = Observation()
        checkpoint_df = self.hold(
            df.observe(observation, F.count("*").alias("row_count"))
        )
        count = observation.get["row_count"]
        return checkpoint_df if count else checkpoint_df.limit(0), count

    def create(self, *tables: Table) -> None:
        """Create each table, empty, if it does not already exist."""
        with self.transaction():
            for table in tables:
                self._snapshot["tables"].setdefault(table.name, {})

    def require(self, *tables: Table) -> None:
        """Raise ``MissingTablesError`` listing any of the tables that do not exist."""
        missing = [
            table.name for table in tables if table.name not in self._snapshot["tables"]
        ]
        if missing:
            raise MissingTablesError(missing)

    def clear(self, *tables: Table) -> None:
        """Truncate the tables and drop their change logs."""
        with self.transaction():
            for table in tables:
                self._snapshot["tables"][table.name] = {}
                self._snapshot["tables"].pop(table.change_log.name, None)

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has no files, without running a Spark job. Deleted rows count until compaction."""
        return not (self.folders(table) or self.folders(table.change_log))

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the table's data folders by partition, relative to the root."""
        return self._snapshot["tables"].get(table.name, {})

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        like: DataFrame | None = None,
        near: DataFrame | None = None,
        count: int | None = None,
        besides: Changes | None = None,
    ) -> DataFrame:
        """Read the table, optionally pruned to ``partitions`` or filtered by a null-safe semi join with ``like``.

        ``near`` selects keys with a Bloom filter, which avoids a shuffle but allows false positives; it is passed
        with ``count`` to ``split_by_bloom_filter``. Rows written by the merge ``besides`` are excluded.
        """

        def apply_key_filters(df: DataFrame) -> DataFrame:
            df = df if near is None else split_by_bloom_filter(df, near, count)[0]
            return df if like is None else null_safe_semi_join(df, like)

        folders = self.folders(table)
        selected_folders = (
            folders
            if partitions is None
            else {name: folders[name] for name in partitions if name in folders}
        )
        selected_folders = _exclude_changed_paths(selected_folders, besides)
        log_folders = self.folders(table.change_log)
        df = self._scan(table, selected_folders)
        if not log_folders:
            return apply_key_filters(df) if any(selected_folders.values()) else df

        log_df = self._scan(table.change_log, log_folders)
        upserts_df = (
            self._scan(table.change_log, _exclude_changed_paths(log_folders, besides))
            if besides
            else log_df
        )
        upserts_df = upserts_df.filter("change <> 'delete'").select(
            *table.columns, "change_no"
        )
        if partitions is not None:
            upserts_df = upserts_df.filter(
                col(table.partitioning.column).cast("string").isin(*partitions)
            )
        df = apply_key_filters(
            df.withColumn("change_no", lit(0)).unionByName(upserts_df)
        )
        is_key_filtered = like is not None or near is not None
        return _drop_superseded_rows(
            table,
            df,
            log_df,
            self.get_property(_replaced_count_property(table)),
            is_key_filtered,
        ).drop("change_no")

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        measures: Mapping[str, Column] | None = None,
    ) -> dict[str, Any]:
        """Overwrite the whole table, or only ``partitions``, which must include every partition with logged changes.

        Returns ``row_count`` and the aggregates in ``measures``, both observed during the write.
        """
        with self.transaction():
            metrics, new_folders = self._write(table, df, measures)
            existing_folders = {} if partitions is None else self.folders(table)
            retained_folders = {
                name: paths
                for name, paths in existing_folders.items()
                if name not in partitions
            }
            self.clear(table)
            self._snapshot["tables"][table.name] = retained_folders | new_folders
        return metrics

    def append(
        self, table: Table, df: DataFrame, measures: Mapping[str, Column] | None = None
    ) -> Changes:
        """Append ``df``, whose keys must never have existed in the table."""
        with self.transaction():
            metrics, new_folders = self._write(table, df, measures)
            for name, paths in new_folders.items():
                self._snapshot["tables"].setdefault(table.name, {}).setdefault(
                    name, []
                ).extend(paths)
        return Changes(
            table,
            metrics,
            lambda: self._scan(table, new_folders),
            set().union(*new_folders.values()),
        )

    def apply(
        self,
        table: Table,
        changes_df: DataFrame,
        measures: Mapping[str, Column] | None = None,
    ) -> Changes:
        """Apply change records, each with its operation in ``change`` and its pre-image in ``replaced``."""
        with self.transaction():
            if self.is_empty(table):
                return self.append(table, changes_df, measures)
            change_no = len(self.folders(table.change_log).get(_UNPARTITIONED, ())) + 1
            log_df = table.placed(changes_df).withColumn("change_no", lit(change_no))
            replaced_measure = {"replacing": count_if(col("change") != "insert")}
            log_changes = self.append(
                table.change_log, log_df, {**(measures or {}), **replaced_measure}
            )
            previous_count = (
                self.get_property(_replaced_count_property(table))
                if change_no > 1
                else 0
            )
            if log_changes and previous_count is not None:
                self.set_property(
                    _replaced_count_property(table),
                    previous_count + log_changes.measured["replacing"],
                )
        return Changes(
            table, log_changes.measured, log_changes.read_written, log_changes.folders
        )

    def get_property(self, name: str, default: Any = None) -> Any:
        """Return the property ``name``, or ``default`` if it is not set."""
        return self._snapshot["properties"].get(name, default)

    def set_property(self, name: str, value: Any) -> None:
        """Store a small JSON value, which is committed atomically with the tables."""
        with self.transaction():
            self._snapshot["properties"][name] = value

    def unused_folders(self) -> list[str]:
        """List the data folders that the current snapshot does not reference: superseded data and failed writes.

        They are safe to delete when no writer is running and no reader is using an older snapshot.
        """
        used_folders = self._used_folders()
        live_write_folders = set(map(_get_write_folder, used_folders))
        write_folders = self._folder.glob("*/write_id=*")
        partition_folders = [
            name
            for name in self._folder.glob("*/write_id=*/*=*")
            if _get_write_folder(name) in live_write_folders
        ]
        return [
            f"{self.root}/{name}"
            for name in sorted(
                {*write_folders, *partition_folders} - used_folders - live_write_folders
            )
        ]

    def release_replaced(self) -> int:
        """Delete only the unreferenced folders that this instance wrote, and return how many were deleted.

        This invalidates DataFrames that were read before those folders were replaced.
        """
        if self._in_transaction.get():
            raise RuntimeError(
                "replaced folders are still published until the transaction ends"
            )
        with self.transaction():
            replaced_folders = self._own_folders - self._used_folders()
            live_write_folders = set(map(_get_write_folder, self._used_folders()))
            for folder in replaced_folders:
                self._folder.remove(
                    folder
                    if _get_write_folder(folder) in live_write_folders
                    else _get_write_folder(folder)
                )
            self._own_folders -= replaced_folders
        return len(replaced_folders)

    def _used_folders(self) -> set[str]:
        return {
            path
            for table in self._snapshot["tables"].values()
            for paths in table.values()
            for path in paths
        }

    def _scan(self, table: Table, folders: Mapping[str, list[str]]) -> DataFrame:
        paths = [f"{self.root}/{path}" for paths in folders.values() for path in paths]
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl)
        if table.partitioning:
            return table.narrow(
                reader.option("basePath", f"{self.root}/{table.name}").parquet(*paths)
            )
        return reader.parquet(*paths)

    def _write(
        self, table: Table, df: DataFrame, measures: Mapping[str, Column] | None
    ) -> tuple[dict[str, Any], dict[str, list[str]]]:
        """Write ``df`` to a new table folder; return the observed metrics and the new paths by partition."""
        folder = f"{table.name}/write_id=w{uuid.uuid4().hex}"
        measures = {**(measures or {}), "row_count": F.count("*")}
        partition_column = table.partitioning.column if table.partitioning else None
        if partition_column:
            df = (
                table.gathered(df)
                if table.partitioning.many_values
                else table.placed(df)
            )
            measures["partitions"] = collect_set(partition_column)

        # Observing metrics in the write stage counts each row once, even if tasks are retried.
        observation = Observation()
        observed_df = df.observe(
            observation, *[expr.alias(name) for name, expr in measures.items()]
        )
        writer = table.conform(observed_df, strict=True).write
        writer.parquet(
            f"{self.root}/{folder}",
            partitionBy=partition_column,
            compression=PARQUET_CODEC,
        )
        metrics = dict(observation.get)

        if partition_column:
            new_folders = {
                str(value): [f"{folder}/{partition_column}={value}"]
                for value in metrics.pop("partitions")
            }
        else:
            new_folders = {_UNPARTITIONED: [folder]} if metrics["row_count"] else {}
        if not new_folders:
            self._folder.remove(folder)
        self._own_folders.update(*new_folders.values())
        return metrics, new_folders

    def _publish(self) -> None:
        self._snapshot["version"] += 1
        try:
            self._folder.create_text(
                _snapshot_name(self.version), json.dumps(self._snapshot)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another writer"
            ) from exc


def _drop_superseded_rows(
    table: Table,
    df: DataFrame,
    log_df: DataFrame,
    replaced_count: int | None,
    is_key_filtered: bool,
) -> DataFrame:
    """Drop rows superseded by a later change. If ``replaced_count`` is known, avoid shuffling unaffected rows.

    With too many changes to broadcast, that requires a second table scan, which is not worth it if ``is_key_filtered``.
    """
    if replaced_count == 0:
        return df
    join_keys = [table.surrogate_key] if table.surrogate_key else table.key
    superseding_df = log_df.filter("change <> 'insert'")
    changed_keys_df = superseding_df.selectExpr(
        *[f"{name} AS _{name}" for name in (*join_keys, "change_no")]
    )
    is_superseded = F.expr(
        " AND ".join(
            [*(f"{name} <=> _{name}" for name in join_keys), "change_no < _change_no"]
        )
    )
    if replaced_count is not None and can_broadcast(replaced_count):
        return df.join(broadcast(changed_keys_df), is_superseded, "anti")
    if replaced_count is None or is_key_filtered:
        return df.join(changed_keys_df, is_superseded, "anti")
    candidates_df, unaffected_df = split_by_bloom_filter(
        df, superseding_df.select(*join_keys), replaced_count
    )
    return unaffected_df.union(
        candidates_df.join(changed_keys_df, is_superseded, "anti")
    )


def _exclude_changed_paths(
    folders: Mapping[str, list[str]], changes: Changes | None
) -> dict[str, list[str]]:
    excluded_paths = changes.folders if changes else ()
    return {
        name: [path for path in paths if path not in excluded_paths]
        for name, paths in folders.items()
    }


def _replaced_count_property(table: Table) -> str:
    return f"replaced_rows.{table.name}"


def _snapshot_name(version: int) -> str:
    return f"_snapshots/{version:012d}.json"


def _get_write_folder(folder: str) -> str:
    """Return the ``<table>/write_id=<id>`` prefix of a write folder or one of its partitions."""
    return "/".join(folder.split("/")[:2])
