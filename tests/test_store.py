"""Tests for atomic writes and incremental merges that write only changed rows."""

import threading
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc, floor, lit, nullif, raise_error, when

from mergemart.operators.upsert import (
    MergePolicy,
    insert_missing,
    keep_best,
    merge,
    upsert,
)
from mergemart.plans.upkeep import compact
from mergemart.session import cached, scratch_path
from mergemart.sources.landing import Landing
from mergemart.sources.store import ConcurrentWriteError, MissingTablesError, Store
from mergemart.sources.tables import BY_MONTH, SchemaError, Table
from mergemart.warehouse.loading import load
from tests.helpers import (
    counting_scans,
    counting_shuffles,
    create_dataframe,
    write_landing_file,
    get_physical_plan,
    values,
)

NOTES = Table("notes", "id bigint, text string", key=("id",))
ITEMS = Table(
    "items",
    "id bigint, item_key bigint, date_key int, text string, size bigint, month_key int",
    key=("id",),
    surrogate_key="item_key",
    partitioning=BY_MONTH,
    defaults={"size": 0},
)


def items(spark, *rows):
    return create_dataframe(spark, "id bigint, date_key int, text string", rows)


def get_partition_files(store, month):
    return store.read(ITEMS, [month]).inputFiles()


def test_failed_write_rolls_back_entire_transaction(spark, store):
    store.replace(NOTES, create_dataframe(spark, NOTES.ddl, [(1, "old")]))
    failing_df = spark.range(10, numPartitions=2).withColumn(
        "text", when(col("id") == 9, raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"), store.transaction():
        store.replace(ITEMS, items(spark, (1, 20240101, "new")))
        store.set_property("mark", 1)
        store.replace(NOTES, failing_df)
    for reader in (store, Store(spark, store.root)):
        assert values(reader.read(NOTES)) == [(1, "old")]
        assert reader.is_empty(ITEMS) and reader.get_property("mark") is None


def test_transactions_provide_snapshot_isolation(spark, store):
    store.replace(NOTES, create_dataframe(spark, NOTES.ddl, [(1, "old")]))
    snapshot_df = store.read(NOTES)
    with store.transaction():
        store.replace(NOTES, snapshot_df.withColumn("text", lit("new")))
        assert values(Store(spark, store.root).read(NOTES)) == [(1, "old")]
    assert values(Store(spark, store.root).read(NOTES)) == [(1, "new")]
    assert values(snapshot_df) == [(1, "old")]


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction():
        store.set_property("winner", "slower")
        Store(spark, store.root).set_property("winner", "faster")
    assert Store(spark, store.root).get_property("winner") == "faster"


def test_write_from_another_thread_waits_for_transaction_and_survives_rollback(
    spark, store
):
    writer_thread = threading.Thread(target=store.set_property, args=("kept", True))
    with pytest.raises(InterruptedError), store.transaction():
        writer_thread.start()
        writer_thread.join(timeout=0.5)
        raise InterruptedError
    writer_thread.join()
    assert Store(spark, store.root).get_property("kept")


def test_require_reports_missing_tables(store):
    store.create(NOTES)
    with pytest.raises(MissingTablesError, match="missing tables: items$"):
        store.require(NOTES, ITEMS)


def test_upsert_preserves_surrogate_keys_and_columns_missing_from_batch(spark, store):
    upsert(
        store,
        ITEMS,
        items(spark, (1, 20240101, "a"), (2, None, "b")).withColumn("size", lit(5)),
    )
    keys = dict(values(store.read(ITEMS), "id", "item_key"))

    batch_df = items(spark, (1, 20240301, None), (3, 20240302, "c"))
    for expected_changes in (2, 0):
        assert (
            upsert(store, ITEMS, batch_df, MergePolicy(keep_first=("date_key",)))
            == expected_changes
        )
        stored_rows = values(store.read(ITEMS))
        assert stored_rows[:2] == [
            (1, keys[1], 20240101, None, 5, 202401),
            (2, keys[2], None, "b", 5, 0),
        ]
        assert stored_rows[2:] == [
            (3, keys.setdefault(3, stored_rows[2][1]), 20240302, "c", 0, 202403)
        ]
    assert keys[3] > max(keys[1], keys[2])


def test_merge_writes_only_changed_rows_and_compaction_rewrites_only_affected_partitions(
    spark, store
):
    upsert(store, ITEMS, items(spark, (1, 20240101, "moves"), (2, 20240201, "stays")))
    january_files = get_partition_files(store, "202401")
    february_files = get_partition_files(store, "202402")
    changes = merge(
        store, ITEMS, items(spark, (1, 20240301, "moved"), (2, 20240201, "stays"))
    )
    assert (values(changes.before, "text"), values(changes.after, "text")) == (
        [("moves",)],
        [("moved",)],
    )
    assert values(store.read(ITEMS, ["202401"])) == store.unused_folders() == []

    compact(store, [ITEMS])
    assert values(store.read(ITEMS), "month_key", "text") == [
        (202402, "stays"),
        (202403, "moved"),
    ]
    assert get_partition_files(store, "202402") == february_files
    assert "Join" not in get_physical_plan(store.read(ITEMS))
    assert store.unused_folders()[0].removeprefix("file:") in january_files[0]


@pytest.mark.parametrize(
    "take", [upsert, insert_missing, partial(keep_best, order=["text"])]
)
def test_noop_batch_writes_no_files_or_snapshots(spark, store, tmp_path, take):
    batch_df = items(spark, (1, 20240101, "a"), (2, None, None))
    take(store, ITEMS, batch_df)
    files_before = set(tmp_path.rglob("*.*"))
    take(store, ITEMS, batch_df)
    assert set(tmp_path.rglob("*.*")) == files_before


def test_merge_shuffle_size_is_independent_of_table_size(spark, store):
    def count_shuffled_rows(table_size):
        store.clear(ITEMS)
        upsert(
            store,
            ITEMS,
            spark.range(table_size).withColumns(
                {"date_key": lit(20240101), "text": lit("a")}
            ),
        )
        upsert(store, ITEMS, items(spark, (1, 20240101, "b")))
        with counting_shuffles() as shuffle_counts:
            upsert(
                store,
                ITEMS,
                items(spark, *[(item_id, 20240101, "c") for item_id in range(10)]),
            )
        return sum(shuffle_counts)

    assert count_shuffled_rows(100) == count_shuffled_rows(10_000) == 20


def test_upsert_does_not_shuffle_unmatched_rows_when_keys_exceed_broadcast_limit(
    spark, store, configure
):
    def make_batch(row_count, text):
        return spark.range(row_count).withColumns(
            {"date_key": lit(20240101), "text": lit(text)}
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    upsert(store, ITEMS, make_batch(400_000, "a"))
    upsert(store, ITEMS, make_batch(22_000, "b"))
    with counting_shuffles() as shuffle_counts:
        assert upsert(store, ITEMS, make_batch(21_000, "c")) == 21_000
    assert sum(shuffle_counts) < 200_000
    assert values(store.read(ITEMS).groupBy("text").count()) == [
        ("a", 378_000),
        ("b", 1000),
        ("c", 21_000),
    ]


def test_key_lookup_scans_table_once_regardless_of_replaced_row_count(spark, store):
    ids_df = spark.range(22_000).select(nullif(col("id"), lit(0)).alias("id"))
    upsert(store, NOTES, ids_df.withColumn("text", lit("a")))
    upsert(
        store,
        NOTES,
        ids_df.filter("NOT id <=> 2").withColumn("text", lit("b")),
        MergePolicy(delete_where="id = 3"),
    )
    lookup_keys_df = create_dataframe(
        spark, "id bigint", [(None,), (1,), (1,), (2,), (3,)]
    )
    with counting_scans(spark) as rows_scanned:
        assert store.read(NOTES, near=lookup_keys_df).count() == 3
    assert rows_scanned[NOTES.name] == 22_000
    assert values(store.read(NOTES, near=lookup_keys_df)) == [
        (None, "b"),
        (1, "b"),
        (2, "a"),
    ]


def test_merge_does_not_rescan_intermediate_data_to_count_rows(spark, store):
    upsert(store, NOTES, create_dataframe(spark, NOTES.ddl, [(1, "a")]))
    with counting_scans(spark) as rows_scanned:
        upsert(store, NOTES, spark.range(100).withColumn("text", lit("b")))
    assert rows_scanned["other"] == 2 * 100


def test_read_excluding_merge_output_does_not_restore_replaced_rows(spark, store):
    initial_changes = merge(
        store,
        ITEMS,
        items(spark, (1, 20240101, "a"), (2, 20240201, "a"), (None, None, "a")),
    )
    assert store.read(ITEMS, besides=initial_changes).isEmpty()
    merge(store, ITEMS, items(spark, (3, 20240101, "b")))
    batch_df = items(spark, (1, 20240101, "c"), (4, 20240101, "c"))
    assert values(store.read(ITEMS, besides=merge(store, ITEMS, batch_df)), "id") == [
        (None,),
        (2,),
        (3,),
    ]
    assert store.read(ITEMS, besides=merge(store, ITEMS, batch_df)).count() == 5


def test_keep_best_reports_only_stored_rows_as_replaced(spark, store):
    keep_best(
        store,
        NOTES,
        create_dataframe(spark, NOTES.ddl, [(1, "a"), (None, "a"), (3, "z")]),
        [desc("text")],
    )
    batch_df = create_dataframe(
        spark, NOTES.ddl, [(key, text) for key in (1, 2, 3, None) for text in "bcd"]
    )
    changes = keep_best(store, NOTES, batch_df, [desc("text")])
    assert values(changes.before) == [(None, "a"), (1, "a")]
    assert values(store.read(NOTES)) == [(None, "d"), (1, "d"), (2, "d"), (3, "z")]


def test_surrogate_keys_are_not_reused_after_delete_or_clear(spark, store):
    keys = []
    for delete_rows in (
        lambda: upsert(
            store,
            ITEMS,
            items(spark, (1, 20240101, None)),
            MergePolicy(delete_where="text IS NULL"),
        ),
        lambda: store.clear(ITEMS),
        lambda: store.clear(ITEMS),
    ):
        upsert(store, ITEMS, items(spark, (1, 20240101, "a")))
        keys += values(store.read(ITEMS), "item_key")
        delete_rows()
        assert store.read(ITEMS).isEmpty()
    assert len(keys) == 3 and keys == sorted(set(keys))


@pytest.mark.parametrize("table", [NOTES, ITEMS], ids=lambda table: table.name)
def test_small_appends_are_compacted_and_writer_cleans_up_only_its_own_directories(
    spark, store, table
):
    Store(spark, store.root).append(table, items(spark, (0, 20240101, "a")))
    for item_id in (1, 2):
        assert insert_missing(
            store, table, items(spark, (0, 20240101, "again"), (item_id, 20240101, "a"))
        )
    compact(store, [table])
    assert (
        len({path.rpartition("/")[0] for path in store.read(table).inputFiles()}) == 1
    )
    assert (store.release_replaced(), len(store.unused_folders())) == (2, 1)
    assert values(store.read(table), "id", "text") == [(0, "a"), (1, "a"), (2, "a")]


def test_store_opens_latest_snapshot(spark, store):
    for number in range(1, 12):
        store.set_property("number", number)
        assert Store(spark, store.root).get_property("number") == number


def test_temporary_files_are_deleted_when_transaction_ends(spark, store):
    with store.transaction():
        (path,) = store.hold(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(urlparse(path).path).exists()
    assert not Path(urlparse(path).path).parent.exists()


def test_keep_best_ignores_lower_ranked_row_from_later_batch(spark, store):
    table = replace(ITEMS, surrogate_key=None)
    for row in [(1, 20240201, "b"), (1, 20240301, "c"), (1, 20240101, "a")]:
        keep_best(store, table, items(spark, row), [desc("text")])
    assert values(store.read(table), "date_key", "text") == [(20240301, "c")]


def test_load_counts_and_keys_are_correct_after_losing_cache_and_shuffle_files(
    spark, store
):
    def simulate_executor_loss(df):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rdd_id = max(spark._jsc.getPersistentRDDs())
        block_manager = spark_env.blockManager()
        first_block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
        assert block_manager.getStatus(first_block_id).isDefined()
        block_manager.removeRdd(rdd_id)
        assert block_manager.getStatus(first_block_id).isEmpty()
        return df

    source_df = spark.range(3000).select(floor(col("id") / 3).alias("id")).distinct()
    validated_df = source_df.withColumns(
        {"date_key": lit(20240101), "reason": when(col("id") < 10, "too low")}
    )
    assert load(store, ITEMS, validated_df, prepare=simulate_executor_loss) == (
        1000,
        10,
        990,
    )
    assert len(set(values(store.read(ITEMS), "item_key"))) == 990


def test_conform_coerces_dataframe_to_declared_schema(spark):
    raw_df = create_dataframe(spark, "id string, extra int", [("7", 1), ("seven", 2)])
    assert values(NOTES.conform(raw_df)) == [(None, None), (7, None)]
    assert NOTES.empty(spark).dtypes == [("id", "bigint"), ("text", "string")]


def test_landing_json_is_read_with_declared_schema(spark, tmp_path):
    (tmp_path / "notes.json").write_text(
        '{"id": 1, "text": null, "other": 2}\n{"id": "one"}\n'
    )
    assert values(Landing(spark, tmp_path, "json").read_checked(NOTES)) == [
        (None, None),
        (1, None),
    ]


def test_landing_files_with_mismatched_schema_are_rejected(spark, tmp_path):
    landing = Landing(spark, tmp_path)
    write_landing_file(landing, Table("notes", "id string"), ("1",))
    with pytest.raises(
        SchemaError, match="id is string, expected bigint; text is missing"
    ):
        landing.read_checked(NOTES)


def test_cached_coalesces_small_batches_and_preserves_existing_cache(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    persisted_df = spark.range(10).persist()
    with cached(persisted_df), cached(
        persisted_df.groupBy(col("id") > 4).count()
    ) as batch_df:
        assert batch_df.count() == 2 and batch_df.rdd.getNumPartitions() == 1
    assert persisted_df.storageLevel.useMemory
    persisted_df.unpersist()


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/mergemart-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_cluster_session({}))
