"""Run a merge for every micro-batch of a stream, and replay stored tables as streams."""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mergemart.session import scratch_path
from mergemart.sources.landing import Landing
from mergemart.sources.store import Store
from mergemart.sources.tables import Table


def start_merge_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    merge_fn: Callable[[Store, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``merge_fn`` to each micro-batch, every ``interval`` or until the available data is processed.

    Each batch is one transaction, and the checkpoint is stored alongside the tables. After a restart,
    at most the last batch is reprocessed. Every merge is idempotent, so no data is lost or
    double-counted.
    """

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        with store.transaction():
            merge_fn(store, batch)

    writer = stream.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def replay(landing: Landing, table: Table, batch_count: int = 3) -> DataFrame:
    """Replay all rows of a landing table as a stream of about ``batch_count`` micro-batches.

    File streams read whole files and the table may have only one, so it is first copied into smaller files.
    Use ``Landing.read_stream`` to process files as they arrive.
    """
    df = landing.read(table)
    scratch = replace(
        landing, folder=scratch_path(landing.spark), file_format="parquet"
    )
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batch_count)).parquet(
        scratch.path(table)
    )
    return scratch.read_stream(
        table,
        files_per_batch=math.ceil(len(scratch.read(table).inputFiles()) / batch_count),
    )
