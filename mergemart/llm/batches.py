"""Helpers for running numpy and Arrow code on bounded batches and adding the results to a DataFrame.

Passing text to Python workers lowers the session's Arrow batch size limit in bytes, unless it is already set.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, to_json

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Each task holds several off-heap copies of a batch, which is costly at Spark's default of 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    for start, end in pairwise(
        find_run_bounds((np.cumsum(sizes) - sizes) // slice_bytes)
    ):
        yield texts[start:end]


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by the numeric ``keys`` so that no group is split. Yield each batch with its group bounds."""
    pending_group = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = find_run_bounds(*[combined[key].to_numpy() for key in keys])
        pending_group = combined.slice(bounds[-2])
        if bounds[-2]:
            yield combined.slice(0, bounds[-2]), bounds[:-1]
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def map_texts(
    text: Column | str,
    transform: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``transform`` as an Arrow UDF. It receives a task's texts in slices and must produce one value per text."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(
            texts for batch in batches for texts in iter_slices(batch, slice_bytes)
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each filter.
    return arrow_udf(transform_batches, return_type).asNondeterministic()(
        _cast_to_string(text)
    )


def compute_histogram(
    docs: DataFrame,
    text: str,
    bucket_fn: Callable[[pa.Array], np.ndarray],
    num_buckets: int,
) -> np.ndarray:
    """Count the bucket indices returned by ``bucket_fn`` across all texts. Each task emits its partial counts once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for texts in iter_slices(batch.column(0)):
                np.add.at(counts, bucket_fn(texts), 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": nonzero_buckets.astype(np.int32), "n": counts[nonzero_buckets]}
        )

    partial_counts = docs.select(_cast_to_string(text).alias("text")).mapInArrow(
        count_partition, "slot int, n long"
    )
    total_counts = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    histogram = np.zeros(num_buckets, np.int64)
    histogram[total_counts["slot"].to_numpy()] = total_counts["n"].to_numpy()
    return histogram


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name by appending underscores to ``name`` until it is unused in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def identity(*columns: Column) -> Column:
    """Serialise the columns into one non-null JSON key for null-safe joins and grouping."""
    return to_json(
        struct(*[column.alias(str(index)) for index, column in enumerate(columns)])
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten ``struct_col`` into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def _cast_to_string(text: Column | str) -> Column:
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return (col(text) if isinstance(text, str) else text).cast("string")
