"""Deterministic, bounded-size sampling for fitting models and choosing range bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

MAX_CLASSES = 1024


def hash_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def in_fold(key: Column | str, num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, using the CRC-32 of its key as a string modulo ``num_folds``."""
    key = col(key) if isinstance(key, str) else key
    return crc32(key.cast("string")) % num_folds == fold


def bounded_sample(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Sample close to, and at most, ``max_rows`` rows with the lowest ``sample_key``, a ``hash_uniform`` column."""
    return (
        df.filter(sample_key * df.count() <= max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def balanced_sample(
    df: DataFrame, label: str, max_rows: int, sample_key: Column
) -> tuple[DataFrame, dict]:
    """Return a class-balanced sample of at most ``max_rows`` rows, and the input row count per class.

    Each class with enough rows gets an equal share. Rows with a null ``label`` are dropped.
    Raises ``ValueError`` if there are more than ``MAX_CLASSES`` classes.
    """
    labelled = df.filter(isnotnull(label))
    class_counts = dict(
        labelled.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} different values")
    if not class_counts:
        return labelled, class_counts
    class_size = create_map(
        *[lit(value) for entry in class_counts.items() for value in entry]
    )[col(label)]
    rank = sample_key * class_size
    return (
        labelled.filter(rank <= max_rows / len(class_counts))
        .orderBy(rank)
        .limit(max_rows),
        class_counts,
    )
