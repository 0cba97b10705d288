"""Generate surrogate keys without a global sort and independently of input partitioning.

Natural keys are hashed into buckets. Rows are numbered within each bucket, and the buckets' sequences
are interleaved. The same rows therefore get the same keys on any cluster and in any task attempt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, row_number, xxhash64

KEY_BUCKET = "_lane"
KEY_BUCKET_COUNT = 1 << 16


def repartition_by_key_bucket(df: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by key bucket, so grouping by bucket and natural key needs no further shuffle."""
    return df.withColumn(
        KEY_BUCKET, xxhash64(*natural_key).bitwiseAND(KEY_BUCKET_COUNT - 1)
    ).repartition(KEY_BUCKET)


def assign_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], surrogate_key: str, last_key: int
) -> DataFrame:
    """Assign a new key greater than ``last_key`` to each row whose ``surrogate_key`` is null.

    ``df`` must come from ``repartition_by_key_bucket`` and have unique natural keys, so buckets are evenly
    sized. The sequence has gaps where a bucket is smaller than the largest, and where a row already has a key.
    """
    row_index = (
        row_number()
        .over(Window.partitionBy(KEY_BUCKET).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    new_key = row_index * KEY_BUCKET_COUNT + col(KEY_BUCKET) + (last_key + 1)
    return df.withColumn(surrogate_key, coalesce(surrogate_key, new_key)).drop(
        KEY_BUCKET
    )
