"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
)

_KEY_HASH = "_key_hash"

# Key sets up to this size are broadcast directly. Larger ones are encoded in a Bloom filter of bounded size.
_MAX_BROADCAST_KEYS = 20_000
_MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 6


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key; ``how`` is left, inner, semi or anti.

    No broadcast is forced: adaptive query execution (AQE) broadcasts ``table`` if it is small at
    runtime, and otherwise splits skewed partitions across tasks. AQE can only do that when both
    shuffles belong to the join alone, and ``table`` is usually already grouped by the same key.
    Adding the key's hash to the join keys gives the join its own shuffles.
    """
    # One hash bit is enough. It is the last join key, so the output stays in key order and compresses well.
    key_hash = _hash_join_key(on, df, table).bitwiseAND(1)
    left = df.withColumn(_KEY_HASH, key_hash)
    right = table.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [*on, _KEY_HASH], how).drop(_KEY_HASH)


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``, which may contain duplicate keys."""
    return lookup_join(df, other.select(*on).distinct(), on, "semi")


def null_safe_semi_join(df: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys`` with null-safe equality; pass ``anti`` for the unmatched rows.

    If ``keys`` is read from files, Spark knows its size and avoids shuffling ``df`` as long as ``keys`` is small.
    """
    condition = " AND ".join(f"{name} <=> _wanted_{name}" for name in keys.columns)
    return df.join(
        keys.toDF(*[f"_wanted_{name}" for name in keys.columns]), expr(condition), how
    )


def can_broadcast(key_count: int) -> bool:
    """Return whether ``key_count`` keys can be broadcast directly on any cluster."""
    return key_count <= _MAX_BROADCAST_KEYS


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible null-safe matches of ``keys`` and definite non-matches.

    Rows with equal keys stay together. The false positive rate is a few percent, and rises once ``keys``
    exceeds six million rows. ``keys`` is read repeatedly, so it should be cheap to read. It is counted
    eagerly unless ``key_count`` (its row count or an upper bound) is given. The split is exact when
    ``can_broadcast(key_count)`` is true.
    """
    key_count = keys.count() if key_count is None else key_count
    if can_broadcast(key_count):
        return null_safe_semi_join(df, broadcast(keys)), null_safe_semi_join(
            df, broadcast(keys), "anti"
        )
    word_count = min(key_count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = expr(f"shiftrightunsigned({_KEY_HASH}, 18) % {word_count}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_KEY_HASH}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    key_hash = _hash_join_key(keys.columns, df, keys)
    bloom_filter = (
        keys.withColumn(_KEY_HASH, key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    probed = df.withColumn(_KEY_HASH, key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = mask.bitwiseAND(coalesce("_bits", lit(0))) == mask
    temp_cols = (_KEY_HASH, "_word", "_bits")
    return probed.filter(might_match).drop(*temp_cols), probed.filter(
        ~might_match
    ).drop(*temp_cols)


def _hash_join_key(
    key_cols: Sequence[str], left: DataFrame, right: DataFrame
) -> Column:
    """Hash the join key consistently for both sides.

    Columns whose types differ are cast to string, because equal numbers of different widths hash differently.
    """
    same_type_cols = {name for name, _ in set(left.dtypes) & set(right.dtypes)}
    return expr(
        f"xxhash64({', '.join(name if name in same_type_cols else f'string({name})' for name in key_cols)})"
    )


def flag_matching(
    df: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Set the boolean column ``flag_col`` to whether each row's key exists in ``other``."""
    flagged_keys = other.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df.drop(flag_col), flagged_keys, on).withColumn(
        flag_col, isnotnull(flag_col)
    )


def as_of_self_join(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    wants: str,
    offers: str,
    block_bits: int = 16,
) -> DataFrame:
    """For each row, find the ``nearest`` earlier position whose ``offers`` value equals the row's ``wants`` value.

    ``position_col`` is an integer column that is unique within ``group_cols``. Unmatched rows are dropped.
    To avoid generating row pairs or sorting a whole group in one task, positions are split into blocks of
    ``2 ** block_bits``. Each row searches its own block first, then falls back to the latest match in
    earlier blocks, taken from a per-block aggregate.
    """
    # The join below implies these filters for one side. Applying them to both lets the sides share one scan.
    for name in (*group_cols, position_col):
        df = df.filter(isnotnull(name))
    probe = struct(col(wants).alias("_value"), lit(None).alias("_offer"))
    candidate = struct(col(offers).alias("_value"), col(position_col).alias("_offer"))
    events = df.select(
        *group_cols,
        position_col,
        shiftright(position_col, block_bits).alias("_block"),
        inline(array(probe, candidate)),
    ).filter(isnotnull("_value"))
    block_key = [*group_cols, "_value", "_block"]
    is_probe = isnull("_offer")
    preceding_frame = (Window.unboundedPreceding, -1)

    # A probe sorts before the candidate at the same position, so a row cannot match itself.
    row_window = (
        Window.partitionBy(*block_key)
        .orderBy(position_col, "_offer")
        .rowsBetween(*preceding_frame)
    )
    in_block = events.withColumn("_near", F.max("_offer").over(row_window)).filter(
        is_probe
    )

    block_window = (
        Window.partitionBy(*group_cols, "_value")
        .orderBy("_block")
        .rowsBetween(*preceding_frame)
    )
    cross_block = (
        events.groupBy(*block_key)
        .agg(F.max("_offer").alias("_highest"), bool_or(is_probe).alias("_probed"))
        .withColumn("_far", F.max("_highest").over(block_window))
        .filter(col("_probed") & isnotnull("_far"))
        .select(*block_key, "_far")
    )
    nearest = coalesce("_near", "_far").alias("nearest")
    return (
        lookup_join(in_block, cross_block, block_key)
        .select(*group_cols, position_col, nearest)
        .filter(isnotnull("nearest"))
    )
