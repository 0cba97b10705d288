"""Compute exact medians of non-negative integers without collecting a group's values in one task.

Spark's ``median`` keeps every distinct value of a group in one task's memory. Here, the first pass
builds a histogram and finds the buckets that contain the middle ranks; the second counts each
distinct value within only those buckets. Buckets are 4% wide, so a histogram has at most about a
thousand of them. Bucket width, not group size, bounds the number of values ranked in the second pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    floor,
    inline,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

from mergemart.operators.joins import lookup_join

_BUCKETS_PER_DOUBLING = 16


def histogram_bucket(value_col: str) -> Column:
    """Return the log-scale histogram bucket of a non-negative integer column, aliased as ``bucket``."""
    return floor(log2(col(value_col) + 1.0) * _BUCKETS_PER_DOUBLING).alias("bucket")


def find_median_cells(histograms: DataFrame) -> DataFrame:
    """Return one row per histogram cell whose bucket contains a middle rank.

    Each input row has the ``total`` number of values and ``cells``, a sorted array of structs whose
    first fields are ``bucket`` and ``count``; a bucket may have several cells. The result replaces the
    array with the cell's fields (except ``count``) and adds the number of values ``below`` the median buckets.
    """
    total = col("total")

    def update_median_bounds(acc: Column, cell: Column) -> Column:
        running_count = acc["seen"]
        low = when(running_count * 2 < total, cell["bucket"]).otherwise(acc["low"])
        high = when(running_count * 2 <= total, cell["bucket"]).otherwise(acc["high"])
        return struct(
            (running_count + cell["count"]).alias("seen"),
            low.alias("low"),
            high.alias("high"),
        )

    def add_if_below(acc: Column, cell: Column) -> Column:
        return when(cell["bucket"] < col("middle.low"), acc + cell["count"]).otherwise(
            acc
        )

    zero = lit(0).cast("bigint")
    initial_state = struct(zero.alias("seen"), zero.alias("low"), zero.alias("high"))
    median_cells = F.filter(
        "cells",
        lambda cell: cell["bucket"].between(col("middle.low"), col("middle.high")),
    )
    return (
        histograms.withColumn(
            "middle", aggregate("cells", initial_state, update_median_bounds)
        )
        .withColumn("below", aggregate("cells", zero, add_if_below))
        .select("*", inline(median_cells))
        .drop("cells", "middle", "count")
    )


def median_from_buckets(
    candidates: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``median`` per key from the rows in its median buckets, which must include ``total`` and ``below``."""
    total, count = col("total"), col("count")
    running_count = col("below") + F.sum(count).over(
        Window.partitionBy(*key_cols).orderBy(value_col)
    )
    is_middle = (col("rank") * 2 >= total) & ((col("rank") - count) * 2 <= total)
    ranked = (
        candidates.groupBy(*dict.fromkeys([*key_cols, "total", "below", value_col]))
        .count()
        .withColumn("rank", running_count)
    )
    return (
        ranked.filter(is_middle).groupBy(*key_cols).agg(avg(value_col).alias("median"))
    )


def exact_median(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of the non-negative values in ``value_col`` per non-null key. Reads ``df`` twice."""
    values = df.filter(col(value_col) >= 0).select(
        *key_cols, value_col, histogram_bucket(value_col)
    )
    cells = sort_array(collect_list(struct("bucket", "count"))).alias("cells")
    histograms = (
        values.groupBy(*key_cols, "bucket")
        .count()
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("total"), cells)
    )
    return median_from_buckets(
        lookup_join(
            values, find_median_cells(histograms), [*key_cols, "bucket"], "inner"
        ),
        key_cols,
        value_col,
    )
