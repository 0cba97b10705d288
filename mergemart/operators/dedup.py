"""Deduplicate and merge rows by key, using an ordering derived from the data."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, expr, row_number


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a new 1-based ``rank`` column.

    Spark also applies the limit map-side, before the shuffle. However skewed a key is,
    at most ``n`` of its rows per input partition reach the task that ranks them.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Unlike ``dropDuplicates``, the choice is deterministic."""
    return top_n_per_key(df, key_cols, order, 1).drop("rank")


def latest_first_order() -> list[Column]:
    """Return the precedence order for ingested records: latest extraction first, then earliest position within it."""
    return [desc("extracted_at"), asc("ingest_pos")]


def fold(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    keep_first: Collection[str] = (),
    keep_known: Collection[str] = (),
) -> DataFrame:
    """Merge each key's rows into one, as if they had been upserted sequentially in ``order``.

    Columns in ``keep_first`` take the first row's value, those in ``keep_known`` the last non-null
    value, and all others the last row's value. With multiple ``order`` columns, none may be null;
    with a single one, rows where it is null are ignored. This is a plain aggregation, so it benefits
    from map-side partial aggregation.
    """
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    value_types = {
        name: sql_type for name, sql_type in df.dtypes if name not in key_cols
    }
    first_cols = [name for name in value_types if name in keep_first]
    last_non_null_cols = [
        name for name in value_types if name in keep_known and name not in first_cols
    ]
    last_cols = [
        name for name in value_types if name not in first_cols + last_non_null_cols
    ]

    agg_exprs = [
        f"max_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in last_non_null_cols
    ]
    select_exprs = {name: name for name in value_types}
    for agg_func, cols in (("min_by", first_cols), ("max_by", last_cols)):
        if cols and "string" in value_types.values():
            # String columns prevent hash aggregation. Sort-based aggregation is twice as fast on a single struct.
            agg_exprs.append(
                f"{agg_func}(struct({', '.join(cols)}), {sort_key}) AS _{agg_func}"
            )
            select_exprs |= {name: f"_{agg_func}.{name}" for name in cols}
        else:
            agg_exprs += [f"{agg_func}({name}, {sort_key}) AS {name}" for name in cols]
    return (
        df.groupBy(*key_cols)
        .agg(*map(expr, agg_exprs))
        .selectExpr(*key_cols, *select_exprs.values())
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, with their row ``count``."""
    return df.groupBy(*key_cols).count().filter(col("count") > 1)
