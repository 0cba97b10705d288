"""Cube aggregations with all subtotals and the grand total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, grouping, when

ALL = "ALL"


def with_subtotals(df: DataFrame, *aggregates: Column, **dimensions: str) -> DataFrame:
    """Aggregate over every combination of the ``dimensions``, given as ``label="column"``.

    ``level`` concatenates the labels of a row's grouping dimensions, or is ``total`` for the grand total.
    Rolled-up dimensions are set to ``ALL``. Each input row is processed once per level, so pre-aggregate ``df``.
    """
    columns = list(dimensions.values())
    labels = concat_ws(
        "_", *[when(grouping(name) == 0, label) for label, name in dimensions.items()]
    )
    level = when(labels == "", "total").otherwise(labels).alias("level")
    totals = df.cube(*columns).agg(level, *aggregates).fillna(ALL, subset=columns)
    return totals.select("level", *[name for name in totals.columns if name != "level"])
