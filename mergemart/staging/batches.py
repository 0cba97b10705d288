"""Watermarks for incremental loads, and helpers that split landed data into batches covering every row."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from mergemart.sources.landing import Landing
from mergemart.sources.store import Store
from mergemart.sources.tables import Table

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A run's inclusive upper bound on ingest_pos for each source. Omitted sources have no upper bound.
type Cut = Mapping[Table, int]


def get_watermark(store: Store, source: Table) -> int | None:
    """Return the last ``ingest_pos`` consumed from the landing table ``source``, or ``None`` before the first load."""
    return store.get_property(f"taken_through.{source.name}")


def set_watermark(store: Store, source: Table, watermark: int | None) -> None:
    """Store the watermark. Inside a transaction, it is committed atomically with the tables."""
    store.set_property(f"taken_through.{source.name}", watermark)


def consume_new_rows(
    store: Store,
    landing: Landing,
    sources: Sequence[Table],
    upper_bounds: Cut | None = None,
) -> dict[Table, DataFrame]:
    """Return each source's rows past its watermark, or an empty dict if no source has new rows.

    Advances the watermarks in the open transaction.
    """
    pending_dfs = {
        source: _read_pending_rows(
            store, landing, source, (upper_bounds or {}).get(source)
        )
        for source in sources
    }
    watermarks = store.together(
        *[partial(last_position, rows) for rows in pending_dfs.values()]
    )
    for source, watermark in zip(sources, watermarks, strict=True):
        if watermark is not None:
            set_watermark(store, source, watermark)
    return pending_dfs if any(watermark is not None for watermark in watermarks) else {}


def plan_run_boundaries(
    store: Store, landing: Landing, sources: Sequence[Table], run_count: int
) -> list[Cut]:
    """Return the upper bounds that split all pending rows into ``run_count`` runs of roughly equal size."""
    pending_dfs = [
        _read_pending_rows(store, landing, source, None) for source in sources
    ]
    source_bounds = store.together(
        *[partial(_compute_batch_boundaries, rows, run_count) for rows in pending_dfs]
    )
    return [
        {
            source: bounds[run]
            for source, bounds in zip(sources, source_bounds)
            if run < len(bounds)
        }
        for run in range(run_count)
    ]


def last_position(rows: DataFrame) -> int | None:
    """Return the maximum ``ingest_pos``, or ``None`` if there are no rows."""
    return rows.agg(F.max("ingest_pos")).first()[0]


def get_latest_extraction_time(rows: DataFrame) -> datetime | None:
    """Return the latest ``extracted_at``, or ``None`` if there are no rows."""
    (micros,) = rows.agg(unix_micros(F.max("extracted_at"))).first()
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def split_by_extraction_time(
    rows: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those extracted before ``cutoff`` and those extracted at or after it."""
    is_before_cutoff = col("extracted_at") < lit(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def split_by_ingest_position(rows: DataFrame, batch_count: int) -> list[DataFrame]:
    """Split ``rows`` into consecutive ``ingest_pos`` ranges with roughly equal row counts."""
    boundaries = [None, *_compute_batch_boundaries(rows, batch_count), None]
    return [
        _filter_position_range(rows, lower_bound, upper_bound)
        for lower_bound, upper_bound in pairwise(boundaries)
    ]


def _read_pending_rows(
    store: Store, landing: Landing, source: Table, upper_bound: int | None
) -> DataFrame:
    return _filter_position_range(
        landing.read(source), get_watermark(store, source), upper_bound
    )


def _compute_batch_boundaries(rows: DataFrame, batch_count: int) -> list[int]:
    quantiles = [i / batch_count for i in range(1, batch_count)]
    if not quantiles:
        return []
    return rows.agg(percentile_approx("ingest_pos", quantiles, 100)).first()[0] or []


def _filter_position_range(
    rows: DataFrame, lower_bound: int | None, upper_bound: int | None
) -> DataFrame:
    if lower_bound is not None:
        rows = rows.filter(col("ingest_pos") > lower_bound)
    if upper_bound is not None:
        rows = rows.filter(col("ingest_pos") <= upper_bound)
    return rows
