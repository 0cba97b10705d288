"""Load the full history of raw records into the star schema."""

from pyspark.sql import DataFrame

from mergemart.cleaning.pull_requests import parse_pull_request_records
from mergemart.cleaning.reviews import review_records
from mergemart.cleaning.tables import (
    CLEAN_PULL_REQUESTS,
    CLEAN_REVIEWS,
    rebuild_clean_tables,
)
from mergemart.plans.incremental_load import FLAT_INPUTS
from mergemart.quality.constraints import enforce_constraints
from mergemart.quality.validation import ValidationError, validate_clean_rows
from mergemart.sources.landing import (
    RAW_PULL_REQUESTS,
    RAW_REVIEWS,
    REPO_METADATA,
    Landing,
)
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.staging.batches import last_position, set_watermark
from mergemart.staging.loads import LOADED_THROUGH
from mergemart.warehouse import tables
from mergemart.warehouse.daily_metrics import load_daily_activity
from mergemart.warehouse.dates import load_calendar
from mergemart.warehouse.from_raw import load_dimensions
from mergemart.warehouse.increments import upsert_source_records
from mergemart.warehouse.loading import LoadCounts
from mergemart.warehouse.pull_request_facts import load_pull_request_facts
from mergemart.warehouse.renames import load_repositories_by_id, with_stable_repo_names
from mergemart.warehouse.repositories import KEYED_BY_ID
from mergemart.warehouse.review_facts import load_review_facts
from mergemart.warehouse.users import load_users

_FACTS_AND_QUARANTINES = (
    tables.FACT_PULL_REQUESTS,
    tables.FACT_REVIEWS,
    tables.FACT_DAILY_REPO_METRICS,
    tables.QUARANTINED_REPOSITORY_NAMES,
    tables.QUARANTINED_PULL_REQUESTS,
    tables.QUARANTINED_REVIEWS,
)


def full_reload(
    store: Store, landing: Landing, validation: str = "skip"
) -> dict[Table, LoadCounts]:
    """Truncate the fact and dimension tables, except the calendar, and reload them from all raw records.

    The nightly job and the streams resume from this point, and the next payload load reprocesses all
    staged data. Raises ``MissingTablesError`` if the warehouse has not been created.
    """
    with store.transaction():
        _reset_facts(store, tables.DIM_REPOSITORIES, tables.DIM_USERS)
        store.set_property(KEYED_BY_ID, False)
        pull_requests = landing.pull_requests()
        reviews = landing.reviews()
        return store.together(
            lambda: load_history(store, pull_requests, reviews, validation),
            lambda: upsert_source_records(
                store,
                parse_pull_request_records(pull_requests),
                review_records(reviews),
            ),
            lambda: set_watermark(
                store, RAW_PULL_REQUESTS, last_position(pull_requests)
            ),
            lambda: set_watermark(store, RAW_REVIEWS, last_position(reviews)),
        )[0]


def reload_by_repository_id(store: Store, landing: Landing) -> dict[Table, LoadCounts]:
    """Reload the facts by repository ID, so all facts of a renamed repository share one dimension row and key.

    Jobs keyed by repository name reject the resulting warehouse until ``full_reload`` resets it.
    """
    with store.transaction():
        _reset_facts(store)
        pull_requests = landing.pull_requests()
        reviews = landing.reviews()
        metadata = landing.read(REPO_METADATA)
        renamed_inputs = [
            with_stable_repo_names(df, metadata) for df in (pull_requests, reviews)
        ]
        store.together(
            lambda: load_calendar(store),
            lambda: load_users(store, pull_requests, reviews),
            lambda: load_repositories_by_id(store, pull_requests, metadata),
            lambda: rebuild_clean_tables(store, *renamed_inputs),
        )
        return _load_facts(store)


def load_history(
    store: Store,
    raw_pull_requests: DataFrame,
    raw_reviews: DataFrame,
    validation: str = "skip",
) -> dict[Table, LoadCounts]:
    """Clean all raw records, upsert every table of the star schema, and return the load counts per table.

    Rows that violate a fact table's constraints are quarantined. With ``validation="report"``, the clean
    tables are also validated before any facts are loaded. With ``"fail"``, any validation failure, rejected
    row, or constraint violation in a stored row rolls back the whole job. Watermarks are not updated.
    """
    with store.transaction():
        store.require(*tables.STAR_TABLES)
        inputs = raw_pull_requests, raw_reviews
        counts, _ = store.together(
            lambda: load_dimensions(store, *inputs),
            lambda: rebuild_clean_tables(store, *inputs),
        )
        validate_clean_rows(
            store,
            store.read(CLEAN_PULL_REQUESTS),
            store.read(CLEAN_REVIEWS),
            validation,
        )
        counts |= _load_facts(store)
        if validation == "fail":
            for table, table_counts in counts.items():
                if table_counts.skipped:
                    raise ValidationError(table, {"unloadable": table_counts.skipped})
            enforce_constraints(store)
    return counts


def _reset_facts(store: Store, *dimensions: Table) -> None:
    """Truncate the fact, quarantine and state tables and the given ``dimensions``, and reset each feed's watermark."""
    store.require(*tables.STAR_TABLES)
    store.clear(*_FACTS_AND_QUARANTINES, *tables.STATE_TABLES, *dimensions)
    store.set_property(LOADED_THROUGH, 0)
    for source in FLAT_INPUTS:
        set_watermark(store, source, None)


def _load_facts(store: Store) -> dict[Table, LoadCounts]:
    """Load PR facts before review facts, which need the PR key. Daily metrics need neither and load concurrently."""
    pull_requests = store.read(CLEAN_PULL_REQUESTS)
    event_counts, daily_counts = store.together(
        lambda: {
            tables.FACT_PULL_REQUESTS: load_pull_request_facts(store, pull_requests),
            tables.FACT_REVIEWS: load_review_facts(store, store.read(CLEAN_REVIEWS)),
        },
        lambda: {
            tables.FACT_DAILY_REPO_METRICS: load_daily_activity(store, pull_requests)
        },
    )
    return event_counts | daily_counts
