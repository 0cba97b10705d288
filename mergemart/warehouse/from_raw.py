"""Load part of the star schema from raw records."""

from pyspark.sql import DataFrame

from mergemart.cleaning.pull_requests import clean_pull_requests, flag_reviewed
from mergemart.cleaning.reviews import get_latest_reviews
from mergemart.cleaning.tables import (
    CLEAN_PULL_REQUESTS,
    CLEAN_REVIEWS,
    rebuild_clean_tables,
)
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.warehouse.dates import load_calendar
from mergemart.warehouse.loading import LoadCounts
from mergemart.warehouse.pull_request_facts import load_pull_request_facts
from mergemart.warehouse.repositories import load_repositories
from mergemart.warehouse.review_facts import load_review_facts
from mergemart.warehouse.tables import DIM_DATE, DIM_REPOSITORIES, DIM_USERS
from mergemart.warehouse.users import load_users


def load_dimensions(
    store: Store, raw_pull_requests: DataFrame, raw_reviews: DataFrame
) -> dict[Table, LoadCounts]:
    """Upsert the date, repository and user dimensions concurrently."""
    counts = store.together(
        lambda: load_calendar(store),
        lambda: load_repositories(store, raw_pull_requests),
        lambda: load_users(store, raw_pull_requests, raw_reviews),
    )
    return dict(zip((DIM_DATE, DIM_REPOSITORIES, DIM_USERS), counts, strict=True))


def load_pull_requests(
    store: Store, raw_pull_requests: DataFrame, raw_reviews: DataFrame
) -> None:
    """Upsert the dimensions and then the PR facts, in one transaction."""
    with store.transaction():
        load_dimensions(store, raw_pull_requests, raw_reviews)
        pull_requests = flag_reviewed(
            clean_pull_requests(raw_pull_requests), get_latest_reviews(raw_reviews)
        )
        load_pull_request_facts(store, pull_requests)


def load_pull_requests_and_reviews(
    store: Store, raw_pull_requests: DataFrame, raw_reviews: DataFrame
) -> None:
    """Clean PRs and reviews once and upsert the dimensions and both fact tables, in one transaction."""
    with store.transaction():
        store.together(
            lambda: load_dimensions(store, raw_pull_requests, raw_reviews),
            lambda: rebuild_clean_tables(store, raw_pull_requests, raw_reviews),
        )
        load_pull_request_facts(store, store.read(CLEAN_PULL_REQUESTS))
        load_review_facts(store, store.read(CLEAN_REVIEWS))
