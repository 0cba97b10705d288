"""Reporting views: each fact table with the attributes of its dimensions."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mergemart.operators.joins import lookup_join
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.warehouse.tables import (
    DIM_DATE,
    DIM_REPOSITORIES,
    DIM_USERS,
    FACT_DAILY_REPO_METRICS,
    FACT_PULL_REQUESTS,
    FACT_REVIEWS,
)

DATE_ATTRIBUTES = (
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "week_of_year",
    "day_name",
)


class DimensionJoin(NamedTuple):
    """A fact-to-dimension join on ``foreign_key``; ``attributes`` maps view columns to dimension columns."""

    dimension: Table
    foreign_key: str
    attributes: Mapping[str, str]

    def targets(self, store: Store) -> DataFrame:
        """Read the dimension's key and attributes, aliased to the view's column names."""
        dim_key = self.dimension.surrogate_key or self.dimension.key[0]
        column_mapping = {self.foreign_key: dim_key, **self.attributes}
        return store.read(self.dimension).select(
            *[col(source).alias(name) for name, source in column_mapping.items()]
        )


class View(NamedTuple):
    """A fact table left-joined to its dimensions, so that no fact row is dropped or duplicated."""

    name: str
    fact: Table
    links: tuple[DimensionJoin, ...]

    def read(self, store: Store, *columns: str) -> DataFrame:
        """Read the given ``columns`` of the view, or all columns if none are given.

        Spark does not know that a stored dimension's key is unique, so it cannot eliminate a join
        whose columns are unused. Passing ``columns`` skips those joins.
        """
        df = store.read(self.fact)
        columns = columns or (
            *self.fact.columns,
            *[name for dim_join in self.links for name in dim_join.attributes],
        )
        for dim_join in self.links:
            if any(name in dim_join.attributes for name in columns):
                df = lookup_join(df, dim_join.targets(store), [dim_join.foreign_key])
        return df.select(*columns)

    def create(self, store: Store, prefix: str = "") -> DataFrame:
        """Create or replace this view as a temporary view in the Spark session; see ``create_views``."""
        _register_auto_refresh_view(store, prefix + self.name, self.read)
        return store.spark.table(prefix + self.name)


def _register_auto_refresh_view(
    store: Store, view_name: str, read_fn: Callable[[Store], DataFrame]
) -> None:
    store.follow(
        view_name,
        lambda committed_store: read_fn(committed_store).createOrReplaceTempView(
            view_name
        ),
    )


def _build_user_join(role: str) -> DimensionJoin:
    attributes = {
        f"{role}_user_id": "github_user_id",
        f"{role}_login": "login",
        f"{role}_name": "display_name",
    }
    return DimensionJoin(DIM_USERS, f"{role}_key", attributes)


_REPOSITORY_JOIN = DimensionJoin(
    DIM_REPOSITORIES,
    "repo_key",
    {"repo_full_name": "full_name", "repo_name": "repo_name", "org_name": "org_name"},
)
_DATE_JOIN = DimensionJoin(
    DIM_DATE, "date_key", {name: name for name in (*DATE_ATTRIBUTES, "is_weekend")}
)

VW_PULL_REQUESTS = View(
    "vw_pull_requests",
    FACT_PULL_REQUESTS,
    (_REPOSITORY_JOIN, _build_user_join("author"), _DATE_JOIN),
)
VW_REVIEWS = View(
    "vw_reviews",
    FACT_REVIEWS,
    (_REPOSITORY_JOIN, _build_user_join("reviewer"), _DATE_JOIN),
)
VW_DAILY_METRICS = View(
    "vw_daily_metrics", FACT_DAILY_REPO_METRICS, (_REPOSITORY_JOIN, _DATE_JOIN)
)
VIEWS = (VW_PULL_REQUESTS, VW_REVIEWS, VW_DAILY_METRICS)


def create_views(store: Store, prefix: str = "") -> None:
    """Register the three reporting views and their six underlying tables as temporary views for ``spark.sql``.

    The views refresh whenever this application commits a load. After a load by another application, call
    ``store.refresh()`` and then this function again. Use ``prefix`` to avoid name collisions between warehouses.
    """
    for table in (
        DIM_DATE,
        DIM_REPOSITORIES,
        DIM_USERS,
        *[view.fact for view in VIEWS],
    ):
        _register_auto_refresh_view(
            store, prefix + table.name, partial(Store.read, table=table)
        )
    for view in VIEWS:
        view.create(store, prefix)
