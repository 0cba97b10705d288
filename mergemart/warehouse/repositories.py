"""The repository dimension."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, desc, lit, when

from mergemart.functions.names import (
    is_full_repo_name,
    org_name,
    repo_name,
    fallback_repo_id,
)
from mergemart.functions.times import parse_timestamp
from mergemart.operators.dedup import first_per_key, find_duplicate_keys
from mergemart.operators.joins import lookup_join
from mergemart.operators.upsert import MergePolicy, upsert
from mergemart.sources.store import Store
from mergemart.staging.tracking import DEFAULT_BRANCH
from mergemart.warehouse.loading import LoadCounts, load
from mergemart.warehouse.tables import (
    DIM_REPOSITORIES,
    DIM_REPOSITORIES_BY_ID,
    QUARANTINED_REPO_METADATA,
    QUARANTINED_REPOSITORY_NAMES,
)

# Store property set when the warehouse keys repositories by ID; see ``renames``.
KEYED_BY_ID = "repositories_keyed_by_id"

logger = logging.getLogger(__name__)


class KeyedByIdError(RuntimeError):
    """Raised when a job that keys repositories by name runs on a warehouse keyed by ID."""


def extract_repositories(pull_requests: DataFrame) -> DataFrame:
    """Extract and validate distinct repository names. PR records have no repository ID, so a fallback is used."""
    repo_names = (
        pull_requests.select(col("repo_full_name").alias("full_name"))
        .dropna()
        .distinct()
    )
    return validate_repo_names(repo_names).withColumn(
        "github_repo_id", fallback_repo_id("full_name")
    )


def load_repositories(store: Store, pull_requests: DataFrame) -> LoadCounts:
    """Upsert the repositories referenced by PR records, preserving previously enriched values."""
    _require_keyed_by_name(store)
    policy = MergePolicy(keep_first=("github_repo_id",))
    validated_df = extract_repositories(pull_requests)
    return load(
        store,
        DIM_REPOSITORIES,
        validated_df,
        policy,
        quarantine=QUARANTINED_REPOSITORY_NAMES,
    )


def upsert_repositories_by_name(store: Store, metadata: DataFrame) -> LoadCounts:
    """Upsert repository metadata by name in ingestion order. A known language is never overwritten with null."""
    policy = MergePolicy(order=("ingest_pos",), keep_known=("language", "created_at"))
    return load(
        store,
        DIM_REPOSITORIES,
        validate_repo_names(metadata),
        policy,
        described,
        QUARANTINED_REPO_METADATA,
    )


def upsert_repositories_by_id(store: Store, metadata: DataFrame) -> LoadCounts:
    """Upsert repository metadata by ID in ingestion order. A renamed repository keeps its row and surrogate key."""
    policy = MergePolicy(order=("ingest_pos",), keep_first=("created_at",))
    validated_df = validate_repo_names(metadata)
    return load(
        store,
        DIM_REPOSITORIES_BY_ID,
        validated_df,
        policy,
        described,
        QUARANTINED_REPO_METADATA,
    )


def find_conflicting_names(store: Store) -> DataFrame:
    """Return names shared by multiple IDs, e.g. after a repository is deleted and recreated."""
    return find_duplicate_keys(store.read(DIM_REPOSITORIES_BY_ID), ["full_name"])


def enrich_repositories(store: Store, metadata: DataFrame) -> int:
    """Update existing repositories from their latest metadata (no inserts) and return the number of rows changed."""
    with store.transaction():
        _require_keyed_by_name(store)
        latest_metadata = first_per_key(metadata, ["full_name"], [desc("ingest_pos")])
        matched_df = latest_metadata.join(
            store.read(DIM_REPOSITORIES).select("full_name"), "full_name"
        )
        enriched_count = upsert(store, DIM_REPOSITORIES, described(matched_df))
    logger.info("%s: %d rows enriched", DIM_REPOSITORIES.name, enriched_count)
    return enriched_count


def stable_repo_name() -> Column:
    """Build the join key used when loading by ID: ``<id>/``, or ``<id>/<full name>`` for a placeholder repository."""
    return concat("github_repo_id", lit("/"), coalesce("stand_in_for", lit("")))


def get_repository_keys(store: Store) -> DataFrame:
    """Return the lookup table that loads use to resolve ``repo_full_name`` to ``repo_key``."""
    join_key = (
        stable_repo_name() if store.get_property(KEYED_BY_ID) else col("full_name")
    )
    return store.read(DIM_REPOSITORIES).select(
        join_key.alias("repo_full_name"), "repo_key"
    )


def with_repo_key(store: Store, df: DataFrame) -> DataFrame:
    """Add ``repo_key`` by looking up ``repo_full_name`` in the dimension; null if there is no match."""
    return lookup_join(df, get_repository_keys(store), ["repo_full_name"])


def validate_repo_names(df: DataFrame) -> DataFrame:
    """Split ``full_name`` into ``org_name`` and ``repo_name``, and set a rejection ``reason`` if it is malformed."""
    return df.withColumns(
        {
            "org_name": org_name("full_name"),
            "repo_name": repo_name("full_name"),
            "reason": when(~is_full_repo_name("full_name"), "name_without_slash"),
        }
    )


def described(metadata: DataFrame) -> DataFrame:
    """Conform repository metadata to the dimension: fill defaults, parse timestamps and set ``is_enriched``."""
    return metadata.withColumns(
        {
            "default_branch": coalesce("default_branch", lit(DEFAULT_BRANCH)),
            "is_private": coalesce("is_private", lit(False)),
            "created_at": parse_timestamp(col("created_at")),
            "updated_at": parse_timestamp(col("updated_at")),
            "is_enriched": lit(True),
        }
    )


def _require_keyed_by_name(store: Store) -> None:
    if store.get_property(KEYED_BY_ID):
        raise KeyedByIdError(
            f"{store.root} tells repositories apart by id; load it with reload-by-id"
        )
