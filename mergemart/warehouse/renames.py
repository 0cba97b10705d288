"""Identify repositories by GitHub ID so that they keep their identity across renames.

Each name resolves to the ID in its latest metadata record. A name with no metadata is a separate repository.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, expr, isnull, max_by, when

from mergemart.functions.names import is_full_repo_name, fallback_repo_id
from mergemart.operators.dedup import first_per_key
from mergemart.operators.joins import null_safe_semi_join, lookup_join
from mergemart.operators.upsert import MergePolicy, upsert
from mergemart.sources.store import Store
from mergemart.warehouse.loading import update_quarantine
from mergemart.warehouse.repositories import (
    KEYED_BY_ID,
    described,
    stable_repo_name,
    extract_repositories,
    validate_repo_names,
)
from mergemart.warehouse.tables import (
    DIM_REPOSITORIES_RENAME_AWARE,
    QUARANTINED_REPOSITORY_NAMES,
)


def with_stable_repo_names(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Replace each valid ``repo_full_name`` with its repository's ``stable_repo_name``."""
    resolved_name = when(
        is_full_repo_name("repo_full_name"), stable_repo_name()
    ).otherwise(col("repo_full_name"))
    return (
        _with_repo_identity(df, metadata)
        .withColumn("repo_full_name", resolved_name)
        .select(df.columns)
    )


def load_repositories_by_id(
    store: Store, raw_pull_requests: DataFrame, metadata: DataFrame
) -> None:
    """Sync the dimension to the repositories that have PRs, with their current names and distinct name counts."""
    table = DIM_REPOSITORIES_RENAME_AWARE
    with store.transaction():
        if not store.get_property(KEYED_BY_ID):
            store.clear(table)
            store.set_property(KEYED_BY_ID, True)
        source_repos = store.hold(extract_repositories(raw_pull_requests))
        valid_names = source_repos.filter(isnull("reason")).select(
            col("full_name").alias("repo_full_name")
        )
        name_counts = (
            _with_repo_identity(valid_names, metadata)
            .groupBy(*table.key)
            .agg(count("*").alias("name_count"))
        )
        latest_metadata = first_per_key(
            metadata.filter(is_full_repo_name("full_name")),
            ["github_repo_id"],
            [desc("ingest_pos")],
        )
        has_metadata = isnull("stand_in_for")
        joined_df = name_counts.join(
            latest_metadata.withColumnRenamed("github_repo_id", "id"),
            has_metadata & expr("github_repo_id = id"),
            "left",
        )
        enriched_df = described(joined_df).withColumns(
            {
                "full_name": coalesce("stand_in_for", "full_name"),
                "is_enriched": has_metadata,
            }
        )
        batch = store.hold(validate_repo_names(enriched_df))
        # Delete rows missing from the batch, such as a placeholder whose name now has metadata.
        stale_keys = null_safe_semi_join(
            store.read(table), batch.select(*table.key), "anti"
        ).select(*table.key)
        batch = batch.unionByName(stale_keys, allowMissingColumns=True)
        store.together(
            lambda: upsert(
                store, table, batch, MergePolicy(delete_where="name_count IS NULL")
            ),
            lambda: update_quarantine(
                store, QUARANTINED_REPOSITORY_NAMES, source_repos
            ),
        )


def _with_repo_identity(df: DataFrame, metadata: DataFrame) -> DataFrame:
    repo_ids = metadata.groupBy(col("full_name").alias("repo_full_name")).agg(
        max_by("github_repo_id", "ingest_pos").alias("github_repo_id")
    )
    identity_cols = {
        "github_repo_id": coalesce(
            "github_repo_id", fallback_repo_id("repo_full_name")
        ),
        "stand_in_for": when(isnull("github_repo_id"), col("repo_full_name")),
    }
    return lookup_join(df, repo_ids, ["repo_full_name"]).withColumns(identity_cols)
