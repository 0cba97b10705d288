"""The user dimension: everyone who has opened or reviewed a pull request."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from mergemart.operators.dedup import fold, find_duplicate_keys
from mergemart.operators.joins import lookup_join
from mergemart.operators.upsert import MergePolicy, upsert
from mergemart.sources.store import Store
from mergemart.warehouse.loading import LoadCounts, load
from mergemart.warehouse.tables import DIM_USERS, QUARANTINED_USER_PROFILES

logger = logging.getLogger(__name__)

# Valid GitHub account types.
USER_TYPES = ("User", "Bot", "Organization")

# Sort authors before review-only users, then by ingestion order.
LOGIN_OCCURRENCE_ORDER = ("only_reviews", "ingest_pos")


def extract_logins(raw_pull_requests: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Return the first occurrence of each login, with a rejection ``reason`` if that occurrence has no user ID."""
    authors = raw_pull_requests.selectExpr(
        "author_login AS login", "author_id AS id", "ingest_pos AS author_pos"
    )
    reviewers = raw_reviews.selectExpr(
        "reviewer_login AS login", "reviewer_id AS id", "ingest_pos AS reviewer_pos"
    )
    is_author = F.min("author_pos").isNotNull()
    user_id = when(is_author, min_by("id", "author_pos")).otherwise(
        min_by("id", "reviewer_pos")
    )
    return (
        authors.unionByName(reviewers, allowMissingColumns=True)
        .filter(isnotnull("login"))
        .groupBy("login")
        .agg(
            user_id.alias("github_user_id"),
            (~is_author).alias("only_reviews"),
            coalesce(F.min("author_pos"), F.min("reviewer_pos")).alias("ingest_pos"),
            when(user_id.isNull(), "id_missing").alias("reason"),
        )
    )


def load_users(
    store: Store, raw_pull_requests: DataFrame, raw_reviews: DataFrame
) -> LoadCounts:
    """Upsert authors and reviewers by ID. If an ID has multiple logins, keep the last in ``LOGIN_OCCURRENCE_ORDER``."""
    now = current_timestamp()
    return load(
        store,
        DIM_USERS,
        extract_logins(raw_pull_requests, raw_reviews),
        MergePolicy(
            order=LOGIN_OCCURRENCE_ORDER,
            keep_first=("first_seen_at",),
            stamps=("updated_at",),
        ),
        prepare=lambda users: users.withColumns(
            {"first_seen_at": now, "updated_at": now}
        ),
    )


def upsert_user_profiles(store: Store, profiles: DataFrame) -> LoadCounts:
    """Upsert profiles in ingestion order, applying login changes. Nulls never overwrite a display name or avatar."""
    extracted_at = col("extracted_at")
    derived_cols = {
        "user_type": coalesce("user_type", lit(DIM_USERS.defaults["user_type"])),
        "first_seen_at": extracted_at,
        "updated_at": extracted_at,
        "is_enriched": lit(True),
    }
    return load(
        store,
        DIM_USERS,
        profiles.withColumn(
            "reason", when(~col("user_type").isin(*USER_TYPES), "user_type_invalid")
        ),
        MergePolicy(
            order=("ingest_pos",),
            keep_first=("first_seen_at",),
            keep_known=("display_name", "avatar_url"),
        ),
        prepare=lambda users: users.withColumns(derived_cols),
        quarantine=QUARANTINED_USER_PROFILES,
    )


def enrich_users(store: Store, profiles: DataFrame) -> int:
    """Update display names, avatars and account types from profiles and return the number of users changed.

    Never inserts users or changes logins. Account types not in ``USER_TYPES`` are ignored.
    """
    profile_cols = ("display_name", "avatar_url", "user_type")
    valid_type = when(col("user_type").isin(*USER_TYPES), col("user_type"))
    profile_history = profiles.withColumn("user_type", valid_type).select(
        "github_user_id", "ingest_pos", *profile_cols
    )
    latest_profiles = fold(
        profile_history, DIM_USERS.key, ["ingest_pos"], keep_known=profile_cols
    ).withColumn("is_enriched", lit(True))
    with store.transaction():
        matched_df = latest_profiles.join(
            store.read(DIM_USERS).select("github_user_id"), "github_user_id"
        )
        enriched_count = upsert(
            store, DIM_USERS, matched_df, MergePolicy(keep_known=profile_cols)
        )
    logger.info("%s: %d rows enriched", DIM_USERS.name, enriched_count)
    return enriched_count


def find_conflicting_logins(store: Store) -> DataFrame:
    """Return logins shared by multiple IDs, e.g. after a released login is claimed by another user."""
    return find_duplicate_keys(store.read(DIM_USERS), ["login"])


def get_user_keys_by_login(
    store: Store, logins: DataFrame | None = None, login_count: int | None = None
) -> DataFrame:
    """Return one ``(login, user_key)`` row per login, using the most recently updated user if it is shared.

    If ``logins`` is given (duplicates are allowed), most other users are filtered out.
    See ``split_by_bloom_filter``, which receives ``login_count``.
    """
    users = store.read(
        DIM_USERS,
        near=None if logins is None else logins.toDF("login"),
        count=login_count,
    )
    latest_user = F.max(struct("updated_at", "github_user_id", "user_key"))
    return users.groupBy("login").agg(latest_user["user_key"].alias("user_key"))


def with_user_key(df: DataFrame, users: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_key`` by looking up ``<role>_login`` in ``users``; null if there is no match."""
    user_keys = users.select(
        col("login").alias(f"{role}_login"), col("user_key").alias(f"{role}_key")
    )
    return lookup_join(df, user_keys, [f"{role}_login"])


def bot_ids(profiles: DataFrame, output_col: str) -> DataFrame:
    """Return the IDs of users whose latest profile marks them as bots, in a column named ``output_col``."""
    is_bot = max_by(col("user_type") == "Bot", "ingest_pos").alias("is_bot")
    return (
        profiles.groupBy(col("github_user_id").alias(output_col))
        .agg(is_bot)
        .filter("is_bot")
        .select(output_col)
    )
