"""Predefined data quality checks over a directory of landed tables. Checks that write data use a scratch store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mergemart.cleaning.reviews import SUBMITTED_STATES
from mergemart.cleaning.tables import (
    CLEAN_PULL_REQUESTS,
    CLEAN_REVIEWS,
    rebuild_clean_tables,
)
from mergemart.quality import audits, validation
from mergemart.quality.gate import BATCH_OUTCOMES, validate_and_commit_batches
from mergemart.quality.payload_schemas import build_schema_drift_report
from mergemart.sources.landing import (
    GRAPHQL_PR_PAGES,
    GRAPHQL_REVIEW_PAGES,
    PR_PAYLOADS,
    PULL_REQUEST_NATURAL_KEY,
    RAW_PULL_REQUESTS,
    RAW_REVIEWS,
    REVIEW_PAYLOADS,
    Landing,
)
from mergemart.sources.store import Store
from mergemart.staging.graphql import flatten_pull_request_pages, flatten_review_pages
from mergemart.staging.payloads import PULL_REQUEST_FIELDS, REVIEW_FIELDS
from mergemart.warehouse import tables
from mergemart.warehouse.from_raw import load_pull_requests_and_reviews


def raw_pull_request_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return all rule violations in the raw PR records. If ``strict``, any violation fails the job."""
    store = Store.scratch(spark)
    validator = validation.raw_pull_request_validator()
    validator.split(
        store, Landing(spark, data_dir).read_checked(RAW_PULL_REQUESTS), strict
    )
    return validator.violations(store).select(
        "ingest_pos", "rule", *PULL_REQUEST_NATURAL_KEY, "bad_value"
    )


def raw_review_validation(
    spark: SparkSession,
    data_dir: str,
    allowed_states: Sequence[str] = SUBMITTED_STATES,
    strict: bool = False,
) -> DataFrame:
    """Return all rule violations in the raw review records. If ``strict``, any violation fails the job."""
    store = Store.scratch(spark)
    validator = validation.raw_review_validator(allowed_states)
    validator.split(store, Landing(spark, data_dir).read_checked(RAW_REVIEWS), strict)
    return validator.violations(store).select(
        "ingest_pos", "rule", "github_review_id", "bad_value"
    )


def clean_record_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the clean PRs and reviews that violate each rule. If ``strict``, any violation fails the job."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    rebuild_clean_tables(store, landing.pull_requests(), landing.reviews())
    clean_dfs = store.read(CLEAN_PULL_REQUESTS), store.read(CLEAN_REVIEWS)
    validation.validate_clean_rows(store, *clean_dfs, "fail" if strict else "report")
    validators = {
        "pr_clean": validation.clean_pull_request_validator(),
        "review_clean": validation.clean_review_validator(),
    }
    pull_requests, reviews = (
        validator.failure_counts(store.read(validator.table)).withColumn(
            "source", lit(source)
        )
        for source, validator in validators.items()
    )
    return pull_requests.union(reviews).select("source", "rule", "checked", "failed")


def fact_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts and list every clean PR and review that was quarantined, with the reason."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    load_pull_requests_and_reviews(store, landing.pull_requests(), landing.reviews())
    quarantine_tables = {
        tables.FACT_PULL_REQUESTS: tables.QUARANTINED_PULL_REQUESTS,
        tables.FACT_REVIEWS: tables.QUARANTINED_REVIEWS,
    }
    pull_requests, reviews = (
        store.read(quarantine).select(
            lit(target.name).alias("target"),
            "ingest_pos",
            *PULL_REQUEST_NATURAL_KEY,
            "reason"
        )
        for target, quarantine in quarantine_tables.items()
    )
    return pull_requests.union(reviews)


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-or-nothing load outcome of each batch (one per repository and extraction)."""
    store = Store.scratch(spark)
    validate_and_commit_batches(store, Landing(spark, data_dir).pull_requests())
    return store.read(BATCH_OUTCOMES).drop("extract_month")


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids, PR numbers and logins that would violate a unique constraint in the warehouse."""
    landing = Landing(spark, data_dir)
    return audits.find_ambiguous_keys(landing.pull_requests(), landing.reviews())


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean PRs and reviews that reference a missing repository, user, date or PR."""
    landing = Landing(spark, data_dir)
    return audits.count_orphaned_references(landing.pull_requests(), landing.reviews())


def column_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the raw tables' text columns and check their lengths against the staging column limits."""
    landing = Landing(spark, data_dir)
    pull_requests = audits.audit_column_limits(
        landing.pull_requests(), RAW_PULL_REQUESTS
    )
    return pull_requests.union(
        audits.audit_column_limits(landing.reviews(), RAW_REVIEWS)
    )


def duplicate_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new records, previously seen records and dropped duplicates per raw table and extraction."""
    landing = Landing(spark, data_dir)
    pull_requests = audits.count_duplicates_per_extraction(
        landing.pull_requests(), RAW_PULL_REQUESTS
    )
    return pull_requests.union(
        audits.count_duplicates_per_extraction(landing.reviews(), RAW_REVIEWS)
    )


def payload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types found in landed payloads, classified as valid, mistyped, unknown or unreadable."""
    landing = Landing(spark, data_dir)
    pull_requests, reviews = (
        build_schema_drift_report(landing.read(table), fields).select(
            lit(table.name).alias("source"), "*"
        )
        for table, fields in [
            (PR_PAYLOADS, PULL_REQUEST_FIELDS),
            (REVIEW_PAYLOADS, REVIEW_FIELDS),
        ]
    )
    return pull_requests.union(reviews)


def graphql_review_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PRs whose fetched GraphQL review count differs from the reported total, a sign of missing pages."""
    landing = Landing(spark, data_dir)
    return audits.find_review_count_mismatches(
        flatten_pull_request_pages(landing.read(GRAPHQL_PR_PAGES)),
        flatten_review_pages(landing.read(GRAPHQL_REVIEW_PAGES)),
    )
