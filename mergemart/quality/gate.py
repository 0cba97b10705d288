"""All-or-nothing quality gate for PR batches, for teams that prefer a late load to a partial one.

A batch holds one repository's records from one extraction. All batches are validated in the same job,
independently of each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from mergemart.cleaning.pull_requests import pull_request_versions
from mergemart.cleaning.tables import CLEAN_PULL_REQUESTS
from mergemart.functions.names import is_full_repo_name
from mergemart.operators.joins import lookup_join
from mergemart.operators.rules import first_violation
from mergemart.operators.upsert import insert_missing, upsert
from mergemart.sources.store import Store
from mergemart.sources.tables import BY_EXTRACTION_MONTH, Table
from mergemart.warehouse.dates import get_stored_calendar
from mergemart.warehouse.pull_request_facts import pull_request_constraints

BATCH_KEY = ("repo_full_name", "extracted_at")

BATCH_OUTCOMES = Table(
    "batch_outcomes",
    """repo_full_name string, extracted_at timestamp, row_count bigint, bad_rows bigint,
    first_bad_pos bigint, outcome string, written_rows bigint, extract_month int""",
    key=BATCH_KEY,
    partitioning=BY_EXTRACTION_MONTH,
)
COMMITTED_PULL_REQUESTS = Table(
    "committed_pull_requests",
    f"{CLEAN_PULL_REQUESTS.ddl}, extract_month int",
    key=(*BATCH_KEY, "pr_number"),
    partitioning=BY_EXTRACTION_MONTH,
)


def validate_and_commit_batches(store: Store, raw_pull_requests: DataFrame) -> None:
    """Record each batch's outcome, and write the rows of the batches that satisfy all fact constraints.

    A batch is ``skipped`` if its repository name is invalid, ``aborted`` if any row violates a constraint, and
    otherwise ``committed``. Both tables are updated in one transaction and retain earlier batches.
    """
    versions = pull_request_versions(raw_pull_requests)
    outcome = (
        when(~is_full_repo_name("repo_full_name"), "skipped")
        .when(col("bad_rows") > 0, "aborted")
        .otherwise("committed")
    )
    is_committed = col("outcome") == "committed"
    with store.transaction():
        is_invalid = isnotnull(
            first_violation(pull_request_constraints(get_stored_calendar(store)))
        )
        outcomes = (
            versions.groupBy(*BATCH_KEY)
            .agg(
                count("*").alias("row_count"),
                count_if(is_invalid).alias("bad_rows"),
                F.min(when(is_invalid, col("ingest_pos"))).alias("first_bad_pos"),
            )
            .withColumn("outcome", outcome)
            .withColumn(
                "written_rows", when(is_committed, col("row_count")).otherwise(0)
            )
        )
        upsert(store, BATCH_OUTCOMES, outcomes)
        rejected_batches = (
            store.read(BATCH_OUTCOMES).filter(~is_committed).select(*BATCH_KEY)
        )
        insert_missing(
            store,
            COMMITTED_PULL_REQUESTS,
            lookup_join(versions, rejected_batches, BATCH_KEY, "anti"),
        )
