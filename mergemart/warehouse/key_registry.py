"""Stable surrogate keys for every PR ever seen, valid or not, so that other systems can reference any of them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mergemart.operators.upsert import insert_missing
from mergemart.sources.store import Store
from mergemart.sources.tables import Table

PULL_REQUEST_KEYS = Table(
    "pull_request_keys",
    "repo_full_name string, github_pr_id bigint, first_batch int, pr_key bigint",
    key=("repo_full_name", "github_pr_id"),
    surrogate_key="pr_key",
)


def register_pull_requests(store: Store, records: DataFrame, batch_no: int) -> int:
    """Assign each new PR a surrogate key greater than all existing keys, and return the number of new PRs."""
    distinct_prs = (
        records.select(*PULL_REQUEST_KEYS.key)
        .distinct()
        .withColumn("first_batch", lit(batch_no))
    )
    return insert_missing(store, PULL_REQUEST_KEYS, distinct_prs).measured["row_count"]
