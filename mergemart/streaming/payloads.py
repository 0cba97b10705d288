"""Stream JSON responses into staging exactly once, quarantining the invalid ones.

``plans.payload_load.load_from_staging`` then loads the staged records into the warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from mergemart.functions.times import utc_date
from mergemart.operators.upsert import insert_missing
from mergemart.sources.landing import PR_PAYLOADS, REVIEW_PAYLOADS
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.staging.loads import (
    STAGED_THROUGH,
    deduplicate_deliveries,
    quarantine_payloads,
    filter_valid_payloads,
)
from mergemart.staging.payloads import (
    parse_pull_request_payloads,
    parse_review_payloads,
)
from mergemart.staging.tables import (
    LANDED_PULL_REQUESTS,
    LANDED_REVIEWS,
    QUARANTINED_PR_PAYLOADS,
    QUARANTINED_REVIEW_PAYLOADS,
)
from mergemart.streaming.runner import start_merge_stream


def land_payloads(
    store: Store,
    pr_payloads: DataFrame,
    review_payloads: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Flatten both streams and append the records and raw payloads to staging, partitioned by extraction date."""
    pull_requests = pr_payloads.withColumn("source", lit(PR_PAYLOADS.name))
    reviews = review_payloads.withColumn("source", lit(REVIEW_PAYLOADS.name))
    return start_merge_stream(
        pull_requests.unionByName(reviews, allowMissingColumns=True),
        store,
        "payloads",
        _merge,
        every,
    )


def build_landing_report(store: Store) -> DataFrame:
    """Count staged rows, quarantined rows and distinct staged ids per source and extraction date."""

    def read_deliveries(
        source: Table, staging_table: Table, id_column: str, quarantine: Table
    ) -> DataFrame:
        staged = store.read(staging_table).select(
            "extracted_at", col(id_column).alias("id")
        )
        quarantined = store.read(quarantine).select("extracted_at")
        return staged.unionByName(quarantined, allowMissingColumns=True).withColumn(
            "source", lit(source.name)
        )

    return (
        read_deliveries(
            PR_PAYLOADS, LANDED_PULL_REQUESTS, "github_pr_id", QUARANTINED_PR_PAYLOADS
        )
        .union(
            read_deliveries(
                REVIEW_PAYLOADS,
                LANDED_REVIEWS,
                "github_review_id",
                QUARANTINED_REVIEW_PAYLOADS,
            )
        )
        .groupBy("source", utc_date("extracted_at").alias("extract_date"))
        .agg(
            count("id").alias("staged_rows"),
            count_if(isnull("id")).alias("quarantined_rows"),
            count_distinct("id").alias("distinct_ids"),
        )
    )


def _merge(store: Store, batch: DataFrame) -> None:
    """Deduplicate and parse a micro-batch, then insert the records that are not already stored."""
    staging_no = store.get_property(STAGED_THROUGH, 0) + 1

    def stage_source(
        source: Table,
        parse: Callable[[DataFrame], DataFrame],
        table: Table,
        quarantine: Table,
    ) -> bool:
        payloads = deduplicate_deliveries(
            source.narrow(batch.filter(col("source") == source.name))
        )
        parsed = store.hold(
            parse(payloads).drop("body").withColumn("staging_no", lit(staging_no))
        )
        inserted, _ = store.together(
            lambda: insert_missing(store, table, filter_valid_payloads(parsed)),
            lambda: quarantine_payloads(store, quarantine, parsed),
        )
        return bool(inserted)

    inserted_flags = store.together(
        lambda: stage_source(
            PR_PAYLOADS,
            parse_pull_request_payloads,
            LANDED_PULL_REQUESTS,
            QUARANTINED_PR_PAYLOADS,
        ),
        lambda: stage_source(
            REVIEW_PAYLOADS,
            parse_review_payloads,
            LANDED_REVIEWS,
            QUARANTINED_REVIEW_PAYLOADS,
        ),
    )
    if any(inserted_flags):
        store.set_property(STAGED_THROUGH, staging_no)
