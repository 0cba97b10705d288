"""Jobs that write flattened payloads to staging and quarantine the invalid ones.

Each job writes its staging and quarantine tables in one transaction and is idempotent: rerunning it
on the same input adds no duplicate rows to either table.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from mergemart.functions.names import full_name, fallback_repo_id
from mergemart.operators.dedup import first_per_key, latest_first_order
from mergemart.operators.joins import (
    null_safe_semi_join,
    lookup_join,
    semi_join,
    split_by_bloom_filter,
)
from mergemart.operators.upsert import insert_missing, keep_best
from mergemart.session import cached
from mergemart.sources.landing import (
    PR_DETAILS,
    PR_PAYLOADS,
    PULL_REQUEST_NATURAL_KEY,
    REVIEW_PAYLOADS,
    Landing,
)
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.staging import tables
from mergemart.staging.batches import Cut, consume_new_rows
from mergemart.staging.payloads import (
    UNREADABLE,
    parse_pull_request_payloads,
    parse_review_payloads,
    with_details,
)

PAYLOAD_INPUTS = (PR_PAYLOADS, PR_DETAILS, REVIEW_PAYLOADS)

# Store properties: the last ``staging_no`` assigned, and the last one loaded into the warehouse.
STAGED_THROUGH = "staging.staged_through"
LOADED_THROUGH = "staging.loaded_through"
_STAGED_RUN = "staging.run_id"

logger = logging.getLogger(__name__)


def flatten_pull_requests(
    store: Store, payloads: DataFrame, details: DataFrame
) -> dict[str, int]:
    """Overwrite the flattened PR table and return its ``row_count`` and ``without_detail`` counts."""
    with cached(
        _clear_readable_payload_text(parse_pull_request_payloads(payloads))
    ) as parsed:
        records = tables.FLAT_PULL_REQUESTS.narrow(
            with_details(filter_valid_payloads(parsed), details)
        ).distinct()
        measures = {"without_detail": count_if(~col("has_detail"))}
        counts, _ = store.together(
            lambda: store.replace(
                tables.FLAT_PULL_REQUESTS, records, measures=measures
            ),
            lambda: quarantine_payloads(store, tables.QUARANTINED_PR_PAYLOADS, parsed),
        )
    logger.info(
        "%(without_detail)d of %(row_count)d PR records have no detail response", counts
    )
    return counts


def flatten_reviews(store: Store, payloads: DataFrame) -> None:
    """Overwrite the flattened review table, which stores each review's body length but not its body."""
    with cached(
        _clear_readable_payload_text(parse_review_payloads(payloads).drop("body"))
    ) as parsed:
        store.together(
            lambda: store.replace(
                tables.FLAT_REVIEWS,
                tables.FLAT_REVIEWS.narrow(filter_valid_payloads(parsed)).distinct(),
            ),
            lambda: quarantine_payloads(
                store, tables.QUARANTINED_REVIEW_PAYLOADS, parsed
            ),
        )


def stage_new_payloads(
    store: Store,
    landing: Landing,
    run_id: str,
    through: Cut | None = None,
    sources: Sequence[Table] = PAYLOAD_INPUTS,
) -> None:
    """Parse the responses past each source's high-water mark and append them to the history tables under ``run_id``.

    If the last run that staged data had the same id, this call is a restart and the landing folder is not read.
    """
    with store.transaction():
        new_rows = store.get_property(_STAGED_RUN) != run_id and consume_new_rows(
            store, landing, sources, through
        )
        if not new_rows:
            return
        staging_no = store.get_property(STAGED_THROUGH, 0) + 1
        audit_columns = {"run_id": lit(run_id), "staging_no": lit(staging_no)}
        batches = {
            source: new_rows.get(source, source.empty(store.spark)).withColumns(
                audit_columns
            )
            for source in PAYLOAD_INPUTS
        }

        def stage_source(
            source: Table,
            parse: Callable[[DataFrame], DataFrame],
            history: Table,
            quarantine: Table,
        ) -> None:
            """Append valid payloads to the history, then reparse only the few quarantine candidates."""
            staged = store.append(
                history,
                filter_valid_payloads(parse(deduplicate_deliveries(batches[source]))),
            ).after
            missing = null_safe_semi_join(
                batches[source].select(*tables.DELIVERY_KEY),
                staged.select(*tables.DELIVERY_KEY),
                "anti",
            )
            candidates, _ = split_by_bloom_filter(
                batches[source], *store.hold_counted(missing)
            )
            quarantine_payloads(
                store, quarantine, parse(deduplicate_deliveries(candidates))
            )

        pull_request_tables = (
            tables.PULL_REQUEST_HISTORY,
            tables.QUARANTINED_PR_PAYLOADS,
        )
        review_tables = tables.REVIEW_HISTORY, tables.QUARANTINED_REVIEW_PAYLOADS
        store.together(
            lambda: stage_source(
                PR_PAYLOADS, parse_pull_request_payloads, *pull_request_tables
            ),
            lambda: stage_source(
                REVIEW_PAYLOADS, parse_review_payloads, *review_tables
            ),
            lambda: store.append(tables.DETAIL_HISTORY, batches[PR_DETAILS]),
        )
        store.set_property(STAGED_THROUGH, staging_no)
        store.set_property(_STAGED_RUN, run_id)


def stage_tracked_pull_requests(
    store: Store,
    payloads: DataFrame,
    details: DataFrame,
    tracking: DataFrame,
    metadata: DataFrame,
    run_id: str,
) -> None:
    """Upsert the latest record of each PR for the repositories in ``tracking``. Other payloads are not parsed.

    A PR is keyed by its id and its repository's id, so renaming the repository does not create a
    duplicate row. A repository missing from ``metadata`` gets a fallback id.
    """
    tracked = tracking.select(col("org").alias("owner"), "repo")
    repo_ids = metadata.groupBy(col("full_name").alias("repo_full_name")).agg(
        max_by("github_repo_id", "ingest_pos").alias("github_repo_id")
    )
    id_columns = {
        "github_repo_id": coalesce(
            "github_repo_id", fallback_repo_id("repo_full_name")
        ),
        "run_id": lit(run_id),
    }
    with cached(
        parse_pull_request_payloads(semi_join(payloads, tracked, tracked.columns))
    ) as parsed:
        records = lookup_join(
            with_details(filter_valid_payloads(parsed), details),
            repo_ids,
            ["repo_full_name"],
        ).withColumns(id_columns)
        store.together(
            lambda: keep_best(
                store, tables.STAGED_PULL_REQUESTS, records, latest_first_order()
            ),
            lambda: quarantine_payloads(store, tables.QUARANTINED_PR_PAYLOADS, parsed),
        )


def stage_tracked_reviews(store: Store, payloads: DataFrame, run_id: str) -> None:
    """Upsert the latest record of each review of a staged PR, with that PR's ids. Other payloads are not parsed."""
    id_columns = tables.STAGED_PULL_REQUESTS.key
    staged_prs = first_per_key(
        store.read(tables.STAGED_PULL_REQUESTS), PULL_REQUEST_NATURAL_KEY, id_columns
    ).select(*PULL_REQUEST_NATURAL_KEY, *id_columns)
    keyed_payloads = payloads.withColumns(
        {"repo_full_name": full_name("owner", "repo"), "run_id": lit(run_id)}
    )
    with cached(
        parse_review_payloads(
            lookup_join(keyed_payloads, staged_prs, PULL_REQUEST_NATURAL_KEY, "inner")
        )
    ) as parsed:
        store.together(
            lambda: keep_best(
                store,
                tables.STAGED_REVIEWS,
                filter_valid_payloads(parsed),
                latest_first_order(),
            ),
            lambda: quarantine_payloads(
                store, tables.QUARANTINED_REVIEW_PAYLOADS, parsed
            ),
        )


def filter_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Return the parsed payloads that have no quarantine ``reason``."""
    return parsed.filter(isnull("reason"))


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate on ``ingest_pos`` alone, since a redelivered row is an exact copy with the same position."""
    return first_per_key(df, tables.DELIVERY_KEY, ["extracted_at"])


def quarantine_payloads(store: Store, table: Table, parsed: DataFrame) -> None:
    """Insert the invalid payloads in ``parsed`` into ``table``, with their raw text and quarantine reason."""
    inserted = insert_missing(
        store, table, deduplicate_deliveries(parsed.filter(isnotnull("reason")))
    )
    logger.info("%s: %d payloads set aside", table.name, inserted.measured["row_count"])


def _clear_readable_payload_text(parsed: DataFrame) -> DataFrame:
    """Null out ``reason`` and ``raw_payload`` for readable payloads, since flattening quarantines only unreadable ones."""
    is_unreadable = col("reason") == UNREADABLE
    return parsed.withColumns(
        {name: when(is_unreadable, col(name)) for name in ("reason", "raw_payload")}
    )
