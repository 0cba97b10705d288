"""Flatten paginated GraphQL responses, using the same column names and values as the other raw records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from mergemart.functions.names import full_name
from mergemart.operators.dedup import first_per_key, latest_first_order
from mergemart.operators.graphs import find_reachable_nodes
from mergemart.operators.joins import flag_matching, lookup_join

logger = logging.getLogger(__name__)


def flatten_pull_request_pages(pages: DataFrame) -> DataFrame:
    """Return one record per PR from the latest page that lists it, including the reported review count."""
    pr_nodes = (
        _explode_nodes(pages)
        .withColumn("pr_number", col("node.number"))
        .dropna(subset="pr_number")
    )
    state = col("node.state")
    rest_state = (
        when(state == "OPEN", "open")
        .when(state.isin("CLOSED", "MERGED"), "closed")
        .otherwise(state)
    )
    return first_per_key(
        pr_nodes, ["repo_full_name", "pr_number"], [*latest_first_order(), "node_no"]
    ).select(
        "repo_full_name",
        "pr_number",
        "node.title",
        rest_state.alias("state"),
        col("node.author.login").alias("author_login"),
        col("node.base_ref_name").alias("base_branch"),
        "node.created_at",
        "node.merged_at",
        "node.closed_at",
        col("node.reviews.total_count").cast("bigint").alias("review_count"),
        "extracted_at",
    )


def flatten_review_pages(pages: DataFrame) -> DataFrame:
    """Return one record per review from each PR's latest successful extraction.

    These reviews have no id, so extractions cannot be merged; a review is identified by its page and
    its position on that page.
    """
    successful_pages = pages.filter(isnotnull("nodes"))
    latest = successful_pages.groupBy("owner", "repo", "pr_number").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    latest_pages = lookup_join(
        successful_pages, latest, latest.columns, "semi"
    ).dropDuplicates(["ingest_pos"])
    return _explode_nodes(latest_pages).select(
        "ingest_pos",
        "node_no",
        "repo_full_name",
        "pr_number",
        col("node.author.login").alias("reviewer_login"),
        "node.state",
        "node.submitted_at",
    )


def get_listing_status(pages: DataFrame) -> DataFrame:
    """Return ``listing_complete`` per repository: whether the latest extraction's cursors chain from first page to last."""
    repo_pages = pages.withColumn("repo_full_name", full_name("owner", "repo"))
    latest = repo_pages.groupBy("repo_full_name").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    successful_pages = lookup_join(
        repo_pages.filter(isnotnull("nodes")), latest, latest.columns, "semi"
    )
    next_nodes = [
        concat(lit("at "), "page_info.end_cursor"),
        when(~col("page_info.has_next_page"), "end"),
    ]
    edges = successful_pages.select(
        "repo_full_name",
        explode(array_compact(array(next_nodes))).alias("node"),
        concat(lit("at "), "after_cursor").alias("parent"),
    )
    complete_repos = find_reachable_nodes(edges, ["repo_full_name"]).filter(
        col("node") == "end"
    )
    return flag_matching(
        latest.select("repo_full_name"),
        complete_repos,
        ["repo_full_name"],
        "listing_complete",
    )


def find_failed_pages(pages: DataFrame) -> DataFrame:
    """Return the requests whose response has null ``nodes``, with the cursor needed to retry them."""
    return (
        pages.filter(isnull("nodes"))
        .drop("nodes", "page_info")
        .dropDuplicates(["ingest_pos"])
    )


def report_failed_pages(pages: DataFrame, source: str) -> int:
    """Log and return the number of failed pages, whose records are missing from the flattened result."""
    count = find_failed_pages(pages).count()
    logger.log(
        logging.WARNING if count else logging.INFO, "%s: %d pages failed", source, count
    )
    return count


def _explode_nodes(pages: DataFrame) -> DataFrame:
    """Return one row per non-null ``node``; ``node_no`` is its 1-based position on the page."""
    return (
        pages.select("*", posexplode("nodes").alias("node_no", "node"))
        .filter(isnotnull("node"))
        .withColumns(
            {
                "node_no": col("node_no") + 1,
                "repo_full_name": full_name("owner", "repo"),
            }
        )
    )
