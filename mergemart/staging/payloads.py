"""Flatten the JSON payloads of GitHub REST responses into raw records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnotnull, length, lit, when

from mergemart.functions.json_fields import has_field, get_typed_field, with_json_object
from mergemart.functions.names import full_name
from mergemart.operators.dedup import first_per_key
from mergemart.operators.joins import lookup_join
from mergemart.operators.rules import first_violation, required

UNREADABLE = "unreadable"
MISSING_KEY = "keyless"

# Payload schemas: column name -> (JSON path, data type).
PULL_REQUEST_FIELDS = {
    "github_pr_id": ("id", "bigint"),
    "pr_number": ("number", "bigint"),
    "title": ("title", "string"),
    "state": ("state", "string"),
    "draft": ("draft", "boolean"),
    "author_login": ("user.login", "string"),
    "author_id": ("user.id", "bigint"),
    "base_branch": ("base.ref", "string"),
    "head_branch": ("head.ref", "string"),
    "created_at": ("created_at", "string"),
    "updated_at": ("updated_at", "string"),
    "merged_at": ("merged_at", "string"),
    "closed_at": ("closed_at", "string"),
    "commits": ("commits", "bigint"),
    "comments": ("comments", "bigint"),
    "review_comments": ("review_comments", "bigint"),
}
REVIEW_FIELDS = {
    "github_review_id": ("id", "bigint"),
    "reviewer_login": ("user.login", "string"),
    "reviewer_id": ("user.id", "bigint"),
    "body": ("body", "string"),
    "state": ("state", "string"),
    "submitted_at": ("submitted_at", "string"),
    "commit_id": ("commit_id", "string"),
    "html_url": ("html_url", "string"),
}

# Join key between a PR record and its detail response.
DETAIL_JOIN_KEY = ("owner", "repo", "pr_number", "extracted_at")

_DOCUMENT = "_document"


def parse_pull_request_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each PR payload into columns, keeping the original text as ``raw_payload``.

    ``reason`` is null for a valid record, ``unreadable`` if the payload is not a JSON object and
    ``keyless`` if it lacks the PR's id or number. There is no shuffle, so this also works on streams.
    """
    parsed = _parse(payloads, PULL_REQUEST_FIELDS, key=["github_pr_id", "pr_number"])
    draft = when(has_field(_DOCUMENT, "draft"), col("draft")).otherwise(False)
    return parsed.withColumn("draft", draft).drop(_DOCUMENT)


def parse_review_payloads(payloads: DataFrame) -> DataFrame:
    """Parse review payloads like ``parse_pull_request_payloads``, adding ``body_length`` in code points."""
    parsed = _parse(payloads, REVIEW_FIELDS, key=["github_review_id"])
    body_length = coalesce(length("body"), lit(0)).cast("bigint")
    return parsed.withColumn("body_length", body_length).drop(_DOCUMENT)


def with_details(pull_requests: DataFrame, details: DataFrame) -> DataFrame:
    """Add each PR's size and merge commit from the latest detail response of the same extraction.

    If the detail request failed, the record is kept with these columns null and ``has_detail`` false.
    """
    latest_details = first_per_key(
        details, DETAIL_JOIN_KEY, [desc("ingest_pos")]
    ).select(
        *DETAIL_JOIN_KEY,
        col("additions").alias("lines_added"),
        col("deletions").alias("lines_deleted"),
        "changed_files",
        "merge_commit_sha",
        col("ingest_pos").alias("detail_pos"),
    )
    return lookup_join(pull_requests, latest_details, DETAIL_JOIN_KEY).withColumn(
        "has_detail", isnotnull("detail_pos")
    )


def _parse(
    payloads: DataFrame, fields: Mapping[str, tuple[str, str]], key: Sequence[str]
) -> DataFrame:
    columns = {
        name: get_typed_field(_DOCUMENT, path, data_type)
        for name, (path, data_type) in fields.items()
    }
    rules = [
        required(UNREADABLE, _DOCUMENT),
        *[required(MISSING_KEY, name) for name in key],
    ]
    return (
        with_json_object(payloads, "payload", _DOCUMENT)
        .withColumns({**columns, "repo_full_name": full_name("owner", "repo")})
        .withColumn("reason", first_violation(rules))
        .withColumnRenamed("payload", "raw_payload")
    )
