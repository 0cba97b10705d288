"""Detect schema drift in the code host's API by comparing landed JSON with the declared payload schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    from_json,
    lit,
    to_json,
    try_element_at,
    when,
)

from mergemart.functions.json_fields import get_field_types, with_json_object
from mergemart.staging.payloads import UNREADABLE

ROOT_JSON_PATH = "$"


def build_schema_drift_report(
    payloads: DataFrame, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return the payload count, first and last seen times, and ``status`` per top-level field and JSON type.

    The status is ``ok`` for the type declared in ``fields`` and for null, otherwise ``wrong_type`` or
    ``unknown_field``. Payloads that are not JSON objects are reported as ``unreadable`` under the field ``$``.
    """
    schema_json = to_json(
        coalesce(
            get_field_types("document"),
            create_map(lit(ROOT_JSON_PATH), lit(UNREADABLE)),
        )
    )
    # Payloads have few distinct schemas, so aggregate by schema before exploding into fields.
    schema_counts = (
        with_json_object(payloads, "payload", "document")
        .select("ingest_pos", "extracted_at", schema_json.alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("count"),
            F.min("extracted_at").alias("first"),
            F.max("extracted_at").alias("last"),
        )
    )

    declared_types = create_map(
        *[lit(item) for pair in _top_level_types(fields).items() for item in pair]
    )
    expected_type = try_element_at(declared_types, col("field"))
    actual_type = col("json_type")
    status = (
        when(actual_type == UNREADABLE, UNREADABLE)
        .when(expected_type.isNull(), "unknown_field")
        .when(actual_type.isin(expected_type, "null"), "ok")
        .otherwise("wrong_type")
    )
    return (
        schema_counts.select(
            "*",
            explode(from_json("shape", "map<string,string>")).alias(
                "field", "json_type"
            ),
        )
        .groupBy("field", "json_type", status.alias("status"))
        .agg(
            F.sum("count").alias("payload_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _top_level_types(fields: Mapping[str, tuple[str, str]]) -> dict[str, str]:
    json_types = {"bigint": "number", "string": "string", "boolean": "boolean"}
    return {
        path.partition(".")[0]: "object" if "." in path else json_types[data_type]
        for path, data_type in fields.values()
    }
