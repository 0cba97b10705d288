"""Strictly typed access to JSON payloads.

``from_json`` coerces numbers in string fields and cannot distinguish a missing field from a null
one. A ``variant`` preserves both distinctions, so each payload is parsed once into a variant and
its fields are extracted by type.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    lower,
    schema_of_variant,
    substring_index,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomly generated per application so that it cannot collide with payload content.
_END_SENTINEL = uuid.uuid4().hex


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, a document for the field accessors in this module.

    The result is null unless the input is exactly one JSON object. For duplicate keys, the last
    value is used. Spark only supports this through a session config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after the first value. Wrapping it in an array forces a full parse.
    parsed_array = try_parse_json(
        concat(lit("["), json_col, lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    is_object = col(json_col).rlike(r"\A\s*\{")
    document = when(is_single_value & is_object, col(output_col))
    # The explode blocks predicate pushdown, which would re-parse the JSON for each field a filter reads.
    return df.withColumn(output_col, parsed_array).withColumn(
        output_col, explode(array(document))
    )


def has_field(document: Column | str, path: str) -> Column:
    """Return true if the dotted ``path`` exists, even if its value is null."""
    return _value(document, path, "variant").isNotNull()


def get_typed_field(document: Column | str, path: str, data_type: str) -> Column:
    """Extract the value at the dotted ``path`` as a ``string``, ``boolean`` or ``bigint``.

    Returns null for missing, null, wrongly typed or out-of-range values. Integers encoded as
    strings are accepted.
    """
    actual_type = schema_of_variant(_value(document, path, "variant"))
    is_valid_type = actual_type == data_type.upper()
    if data_type == "bigint":
        is_valid_type |= (actual_type == "STRING") & _value(
            document, path, "string"
        ).rlike(r"\A-?\d+\z")
    return when(is_valid_type, _value(document, path, data_type))


def get_field_types(document: Column | str) -> Column:
    """Map each top-level field to its JSON type: string, number, boolean, object, array or null."""
    fields = try_variant_get(document, "$[0]", "map<string,variant>")
    spark_types = transform_values(
        fields, lambda _, value: substring_index(schema_of_variant(value), "<", 1)
    )
    return transform_values(spark_types, lambda _, spark_type: _json_type(spark_type))


def _json_type(spark_type: Column) -> Column:
    return (
        when(spark_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(spark_type))
        .when(spark_type == "VOID", "null")
        .otherwise("number")
    )


def _value(document: Column | str, path: str, data_type: str) -> Column:
    return try_variant_get(document, f"$[0].{path}", data_type)
