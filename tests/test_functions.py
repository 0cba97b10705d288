"""Table-driven tests for column expressions."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from zlib import crc32

from pyspark.sql.functions import array, col, isnotnull

from mergemart.functions import names, times
from mergemart.functions.decimals import safe_divide, to_decimal_hours
from mergemart.functions.globs import globs_to_regex, matches_regex
from mergemart.functions.json_fields import has_field, get_typed_field, with_json_object
from tests.helpers import at, create_dataframe


def evaluate(spark, schema, inputs, expression, prepare=lambda df: df):
    """Map each input, a value or a tuple of values, to the result of ``expression``."""
    df = create_dataframe(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return dict(
        zip(
            inputs, prepare(df).select(expression).toArrow()[0].to_pylist(), strict=True
        )
    )


def evaluate_json(spark, payloads, expression):
    return evaluate(
        spark,
        "text string",
        payloads,
        expression,
        lambda df: with_json_object(df, "text", "doc"),
    )


def test_strict_timestamp_parsing_accepts_only_one_format(spark):
    invalid_inputs = [
        None,
        "",
        "2024-05-06",
        "2023-02-29T00:00:00Z",
        "2024-05-06T24:00:00Z",
        "2024-05-06T23:59:60Z",
        " 2024-05-06T07:08:09Z",
        "2024-05-06T07:08:09Z\n",
        "2024-05-06t07:08:09z",
        "2024-05-06T07:08:09.0Z",
        "2024-05-06T07:08:09+00:00",
        "２０２４-05-06T07:08:09Z",
    ]
    cases = {
        "2024-02-29T23:08:09Z": at("2024-02-29T23:08:09"),
        **dict.fromkeys(invalid_inputs),
    }
    assert (
        evaluate(spark, "text string", cases, times.parse_timestamp(col("text")))
        == cases
    )


def test_lenient_timestamp_parsing_accepts_fractional_seconds_and_offsets(spark):
    cases = {
        "2024-05-06T07:08:09.25Z": at("2024-05-06T07:08:09.25"),
        "2024-05-06T01:00:00+02:30": at("2024-05-05T22:30"),
        "2024-05-06T07:08:09.1234567Z": None,
        "2024-05-06T07:08:09": None,
    }
    assert (
        evaluate(
            spark,
            "text string",
            cases,
            times.parse_timestamp(col("text"), lenient=True),
        )
        == cases
    )


def test_date_keys_use_utc_before_and_after_epoch(spark):
    cases = {
        at("1969-12-31T23:59:59.5"): 19691231,
        at("2024-12-31T23:59:59"): 20241231,
        None: None,
    }
    assert (
        evaluate(spark, "t timestamp", cases, times.date_key(times.utc_date("t")))
        == cases
    )


def test_week_labels_at_year_boundary(spark):
    cases = {
        date(2024, 12, 30): ["2024-W01", "2025-W01"],
        date(2023, 1, 1): ["2023-W52", "2022-W52"],
        date(2024, 2, 14): ["2024-W07", "2024-W07"],
    }
    labels = array(times.week_label("day"), times.week_label("day", iso_year=True))
    assert evaluate(spark, "day date", cases, labels) == cases


def test_safe_divide_rounds_half_up_without_double_rounding(spark):
    cases = {
        (1, 20): Decimal("0.1"),
        (-1, 20): Decimal("-0.1"),
        (10**12 - 1, 2 * 10**13): Decimal("0.0"),
        (2, 3): Decimal("0.7"),
        (1, 0): None,
        (None, 1): None,
    }
    assert (
        evaluate(
            spark, "a bigint, b bigint", cases, safe_divide(col("a"), col("b"), 10, 1)
        )
        == cases
    )


def test_to_decimal_hours_rounds_half_up(spark):
    cases = {
        seconds
        / 3600: (Decimal(seconds) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for midpoint in range(18, 400_000, 36 * 25)
        for seconds in (midpoint - 1, midpoint)
    }
    assert (
        evaluate(spark, "hours double", cases, to_decimal_hours(col("hours"))) == cases
    )


def test_org_and_repo_names_are_first_two_path_segments(spark):
    cases = {"a/b": ["a", "b"], "a/b/c": ["a", "b"], "/": ["", ""], "a": ["a", None]}
    assert (
        evaluate(
            spark,
            "name string",
            cases,
            array(names.org_name("name"), names.repo_name("name")),
        )
        == cases
    )


def test_fallback_repo_id_is_low_31_bits_of_crc32(spark):
    cases = {
        name: crc32(name.encode()) % 2**31 for name in ["acme/app", "größe/🙂", ""]
    }
    assert (
        evaluate(spark, "name string", cases, names.fallback_repo_id("name")) == cases
    )


def test_glob_matching(spark):
    cases = {
        ("test_*.py", "deep/down/test_a.py"): True,
        ("test_*.py", "test_a/b.py"): False,
        ("test_*.py", "my_test_a.py"): False,
        ("test_*.py", "test_a.pyc"): False,
        ("test_*.py", "Test_a.py"): False,
        ("tests/**/*.py", "tests/a.py"): True,
        ("tests/**/*.py", "tests/" + "x/" * 5000 + "a.py"): True,
        ("tests/**/*.py", "src/tests/a.py"): False,
        ("tests/**", "tests/a/b.py"): False,
        ("?.py", "🙂.py"): True,
        ("a?b", "a/b"): False,
        ("c++/[a]|(b)$\\E.cc", "c++/[a]|(b)$\\E.cc"): True,
        ("a.py", "axpy"): False,
    }
    matches = matches_regex("path", globs_to_regex(array("pattern")))
    assert evaluate(spark, "pattern string, path string", cases, matches) == cases


def test_json_parsing_requires_single_well_formed_object(spark):
    # Synthetic payloads, deliberately corrupted for this test.
    malformed = [
        None,
        "",
        "null",
        "[]",
        "7",
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        "{} x",
        "{},{}",
        "{}]",
    ]
    cases = {
        "{}": True,
        ' \n{"a": [1, {"b": null}]} ': True,
        **dict.fromkeys(malformed, False),
    }
    assert evaluate_json(spark, cases, isnotnull("doc")) == cases


def test_integer_fields(spark):
    invalid_literals = [
        "7.0",
        "7e0",
        '"7.0"',
        '" 7"',
        '""',
        "true",
        "null",
        "[7]",
        str(2**63),
        f'"{2**63}"',
    ]
    literal_cases = {
        "7": 7,
        '"-7"': -7,
        str(2**63 - 1): 2**63 - 1,
        '1, "n": 2': 2,
        **dict.fromkeys(invalid_literals),
    }
    cases = {
        f'{{"outer": {{"n": {text}}}}}': value for text, value in literal_cases.items()
    }
    assert (
        evaluate_json(spark, cases, get_typed_field("doc", "outer.n", "bigint"))
        == cases
    )


def test_string_fields_are_decoded_without_type_coercion(spark):
    cases = {
        '{"s": " \\u00e9\\n"}': " é\n",
        '{"\\u0073": "x"}': "x",
        '{"s": 7}': None,
        '{"S": "x"}': None,
    }
    assert evaluate_json(spark, cases, get_typed_field("doc", "s", "string")) == cases


def test_has_field_distinguishes_null_from_missing(spark):
    cases = {'{"draft": null}': True, "{}": False}
    assert evaluate_json(spark, cases, has_field("doc", "draft")) == cases
