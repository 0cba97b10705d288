"""Test the range join against brute-force matching of every rule to every URL."""

import random

from mergemart.llm.queries import URL_RULES, page_verdicts
from mergemart.llm.url_filters import apply_url_rules
from tests.helpers import (
    assert_same_rows,
    get_expected_result,
    create_dataframe,
    values,
)
from tests.llm.corpus import with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return create_dataframe(spark, "page_id bigint, url string", enumerate(urls))


def test_sample_verdicts_match_reference_sql(spark, data_dir):
    assert_same_rows(
        page_verdicts(spark, data_dir), get_expected_result(data_dir, "page_verdicts")
    )


def test_nested_rules_apply_across_all_range_partitions_of_skewed_host(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)

    def generate_address():
        host = ".".join(rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(300)]
    addresses = [
        ("a.ab.b", generate_address()[1]) if rng.random() < 0.4 else generate_address()
        for _ in range(4000)
    ]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (page_id, best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (page_id, None, "block")
        )

    urls = [f"http://{host}{path}?q" for host, path in addresses]
    verdicts_df = apply_url_rules(
        pages(spark, urls),
        create_dataframe(spark, RULES_SCHEMA, rules),
        default="block",
    )
    actual = verdicts_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert values(actual, "page_id", "rule", "verdict") == expected
    assert (
        len(
            {
                partition_id
                for host, partition_id in values(actual, "host", "task")
                if host == "a.ab.b"
            }
        )
        >= 4
    )


def test_edge_case_urls_and_rules_return_expected_matches(spark):
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.net/en/": ("", "", None),
        "HTTP://WWW.Example.NET/en/?u=http://x.org/fr/": (
            "www.example.net",
            "/en/",
            "example.net/en/",
        ),
        "http://example.net": ("example.net", "", None),
        "http://example.net/EN/#x": ("example.net", "/EN/", "net/"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None),
        "http://É.test#/de/": ("É.test", "", "test"),
        f"http://a.org/fr/{'x' * 100_000}": (
            "a.org",
            f"/fr/{'x' * 100_000}",
            "org/fr/",
        ),
    }
    edge_case_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("TEST", None, "block"),
    ]
    rules_df = create_dataframe(spark, RULES_SCHEMA, [*URL_RULES * 2, *edge_case_rules])
    pages_df = create_dataframe(
        spark,
        "page_id bigint, url string, host int, rule int",
        [(None, url, 0, 0) for url in [*expected] * 2],
    )
    actual = values(
        apply_url_rules(with_conflicting_columns(pages_df), rules_df),
        "url",
        "host",
        "path",
        "rule",
        "part",
    )
    assert len(actual) == 2 * len(expected)
    assert set(actual) == {
        (url, *result, "own part") for url, result in expected.items()
    }


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        pages(spark, []), create_dataframe(spark, RULES_SCHEMA, URL_RULES)
    ).isEmpty()
    assert values(
        apply_url_rules(
            pages(spark, ["http://a.net/"]), create_dataframe(spark, RULES_SCHEMA, [])
        ),
        "verdict",
    ) == [("allow",)]
