"""Check the generic operators against brute-force results, and their physical plans for skew handling."""

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, sha1, when

from mergemart.operators.dedup import first_per_key, fold
from mergemart.operators.graphs import connected_components, page_rank, find_roots
from mergemart.operators.joins import (
    lookup_join,
    as_of_self_join,
    split_by_bloom_filter,
)
from mergemart.operators.keys import assign_surrogate_keys, repartition_by_key_bucket
from mergemart.operators.medians import exact_median
from tests.helpers import create_dataframe, get_physical_plan, values


def test_first_per_key_applies_partial_group_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).select((col("id") < 990).alias("key"), "id")
    deduped_df = first_per_key(df, ["key"], [desc("id")])
    assert values(deduped_df) == [(False, 999), (True, 989)]
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(deduped_df),
    )


def test_fold_takes_first_last_and_last_non_null_values(spark):
    rows = [(1, 2, "b", "b", "b"), (1, 1, None, "a", "a"), (1, 3, "c", None, None)]
    history_df = create_dataframe(
        spark, "id int, pos int, opened string, known string, latest string", rows
    )
    merged_df = fold(
        history_df, ["id"], ["pos"], keep_first=["opened"], keep_known=["known"]
    )
    assert values(merged_df) == [(1, 3, None, "b", None)]


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(30_000, numPartitions=4).withColumns(
        {"key": skewed_key, "text": sha1(col("id").cast("string"))}
    )
    totals_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.max("text"))
    )
    assert values(totals_df)[0][:2] == (0, 10_000**2)
    assert "skew=true" in get_physical_plan(totals_df)


def test_lookup_join_matches_int_to_bigint_but_not_null_keys(spark):
    df = create_dataframe(spark, "key int", [(1,), (None,)])
    lookup_df = create_dataframe(
        spark, "key bigint, name string", [(1, "one"), (None, "nothing")]
    )
    assert values(lookup_join(df, lookup_df, ["key"])) == [(None, None), (1, "one")]


@pytest.mark.parametrize("key_count", [10, 30_000])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, key_count):
    key = nullif(col("id"), lit(0))
    df = spark.range(100_000).withColumn("key", key)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, spark.range(key_count).select(key.cast("int").alias("key"))
    )
    assert values(candidates_df.union(unmatched_df), "id") == values(df, "id")
    assert candidates_df.filter(col("id") < key_count).count() == key_count
    assert candidates_df.count() < key_count + 4000


def test_as_of_self_join_matches_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (repo, pos, *rng.choices(["a", "b", "c", None], k=2))
        for repo in "xy"
        for pos in range(-40, 40)
    ]
    expected = [
        (repo, pos, max(prior_positions))
        for repo, pos, base, _ in rows
        if base
        and (
            prior_positions := [
                row[1]
                for row in rows
                if row[0] == repo and row[1] < pos and row[3] == base
            ]
        )
    ]
    branches_df = create_dataframe(
        spark, "repo string, pos bigint, base string, head string", rows
    )
    assert (
        values(
            as_of_self_join(
                branches_df, ["repo"], "pos", wants="base", offers="head", block_bits=2
            )
        )
        == expected
    )


def test_surrogate_keys_do_not_depend_on_partitioning(spark, configure):
    def generate_keys(partition_count):
        configure(
            {
                "spark.sql.shuffle.partitions": partition_count,
                "spark.sql.adaptive.enabled": "false",
            }
        )
        df = spark.range(100_000, numPartitions=partition_count).withColumn(
            "key", when(col("id") == 0, 7)
        )
        return values(
            assign_surrogate_keys(
                repartition_by_key_bucket(df, ["id"]), ["id"], "key", last_key=50
            )
        )

    keys = generate_keys(1)
    assert keys == generate_keys(5)
    assert keys[0] == (0, 7)
    assert len({key for _, key in keys[1:] if key > 50}) == 99_999


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        f"random {size}": [rng.randrange(500) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 301)
    }
    groups |= {
        "all equal": [9] * 6,
        "middle far apart": [0, 0, 10**11, 10**11],
        "bucket edge": [15, 16],
    }
    rows = [
        (name, value)
        for name, samples in groups.items()
        for value in [*samples, None, -1]
    ]
    medians_df = exact_median(
        create_dataframe(spark, "name string, value bigint", rows), ["name"], "value"
    )
    assert dict(values(medians_df)) == {
        name: statistics.median(samples) for name, samples in groups.items()
    }


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(999, spoke) for spoke in range(300, 400)] + [(-1, -2)]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([*range(300, 400), 999], 300)
        | {-1: -2, -2: -2}
    )
    assert values(
        connected_components(create_dataframe(spark, "high bigint, low bigint", edges))
    ) == sorted(expected.items())


def test_find_roots_resolves_deep_chain_within_scope(spark):
    edges = [("deep", node, node - 1) for node in range(1, 101)] + [
        ("flat", 50, 49),
        ("flat", 51, 49),
    ]
    roots_df = find_roots(
        create_dataframe(spark, "repo string, node bigint, parent bigint", edges),
        ["repo"],
    )
    expected = [("deep", node, 0, node) for node in range(1, 101)] + [
        ("flat", 50, 49, 1),
        ("flat", 51, 49, 1),
    ]
    assert values(roots_df, "repo", "node", "root", "depth") == expected


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="empty"),
        pytest.param([(0, 1, 3)], id="one edge"),
        pytest.param([(0, 1, 1), (1, 0, 1)], id="closed pair"),
        pytest.param(
            [
                *[(spoke, 0, 1) for spoke in range(3, 60)],
                (0, 1, 1),
                (1, 2, 1),
                (2, 0, 1),
            ],
            id="cyclic hub",
        ),
    ],
)
def test_page_rank_matches_power_iteration(spark, edges):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(200):
        teleport_mass = 0.15 + 0.85 * sum(
            scores[node] for node in nodes if not out_weights[node]
        )
        next_scores = {node: teleport_mass / len(nodes) for node in nodes}
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    actual_df = page_rank(
        create_dataframe(spark, "source bigint, target bigint, weight bigint", edges)
    )
    assert dict(values(actual_df)) == pytest.approx(scores, rel=0.009)
