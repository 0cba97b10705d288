"""Test best-fit bin packing against a brute-force reference and check sequence plan constraints."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mergemart.llm.packing import pack_best_fit, compute_document_stats, plan_sequences
from mergemart.llm.queries import sequence_plan
from tests.helpers import create_dataframe, values
from tests.llm.corpus import with_conflicting_columns

TOKEN_COUNTS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def reference_best_fit(chunks, capacity):
    source_counts = Counter(source for _, source, _ in chunks if source >= 0)
    top_source = min(
        (source for source in source_counts if source_counts[source] > 1),
        key=lambda s: (-source_counts[s], s),
        default=None,
    )
    bins, assignments = [], {}
    for index in sorted(
        range(len(chunks)),
        key=lambda index: (chunks[index][1] != top_source, -chunks[index][0]),
    ):
        size, source, cluster = chunks[index]
        candidates = [
            (capacity - sum(other[0] for other in bin_chunks), bin_index)
            for bin_index, bin_chunks in enumerate(bins)
            if not any(
                other[1] == source >= 0 or other[2] == cluster >= 0
                for other in bin_chunks
            )
        ]
        assignments[index] = min(
            (candidate for candidate in candidates if candidate[0] >= size),
            default=(0, len(bins)),
        )[1]
        bins += [[]] * (assignments[index] == len(bins))
        bins[assignments[index]].append(chunks[index])
    return [assignments[index] for index in range(len(chunks))]


def assert_valid_packing(plan, capacity):
    """Assert that ``plan`` satisfies the packing constraints and return the fraction of capacity used."""
    sequences = defaultdict(list)
    for sequence_id, *chunk in values(
        plan, "sequence_id", "sequence_start", "n_tokens", "source", "cluster"
    ):
        sequences[sequence_id].append(chunk)
    assert not any(size for _, size, _, _ in sequences.pop(None, []))
    for chunks in sequences.values():
        starts, sizes, *groups = zip(*chunks)
        assert starts == (0, *np.cumsum(sizes)[:-1]) and sum(sizes) <= capacity
        assert all(
            count == 1
            for group in groups
            for name, count in Counter(group).items()
            if name is not None
        )
    return (
        sum(size for chunks in sequences.values() for _, size, _, _ in chunks)
        / capacity
        / len(sequences)
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 9), st.integers(-1, 4), st.integers(-1, 6)),
        min_size=1,
        max_size=30,
    )
)
def test_best_fit_matches_reference(chunks):
    assert pack_best_fit(*np.array(chunks).T, capacity=10)[
        0
    ].tolist() == reference_best_fit(chunks, 10)


def test_packing_skewed_input_is_efficient_and_order_independent(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            rng.randint(1, 250),
            rng.choice(["big", *[f"s{doc_id % 30}"] * 2]),
            rng.choice([0, doc_id, doc_id, doc_id, doc_id]),
        )
        for doc_id in range(3000)
    ]
    plan = plan_sequences(
        create_dataframe(spark, TOKEN_COUNTS_SCHEMA, rows),
        capacity=100,
        shard_pieces=500,
    ).toArrow()
    assert assert_valid_packing(plan, 100) > 0.97
    expected = [
        (doc_id, start, min(100, size - start))
        for doc_id, size, _, _ in rows
        for start in range(0, size, 100)
    ]
    assert values(plan, "doc_id", "token_start", "n_tokens") == expected
    reordered = create_dataframe(spark, TOKEN_COUNTS_SCHEMA, rows[::-1]).repartition(5)
    assert values(plan) == values(
        plan_sequences(reordered, capacity=100, shard_pieces=500)
    )


def test_handles_edge_case_lengths_and_duplicate_rows(spark):
    rows = [(1, None, "a", 1), (2, 0, "a", 2), (3, -4, "a", 3), (4, 20, "a", 4)]
    rows += [(5, 3, "b", 5), (None, 2, None, None)] * 2
    docs = with_conflicting_columns(create_dataframe(spark, TOKEN_COUNTS_SCHEMA, rows))
    plan = plan_sequences(docs, capacity=10).toArrow()
    assert assert_valid_packing(plan, 10) == 30 / 40
    expected = [
        (None, 2),
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 10),
        (4, 10),
        (5, 3),
        (5, 3),
    ]
    assert values(plan, "doc_id", "n_tokens") == expected
    assert (
        assert_valid_packing(
            plan_sequences(docs, capacity=10, source=None, cluster=None), 10
        )
        == 1
    )


def test_computes_stats_for_every_edge_case_row(odd_docs, tokenizer):
    stats = values(
        compute_document_stats(odd_docs, tokenizer), "doc_id", "n_tokens", "cluster"
    )
    assert len(stats) == odd_docs.count() and stats[1:3] == [(1, 0, 1), (2, 0, 1)]


def test_sample_plan_has_high_packing_efficiency(spark, data_dir):
    assert assert_valid_packing(sequence_plan(spark, data_dir), 2048) > 0.98
