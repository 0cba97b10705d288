"""Test SimHash and covering LSH against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from mergemart.llm.hashing import xxh64
from mergemart.llm.queries import near_duplicate_documents
from mergemart.llm.simhash import (
    cluster_fingerprints,
    covering_masks,
    simhash_clusters,
    compute_simhashes,
)
from tests.helpers import create_dataframe, values
from tests.llm.corpus import reference_connected_components


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints):
    return reference_connected_components(
        fingerprints,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4,
    )


def test_xxh64_matches_xxhash_library_across_input_lengths():
    data = random.Random(0).randbytes(300)
    lengths = np.arange(200)
    hashes = xxh64(np.frombuffer(data, np.uint8), lengths % 7, lengths, 42)
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(data[size % 7 :][:size], 42) for size in range(200)
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aAbZÄ \t\n\v\f\r\xa0\x1c\0", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_fingerprints_match_reference(texts):
    fingerprints = compute_simhashes(pa.array(texts, pa.string())).to_pylist()
    assert [fingerprint % 2**64 for fingerprint in fingerprints] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("radius", "bits"),
    [(0, 2**64 - 1), (2, 2**64 - 1), (4, 2**64 - 1), (4, 0x0F0F3355AA00FF11)],
)
def test_masks_cover_all_differences_within_hamming_radius(radius, bits):
    bit_values = [1 << position for position in range(64) if bits >> position & 1]
    differences = np.fromiter(map(sum, combinations(bit_values, radius)), np.uint64)
    assert np.logical_or.reduce(
        [differences & mask == 0 for mask in covering_masks(radius, bits)]
    ).all()


@pytest.mark.parametrize("crowded_bucket", [4096, 20])
def test_clusters_match_reference_with_and_without_bucket_splitting(
    spark, crowded_bucket
):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(600):
        base = fingerprints[0] if rng.random() < 0.5 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    df = create_dataframe(
        spark,
        "id long, fingerprint long",
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )
    clusters = cluster_fingerprints(df, crowded_bucket=crowded_bucket)
    assert dict(values(clusters, "id", "component_id")) == reference_clusters(
        dict(enumerate(fingerprints))
    )


def test_sample_clusters_match_reference(spark, data_dir, sample_docs):
    fingerprints = {
        doc_id: plain_simhash(text)
        for doc_id, text in values(sample_docs, "doc_id", "text")
    }
    components = sorted(reference_clusters(fingerprints).items())
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id in components
    ]
    assert values(near_duplicate_documents(spark, data_dir)) == expected


def test_assigns_cluster_to_every_edge_case_row(odd_docs):
    clusters = values(simhash_clusters(odd_docs), "doc_id", "component_id")
    assert clusters == [
        (None, None),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 6),
        (6, 6),
        (9, 9),
        (10, 10),
    ]
    assert simhash_clusters(odd_docs.limit(0)).isEmpty()
