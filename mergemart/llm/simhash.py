"""SimHash near-duplicate detection using covering locality-sensitive hashing (LSH), with no false negatives.

A covering family (Pagh, 2016) is a set of bit masks such that any ``radius`` differing bits are all
excluded by at least one mask. Every pair within that Hamming distance therefore shares a bucket.

Only distinct fingerprints are bucketed, so exact duplicates collapse to one row. An oversized bucket is split
by a second family over the bits its mask excluded. This also loses no pairs, and leaves so few free bits that
buckets stay small regardless of data skew. Buckets emit spanning star edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)

from mergemart.llm.batches import (
    as_bytes,
    identity,
    map_texts,
    iter_slices,
    unique_column_name,
    iter_complete_groups,
)
from mergemart.llm.clusters import union_components, with_clusters
from mergemart.llm.hashing import xxh64
from mergemart.operators.joins import lookup_join
from mergemart.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
MAX_BUCKET_SIZE = 4096

_SEED = 42
_ALL_BITS = (1 << 64) - 1
_MAX_RADIUS = 7
_SMALL_BUCKET_SIZE = 16
_BLOCK_CELLS = 1 << 19
_BYTE_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(float)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in the XXH64 of
    more than half the shingles, counting duplicates. A text shorter than a shingle is treated as one shingle.
    Null texts and texts with no words hash to 0.
    """
    return map_texts(
        text,
        lambda slices: (compute_simhashes(texts, shingle_words) for texts in slices),
        "long",
    )


def compute_simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute the ``fingerprint`` of each text in an Arrow batch, for tasks that combine it with other work."""
    return pa.concat_arrays(
        [
            _compute_slice_simhashes(as_bytes(part), shingle_words)
            for part in iter_slices(texts)
        ]
    )


def simhash_clusters(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return the key, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``radius``, and ``component_id`` is
    the lowest key in the connected component. Null and empty texts have fingerprint 0 and are clustered normally.
    Duplicate rows are preserved. Rows with a null key are clustered but do not determine ``component_id``.
    Other columns are ignored.
    """
    fingerprints = docs.select(
        col(key).alias("id"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints, radius).select(
        col("id").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``simhash_clusters`` cluster, preserving all columns.

    Keeps the lowest key, with nulls last. Ties between rows with the same key and text are broken arbitrarily.
    """
    row_id = identity(col(key), xxhash64(text))
    id_col = unique_column_name(docs, "row")
    sort_key = struct(
        isnull(key).alias("unnamed"), col(key).alias("key"), row_id.alias("row")
    )
    fingerprints = docs.select(
        sort_key.alias("id"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    roots = _cluster_distinct(fingerprints, radius, MAX_BUCKET_SIZE).filter(
        col("first_id") == col("component_id")
    )
    root_docs = docs.withColumn(id_col, row_id).join(
        roots.select(col("first_id.row").alias(id_col)), id_col, "left_semi"
    )
    return root_docs.dropDuplicates([id_col]).drop(id_col)


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, crowded_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add ``component_id`` to rows with an ``id`` and a ``fingerprint``. The input is evaluated only once.

    Buckets with more than ``crowded_bucket`` fingerprints are split; this does not affect the result.
    """
    fingerprints = materialize(fingerprints)
    clusters = _cluster_distinct(fingerprints, radius, crowded_bucket)
    return lookup_join(
        fingerprints,
        clusters.select(col("node").alias("fingerprint"), "component_id"),
        ["fingerprint"],
    )


def covering_masks(radius: int, bits: int = _ALL_BITS) -> list[int]:
    """Build masks over ``bits`` such that any ``radius`` positions are all excluded by at least one mask.

    Each position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector defines a mask of the
    positions not orthogonal to it. Coverage holds because any ``radius`` vectors share an orthogonal vector.
    """
    vectors = range(1, 2 << radius)
    positions = [position for position in range(64) if bits >> position & 1]
    codes = {
        position: vectors[index % len(vectors)]
        for index, position in enumerate(positions)
    }
    return [
        sum(1 << bit for bit, code in codes.items() if (code & vector).bit_count() % 2)
        for vector in vectors
    ]


def _compute_slice_simhashes(texts: list[bytes], shingle_words: int) -> pa.Array:
    # Normalize to one space after each word, so every shingle is a slice of the same buffer.
    raw = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    is_space = raw == ord(" ")
    is_word_end = is_space[1:] & ~is_space[:-1]
    data = raw[1:][~is_space[1:] | is_word_end]
    word_starts = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), np.cumsum([0, *(len(text) + 1 for text in texts)])
    )

    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first = np.arange(n_shingles.sum()) + np.repeat(
        word_offsets[:-1] - np.cumsum(n_shingles) + n_shingles, n_shingles
    )
    starts = word_starts[first]
    ends = word_starts[first + np.repeat(n_words.clip(max=shingle_words), n_shingles)]
    hash_bytes = (
        xxh64(data, starts, ends - 1 - starts, _SEED).view(np.uint8).reshape(-1, 8)
    )

    # Deriving bit counts from a histogram of byte values is faster than counting bits directly.
    bins = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bins + values, minlength=len(texts) * 256).reshape(-1, 256) @ _BITS
        for values in hash_bytes.T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)
    )


def _cluster_distinct(
    fingerprints: DataFrame, radius: int, crowded_bucket: int
) -> DataFrame:
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(
            f"radius must be from 0 to {_MAX_RADIUS}: each further bit doubles the number of tables"
        )
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("id").alias("first_id")
        )
    )
    bucket = col("node").bitwiseAND(col("mask"))
    entries = _build_bucket_entries(nodes, radius, crowded_bucket).repartition(
        "mask", bucket
    )
    sorted_entries = entries.withColumn("bucket", bucket).sortWithinPartitions(
        "bucket", "mask"
    )
    edges = sorted_entries.mapInArrow(
        partial(_link_buckets, radius=radius), "high long, low long"
    )
    return with_clusters(nodes, materialize(edges.distinct()))


def _build_bucket_entries(
    nodes: DataFrame, radius: int, crowded_bucket: int
) -> DataFrame:
    """Explode each fingerprint into one row per LSH ``mask``, splitting oversized buckets."""
    masks = covering_masks(radius)
    entries = nodes.select("node", explode(_long_array_literal(masks)).alias("mask"))
    bucketed = entries.withColumn("bucket", col("node").bitwiseAND(col("mask")))
    oversized = materialize(
        bucketed.groupBy("mask", "bucket").count().filter(col("count") > crowded_bucket)
    )
    # Collects at most one row per mask to the driver.
    to_split = [
        row.mask & _ALL_BITS for row in oversized.select("mask").distinct().collect()
    ]
    if not to_split:
        return entries
    refined = [
        _long_array_literal(
            [mask | bits for bits in covering_masks(radius, _ALL_BITS & ~mask)]
        )
        for mask in to_split
    ]
    refined_by_mask = map_from_arrays(_long_array_literal(to_split), array(refined))
    bucket_splits = oversized.select(
        "mask", "bucket", refined_by_mask[col("mask")].alias("finer")
    )
    effective_mask = explode(coalesce("finer", array("mask")))
    return lookup_join(bucketed, bucket_splits, ["mask", "bucket"]).select(
        "node", effective_mask.alias("mask")
    )


def _long_array_literal(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each fingerprint to the lowest one in its connected component within the bucket."""
    for rows, bounds in iter_complete_groups(batches, ["bucket", "mask"]):
        nodes = rows["node"].to_numpy()
        labels = _connect_buckets(nodes.view(np.uint64), bounds, radius)
        component_min = nodes.copy()
        np.minimum.at(component_min, labels, nodes)
        is_non_root = nodes != component_min[labels]
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": component_min[labels[is_non_root]]}
        )


def _connect_buckets(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> np.ndarray:
    """Label connected components. Small buckets are compared together, and larger ones block by block."""
    sizes = np.diff(bounds)
    ends = np.repeat(bounds[1:], sizes)
    labels = np.arange(len(fingerprints))
    left = np.flatnonzero(np.repeat(sizes <= _SMALL_BUCKET_SIZE, sizes))
    for step in range(1, _SMALL_BUCKET_SIZE):
        left = left[left + step < ends[left]]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + step]) <= radius
        ]
        labels = union_components(labels, matches, matches + step)
    for bucket in np.flatnonzero(sizes > _SMALL_BUCKET_SIZE):
        start, end = bounds[bucket : bucket + 2]
        local_labels = np.arange(end - start)
        members = fingerprints[start:end]
        block_rows = max(1, _BLOCK_CELLS // len(members))
        for offset in range(0, len(members), block_rows):
            rows, cols = np.nonzero(
                np.bitwise_count(
                    members[offset : offset + block_rows, None] ^ members[offset:]
                )
                <= radius
            )
            local_labels = union_components(local_labels, rows + offset, cols + offset)
        labels[start:end] = local_labels + start
    return labels
