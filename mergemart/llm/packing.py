"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Two documents conflict, and cannot share a sequence, if they have the same source or duplicate cluster. Only
documents longer than a sequence are split. Each full-length piece gets its own sequence, and the remainders are
hash-partitioned into shards of bounded size, so that a large source or cluster is spread across all shards.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from mergemart.llm.batches import identity, map_texts, iter_complete_groups
from mergemart.llm.simhash import cluster_fingerprints, compute_simhashes
from mergemart.llm.tokenization import ENCODING_SLICE_BYTES, Tokenizer
from mergemart.session import materialize

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 2048


class _Bin(NamedTuple):
    """A partially filled sequence, with bitmaps of its sources and clusters. Bins sort by remaining capacity."""

    room: int
    number: int
    sources: int = 0
    clusters: int = 0


def compute_document_stats(
    docs: DataFrame,
    tokenizer: Tokenizer,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute the input to ``plan_sequences`` in one scan: key, ``source``, ``n_tokens`` and SimHash ``cluster``."""

    def compute_batch_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.encoder()
        for texts in batches:
            fields = [pc.list_value_length(encode(texts)), compute_simhashes(texts)]
            yield pa.StructArray.from_arrays(fields, ["n_tokens", "fingerprint"])

    stats_col = map_texts(
        text,
        compute_batch_stats,
        "n_tokens int, fingerprint long",
        ENCODING_SLICE_BYTES,
    ).alias("measures")
    doc_stats = docs.select(
        col(key).alias("id"), col(source).alias("source"), stats_col
    )
    clustered = cluster_fingerprints(doc_stats.select("id", "source", "measures.*"))
    return clustered.select(
        col("id").alias(key), "source", "n_tokens", col("component_id").alias("cluster")
    )


def plan_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
    length: str = "n_tokens",
    source: str | None = "source",
    cluster: str | None = "cluster",
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign every token of every document to a sequence of at most ``capacity`` tokens.

    Returns one row per piece: the key, ``source``, ``cluster``, ``token_start`` and ``n_tokens`` within the
    document, ``sequence_id``, and ``sequence_start`` within the sequence. Sequence IDs are not contiguous. The
    plan is independent of row order and partitioning; ties in length are broken by the lower key.

    A null source or cluster never conflicts, and passing ``None`` disables that constraint entirely. A document
    whose length is null, zero or negative produces one row with no tokens or sequence. Duplicate rows are packed
    once per occurrence. ``docs`` is evaluated once, and its other columns are ignored.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    size = greatest(col(length).cast("long"), lit(0)).alias("size")
    prepared = docs.select(
        col(key).alias("id"),
        _column_or_null(source, "source"),
        _column_or_null(cluster, "cluster"),
        size,
    )
    row_counts = materialize(prepared.groupBy(*prepared.columns).count())
    items = row_counts.withColumn("copy", explode(sequence(lit(1), "count")))
    n_shards = max(1, -(-items.count() // shard_pieces))
    shard = pmod(xxhash64(*prepared.columns, "copy"), lit(n_shards))
    sharded = items.select(*prepared.columns, shard.alias("shard"))

    schema = StructType(
        [
            *sharded.schema,
            *StructType.fromDDL("rest_bin long, rest_start long, first_full_bin long"),
        ]
    )
    ordered = sharded.repartition("shard").sortWithinPartitions(
        "shard", *prepared.columns
    )
    packed = ordered.mapInArrow(partial(_pack_shards, capacity=capacity), schema)

    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    n_tokens = least(col("size") - col("token_start"), lit(capacity))
    is_full = n_tokens == capacity
    local_bin_id = when(
        is_full, expr(f"first_full_bin + token_start DIV {capacity}")
    ).otherwise(col("rest_bin"))
    return packed.withColumn("token_start", explode(starts)).select(
        col("id").alias(key),
        "source",
        "cluster",
        "token_start",
        n_tokens.alias("n_tokens"),
        (local_bin_id * n_shards + col("shard")).alias("sequence_id"),
        when(is_full, 0).otherwise(col("rest_start")).alias("sequence_start"),
    )


def fill_sequences(
    plan: DataFrame,
    docs: DataFrame,
    tokenizer: Tokenizer,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build the sequences in ``plan``, returning ``sequence_id``, ``n_tokens``, ``token_ids`` and ordered ``pieces``.

    Each piece has the key, ``source``, ``token_start`` and ``n_tokens``, from which attention masks can be derived.
    Rows of ``docs`` with the same key must have the same text. Texts and tokens are each shuffled once.
    """
    piece = struct(key, "source", "token_start", "n_tokens")
    join_key = identity(col(key)).alias("owner")
    placement = struct("sequence_id", "sequence_start", piece.alias("piece"))
    placements = (
        plan.filter(isnotnull("sequence_id"))
        .groupBy(join_key)
        .agg(collect_list(placement).alias("places"))
    )
    texts = (
        docs.select(join_key, col(text).alias("text"))
        .join(placements, "owner")
        .dropDuplicates(["owner"])
    )
    encoded = texts.select("places", tokenizer.encode("text").alias("ids"))
    piece_tokens = F.slice(
        "ids",
        (col("piece.token_start") + 1).cast("int"),
        col("piece.n_tokens").cast("int"),
    )
    pieces = (
        encoded.select(inline("places"), "ids")
        .withColumn("ids", piece_tokens)
        .repartition("sequence_id")
    )
    sorted_pieces = array_sort(collect_list(struct("sequence_start", "piece", "ids")))
    last_piece = element_at("content", -1)
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("content"))
        .select(
            "sequence_id",
            (last_piece["sequence_start"] + last_piece["piece"]["n_tokens"]).alias(
                "n_tokens"
            ),
            col("content.piece").alias("pieces"),
            flatten("content.ids").alias("token_ids"),
        )
    )


def pack_best_fit(
    sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and its offset in that bin. Source and cluster IDs start at 0, with -1 for null.

    Pieces from the most frequent source each need their own bin, so they open the first bins; if placed later,
    the small ones would conflict with every open bin. The rest are packed best-fit decreasing: open bins are sorted
    by remaining capacity, and each piece goes into the tightest bin that fits it and has no conflict.
    """
    source_bits = _conflict_bits(sources)
    cluster_bits = _conflict_bits(clusters)
    source_counts = np.bincount(sources[sources >= 0], minlength=1)
    is_top_source = (sources == source_counts.argmax()) & (source_counts.max() > 1)
    bins, starts = np.zeros((2, len(sizes)), np.int64)
    open_bins: list[_Bin] = []
    n_bins = 0
    for piece in np.lexsort((-sizes, ~is_top_source)).tolist():
        size = int(sizes[piece])
        source = source_bits[piece]
        cluster = cluster_bits[piece]
        bin_idx = (
            None
            if is_top_source[piece]
            else _find_best_fit_bin(open_bins, size, source, cluster)
        )
        target_bin = (
            _Bin(capacity, n_bins) if bin_idx is None else open_bins.pop(bin_idx)
        )
        n_bins += bin_idx is None
        bins[piece], starts[piece] = target_bin.number, capacity - target_bin.room
        if remaining := target_bin.room - size:
            insort(
                open_bins,
                _Bin(
                    remaining,
                    target_bin.number,
                    target_bin.sources | source,
                    target_bin.clusters | cluster,
                ),
            )
    return bins, starts


def _find_best_fit_bin(
    open_bins: Sequence[_Bin], size: int, source: int, cluster: int
) -> int | None:
    for bin_idx in range(bisect_left(open_bins, (size,)), len(open_bins)):
        if not (
            open_bins[bin_idx].sources & source or open_bins[bin_idx].clusters & cluster
        ):
            return bin_idx
    return None


def _conflict_bits(groups: np.ndarray) -> list[int]:
    """Assign a unique bit to each group with multiple members. Singletons and nulls cannot conflict and get 0."""
    shared_groups = np.flatnonzero(np.bincount(groups[groups >= 0]) > 1)
    bits = {
        group: 1 << position for position, group in enumerate(shared_groups.tolist())
    }
    return [bits.get(group, 0) for group in groups.tolist()]


def _pack_shards(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in iter_complete_groups(batches, ["shard"]):
        for start, end in pairwise(bounds):
            shard = batch[start:end]
            full_counts, remainders = np.divmod(shard["size"].to_numpy(), capacity)
            has_remainder = remainders > 0
            groups = [
                _dictionary_encode(shard[name])[has_remainder]
                for name in ("source", "cluster")
            ]
            bins, starts = np.full((2, len(remainders)), -1)
            bins[has_remainder], starts[has_remainder] = pack_best_fit(
                remainders[has_remainder], *groups, capacity
            )
            shard = shard.append_column("rest_bin", pa.array(bins, mask=~has_remainder))
            shard = shard.append_column(
                "rest_start", pa.array(starts, mask=~has_remainder)
            )
            yield shard.append_column(
                "first_full_bin",
                pa.array(bins.max() + 1 + np.cumsum(full_counts) - full_counts),
            )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.fill_null(-1).to_numpy()


def _column_or_null(column: str | None, name: str) -> Column:
    return (col(column) if column else lit(None).cast("string")).alias(name)
