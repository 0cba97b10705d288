"""Cosine similarity, int8 quantization and random-hyperplane LSH for finite, non-zero vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

PLANES_PER_TABLE = 32


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as L2-normalized rows of a float64 matrix, zero-padding shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors with the same dimension."""

    def compute_cosine(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(
                normalize_vectors(left_vectors), normalize_vectors(right_vectors)
            ).clip(-1, 1)
        )

    return arrow_udf(compute_cosine, "double").asNondeterministic()(left, right)


def quantize_vector(vector: Column | str) -> Column:
    """Quantize a vector's direction to int8, returning a struct of the ``vector`` and its error ``angle``."""

    def quantize(vectors: pa.Array) -> pa.Array:
        normalized = normalize_vectors(vectors)
        lengths = pc.list_value_length(vectors).to_numpy()
        quantized = np.rint(
            normalized
            / np.abs(normalized).max(axis=1, keepdims=True)
            * np.iinfo(np.int8).max
        )
        angles = np.arccos(
            (np.vecdot(normalized, quantized) / np.linalg.norm(quantized, axis=1)).clip(
                max=1
            )
        )
        offsets = np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
        components = quantized[np.arange(quantized.shape[1]) < lengths[:, None]].astype(
            np.int8
        )
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, components), angles], ["vector", "angle"]
        )

    return arrow_udf(
        quantize, "vector array<tinyint>, angle double"
    ).asNondeterministic()(vector)


def hyperplane_hashes(vector: Column | str, num_tables: int, seed: int) -> Column:
    """Return one hash per LSH table. Each bit records which side of a random hyperplane the vector lies on."""

    def compute_hashes(vectors: pa.Array) -> pa.Array:
        normalized = normalize_vectors(vectors)
        planes = np.random.default_rng(seed).normal(
            size=(normalized.shape[1], num_tables * PLANES_PER_TABLE)
        )
        hashes = np.packbits(normalized @ planes > 0).view(np.uint32).astype(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(normalized) + 1, dtype=np.int32) * num_tables, hashes
        )

    return arrow_udf(compute_hashes, "array<long>").asNondeterministic()(vector)
