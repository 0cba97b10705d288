"""Language identification using a byte-level convolutional network over sliding windows of each text."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring

from mergemart.llm.batches import (
    as_strings,
    map_texts,
    unique_column_name,
    with_struct_fields,
)
from mergemart.llm.byte_network import PADDING, ByteNetwork
from mergemart.llm.sampling import balanced_sample, hash_uniform

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output. ``network`` is ``None`` if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    window_bytes: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``; see ``identify_language``."""
        return map_texts(
            text,
            lambda batches: map(self._predict, batches),
            "lang_pred string, score double",
        )

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by byte count."""
        # Overlap windows just enough that every filter-width byte n-gram fits within one window.
        stride = self.window_bytes - self.network.width + 1
        encoded = [_encode(text) for text in texts]
        window_counts = np.array([-(-len(text) // stride) for text in encoded])
        padded_sizes = window_counts * stride + self.window_bytes
        padded = [
            text.ljust(size, bytes([PADDING]))
            for text, size in zip(encoded, padded_sizes)
        ]
        starts = (
            np.arange(window_counts.sum()) * stride
            + np.repeat(np.arange(len(texts)), window_counts) * self.window_bytes
        )
        windows = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), self.window_bytes
        )[starts]
        weighted = self.network.probabilities(windows) * (
            windows[:, :stride] != PADDING
        ).sum(axis=1, keepdims=True)
        totals = np.add.reduceat(weighted, np.cumsum(window_counts) - window_counts)
        return totals / totals.sum(axis=1, keepdims=True)

    def _predict(self, batch: pa.Array) -> pa.Array:
        texts = as_strings(batch)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        letter_pattern = regex.compile(_LETTER)
        valid_idx = [
            index for index, text in enumerate(texts) if letter_pattern.search(text)
        ]
        if valid_idx and self.languages:
            probabilities = self.shares([texts[index] for index in valid_idx])
            languages[valid_idx] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_idx] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_size: int = 8000,
    excerpt_chars: int = 512,
    window_bytes: int = 100,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    dimensions: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on at most ``sample_size`` texts, balanced across the languages in ``label``.

    Each text contributes one excerpt of ``excerpt_chars`` at a hashed offset, which also bounds the sample in bytes.
    The model depends only on text and label, not on row order or partitioning. Examples are deduplicated, and rows
    with no label or no letters are excluded. If no examples remain, every prediction is ``und``.
    Increase ``filters_per_width`` and ``steps`` for more than a dozen languages.
    """
    labelled = docs.select(
        col(text).cast("string").alias("text"), col(label).cast("string").alias("label")
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    )
    excerpt = substring("text", start, excerpt_chars).alias("excerpt")
    candidates = labelled.select(
        "label", excerpt, hash_uniform("text", lit(seed)).alias("draw")
    )
    sample = balanced_sample(candidates, "label", sample_size, col("draw"))[0].toArrow()
    pairs = set(zip(sample["label"].to_pylist(), as_strings(sample["excerpt"])))
    examples = sorted(
        (language, excerpt)
        for language, excerpt in pairs
        if regex.search(_LETTER, excerpt)
    )
    if not examples:
        return LanguageModel((), None, window_bytes)

    languages, labels = np.unique(
        np.array([language for language, _ in examples], object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(
        len(languages), widths, filters_per_width, dimensions, rng
    )
    batches = _training_batches(
        [_encode(excerpt) for _, excerpt in examples], labels, window_bytes, rng
    )
    network.train(batches, np.linspace(_LEARNING_RATE, 0, steps, endpoint=False))
    return LanguageModel(tuple(languages), network, window_bytes)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most probable language across the whole text, and ``score``, its mean probability.

    Null texts and texts with no letters get ``und`` and a score of 0. Ties go to the language that sorts first.
    All rows are preserved, and existing columns with these names are overwritten. No shuffle is required.
    """
    return with_struct_fields(docs, model.predict(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any the model knows) with at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only null texts and texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(col(text).cast("string").rlike(_LETTER))
    temp_col = unique_column_name(docs, "language")
    is_allowed = col(temp_col)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return (
        docs.withColumn(temp_col, model.predict(text))
        .filter(is_allowed & (col(temp_col)["score"] >= min_score))
        .drop(temp_col)
    )


def _encode(text: str) -> bytes:
    return f" {text.lower()} ".encode()


def _training_batches(
    excerpts: Sequence[bytes],
    labels: np.ndarray,
    window_bytes: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely. About half are truncated to mimic short texts and final windows."""
    sizes = np.array([len(excerpt) for excerpt in excerpts])
    offsets = np.cumsum(sizes) - sizes
    all_windows = sliding_window_view(
        np.frombuffer(b"".join(excerpts) + bytes(window_bytes), np.uint8), window_bytes
    )
    while True:
        batch_idx = rng.integers(len(excerpts), size=_BATCH_WINDOWS)
        lengths = np.minimum(
            rng.integers(4, 2 * window_bytes, _BATCH_WINDOWS), sizes[batch_idx]
        ).clip(max=window_bytes)
        windows = all_windows[
            offsets[batch_idx] + rng.integers(sizes[batch_idx] - lengths + 1)
        ]
        windows[np.arange(window_bytes) >= lengths[:, None]] = PADDING
        yield windows, labels[batch_idx]
