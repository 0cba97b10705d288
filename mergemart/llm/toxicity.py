"""Toxicity scoring that is robust to obfuscated spelling.

Each text is decoded by ``deobfuscation`` and then searched for cues: words and prefixes that are far more
frequent in texts labelled toxic than in clean ones. A text's evidence is that of its highest-scoring passage,
so an insult is not diluted by a long document, and isolated cues far apart do not accumulate. A logistic
regression calibrates the evidence into a probability. It is fitted on out-of-fold evidence, so it reflects
how well the cues generalize to unseen text.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnotnull,
    left,
    lit,
    pmod,
    split,
    trim,
)

from mergemart.llm.batches import as_strings, map_texts, with_struct_fields
from mergemart.llm.characters import (
    FOLDING_TABLE,
    code_points,
    concat_texts,
    lookup_code_points,
)
from mergemart.llm.deobfuscation import (
    SYMBOL_TABLE,
    CharacterModel,
    Decoder,
    fit_character_model,
)
from mergemart.llm.sampling import balanced_sample, hash_uniform
from mergemart.session import materialize

# A cue must be this many times as frequent in toxic texts as in clean ones, and significant under a G-test.
MIN_RATE_RATIO = 12.0
MIN_SIGNIFICANCE = 20.0
# Decay of a passage's evidence between cues, in nats per character.
FADING = 0.002

_NUM_FOLDS = 5
_COUNT_COLUMNS_BY_LABEL = {
    label: [f"{label}_{fold}" for fold in range(_NUM_FOLDS)]
    for label in ("clean", "toxic")
}
_COUNT_COLUMNS = [*_COUNT_COLUMNS_BY_LABEL["clean"], *_COUNT_COLUMNS_BY_LABEL["toxic"]]
_CUE_LENGTHS = range(3, 11)
_RIDGE_PENALTY = 0.1
_LETTER_OR_SPACE = np.where(SYMBOL_TABLE > 0, FOLDING_TABLE, ord(" ")).astype(np.uint16)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted character model, cue weights and logistic regression coefficients (intercept first).

    Every cue starts with a space. Whole-word cues also end with one.
    """

    characters: CharacterModel
    cues: Mapping[str, float]
    coefficients: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a struct column of ``score``, ``predicted`` and ``cues``; see ``score_toxicity``."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(self.characters)
            matcher = _CueMatcher([self.cues])
            for batch in batches:
                texts = _normalize_texts(decoder.restore(as_strings(batch)))
                evidence, matched_cues = zip(*map(matcher.search, texts))
                scores = _logistic(
                    _build_features(np.ravel(evidence), [len(text) for text in texts])
                    @ self.coefficients
                )
                fields = [
                    scores,
                    (scores >= 0.5).astype(np.int32),
                    pa.array(matched_cues, pa.list_(pa.string())),
                ]
                yield pa.StructArray.from_arrays(fields, ["score", "predicted", "cues"])

        return map_texts(
            text, score_batches, "score double, predicted int, cues array<string>"
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_size: int = 12_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the cues and regression on at most ``sample_size`` labelled rows.

    The sample is class-balanced where possible and reweighted to the true class proportions. Labels other than
    0 and 1, or with no matching document, are ignored. A key with conflicting labels counts as toxic, and a key
    with several texts uses the lexicographically greatest. With no labels, every text gets the same low score.
    """
    char_model = fit_character_model(docs, text_col)
    valid_labels = labels.select(
        col(key_col).alias("id"), col(label_col).try_cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    valid_labels = (
        valid_labels.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels, class_sizes = balanced_sample(
        valid_labels, "toxic", sample_size, hash_uniform("id")
    )

    def preprocess_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(char_model)
        return (
            pa.array(_normalize_texts(decoder.restore(as_strings(batch))), pa.string())
            for batch in batches
        )

    # Safe to broadcast: the sampled labels have at most sample_size rows.
    sample = docs.select(col(key_col).alias("id"), col(text_col).alias("text")).join(
        broadcast(sampled_labels), "id"
    )
    sample = sample.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    sample = sample.select(
        "toxic", map_texts("text", preprocess_batches, "string").alias("words")
    )
    sample = materialize(
        sample.withColumn("fold", pmod(F.hash("words"), lit(_NUM_FOLDS)))
    )

    cues, out_of_fold_cues = _select_cues(_count_candidates(sample), max_cues)
    return ToxicityModel(
        char_model, cues, _calibrate(sample, out_of_fold_cues, class_sizes)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and the ``cues`` found in the deobfuscated text.

    Null and empty texts score the same as texts without cues. All rows are preserved, and existing columns with
    these three names are overwritten. Does not shuffle.
    """
    return with_struct_fields(docs, model.score(text_col))


class _CueMatcher:
    """Aho-Corasick matcher that finds the cues of several weight tables in a single pass."""

    def __init__(self, tables: Sequence[Mapping[str, float]]) -> None:
        self._tables = tables
        self._automaton = ahocorasick.Automaton()
        for cue in set().union(*tables):
            self._automaton.add_word(cue, cue)
        self._automaton.make_automaton()

    def search(self, text: str) -> tuple[list[float], list[str]]:
        """Return the maximum passage evidence for each table, and the matched cues."""
        cues_by_start: dict[int, list[str]] = {}
        for end, cue in self._automaton.iter(text) if len(self._automaton) else ():
            cues_by_start.setdefault(end - len(cue), []).append(cue)
        matched_cues = sorted({cues[-1].strip() for cues in cues_by_start.values()})
        return [
            self._worst_passage(cues_by_start, table) for table in self._tables
        ], matched_cues

    @staticmethod
    def _worst_passage(
        cues_by_start: Mapping[int, list[str]], table: Mapping[str, float]
    ) -> float:
        max_evidence = evidence = prev_start = 0.0
        for start, cues in cues_by_start.items():
            evidence = max(0.0, evidence - FADING * (start - prev_start)) + max(
                table.get(cue, 0.0) for cue in cues
            )
            max_evidence = max(max_evidence, evidence)
            prev_start = start
        return max_evidence


def _normalize_texts(texts: Sequence[str]) -> list[str]:
    """Lowercase each text, replace non-letters with spaces and pad both ends with a space."""
    concatenated, offsets = concat_texts(texts)
    normalized = (
        lookup_code_points(_LETTER_OR_SPACE, code_points(concatenated))
        .tobytes()
        .decode("utf-16-le")
    )
    return [
        normalized[start - 1 : end] for start, end in zip(offsets[:-1], offsets[1:])
    ]


def _count_candidates(sample: DataFrame) -> DataFrame:
    """Count, per class and fold, the words and prefixes that occur more than once in toxic texts.

    Words are deduplicated within each text. A single space prefixes every word, so its row holds the totals.
    """
    doc_words = sample.select(
        "toxic", "fold", explode(array_distinct(split("words", " "))).alias("word")
    )
    column_index = col("toxic") * _NUM_FOLDS + col("fold")
    word_counts = doc_words.groupBy("word").agg(
        *[
            count_if(column_index == i).alias(name)
            for i, name in enumerate(_COUNT_COLUMNS)
        ]
    )
    padded = concat(lit(" "), "word", lit(" "))
    prefixes = [left(padded, lit(1 + length)) for length in (0, *_CUE_LENGTHS)]
    candidates = word_counts.select(
        explode(array_distinct(array(padded, *prefixes))).alias("cue"), *_COUNT_COLUMNS
    )
    counts = candidates.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    with_totals = counts.withColumns(
        {name: expr(" + ".join(cols)) for name, cols in _COUNT_COLUMNS_BY_LABEL.items()}
    )
    return materialize(with_totals.filter("toxic > 1 OR cue = ' '"))


def _select_cues(
    counts: DataFrame, max_cues: int
) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Return the cue weight table for the full sample, and one table per held-out fold."""
    totals = np.reshape(
        counts.filter("cue = ' '").select(_COUNT_COLUMNS).first()
        or [0] * len(_COUNT_COLUMNS),
        (2, _NUM_FOLDS),
    )
    clean_total, toxic_total = totals.sum(axis=1) + 1
    excess = col("toxic") - col("clean") * float(
        MIN_RATE_RATIO / 2 * toxic_total / clean_total
    )
    top_candidates = (
        counts.filter((excess > 0) & (trim("cue") != ""))
        .orderBy(excess.desc(), "cue")
        .limit(max_cues)
        .toArrow()
    )
    cues = np.array(top_candidates["cue"].to_pylist(), object)
    cue_counts = np.stack(
        [top_candidates[name].to_numpy() for name in _COUNT_COLUMNS]
    ).reshape(2, _NUM_FOLDS, len(cues))

    def build_table(folds: np.ndarray) -> dict[str, float]:
        weights = _compute_cue_weights(cue_counts[:, folds], totals[:, folds])
        return dict(zip(cues[weights > 0], weights[weights > 0].tolist()))

    folds = np.arange(_NUM_FOLDS)
    return build_table(folds), [build_table(folds[folds != fold]) for fold in folds]


def _compute_cue_weights(cue_counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each candidate's log rate ratio, or 0 if it is rejected. Counts are indexed by class, fold and cue."""
    counts = cue_counts.sum(axis=1)
    sizes = totals.sum(axis=1, keepdims=True) + 1.0
    priors = sizes / sizes.sum()
    g_statistic = 2 * (
        counts * np.log(counts.clip(min=1) / (priors * counts.sum(axis=0).clip(min=1)))
    ).sum(axis=0)
    clean_rate, toxic_rate = (counts + priors) / sizes
    # Duplicate texts share a fold, so requiring several folds stops one repeated text from creating a cue.
    in_multiple_folds = np.count_nonzero(cue_counts[1], axis=0) > 1
    is_cue = (
        in_multiple_folds
        & (g_statistic >= MIN_SIGNIFICANCE)
        & (toxic_rate >= MIN_RATE_RATIO * clean_rate)
    )
    return np.log(toxic_rate / clean_rate) * is_cue


def _calibrate(
    sample: DataFrame,
    tables: Sequence[Mapping[str, float]],
    class_sizes: Mapping[int, int],
) -> np.ndarray:
    """Fit the logistic regression with Newton's method, collecting three numbers per sample row to the driver."""

    def compute_evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _CueMatcher(tables)
        for batch in batches:
            yield pa.array(
                [matcher.search(text)[0] for text in as_strings(batch)],
                pa.list_(pa.float64()),
            )

    evidence = map_texts("words", compute_evidence, "array<double>")[col("fold")]
    rows = np.array(
        sorted(sample.select("toxic", evidence, F.length("words")).collect()), float
    ).reshape(-1, 3)
    labels = rows[:, 0].astype(int)
    class_fractions = np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)]) / max(
        1, sum(class_sizes.values())
    )
    weights = (
        class_fractions * len(rows) / np.bincount(labels, minlength=2).clip(min=1)
    )[labels]

    features = _build_features(rows[:, 1], rows[:, 2])
    prior = np.array([-3.0, 0.0, 0.0])
    coefficients = np.zeros(len(prior))
    for _ in range(50):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * (
            coefficients - prior
        )
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients


def _build_features(evidence: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Stack the intercept, evidence and, if there is evidence, text length (long texts match more cues by chance)."""
    log_length = np.log(np.clip(lengths, 100, 10_000) / 1000)
    return np.stack(
        [np.ones(len(evidence)), np.log1p(evidence), log_length * (evidence > 0)],
        axis=1,
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
