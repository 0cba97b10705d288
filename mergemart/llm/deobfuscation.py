"""Deobfuscate leetspeak, letter spacing and repeated characters using noisy-channel decoding.

An obfuscated word is modelled as a lattice. Each character can decode to itself or to a letter it resembles,
and separators and repeats can be deleted. Viterbi decoding selects the path that minimises the channel
cost plus the cost under a character 4-gram model of the corpus.

Most text is unambiguous, so vectorised operations locate the ambiguous spans first. The model's context is
at most three characters and stops at a word's start, so each span is decoded independently and cached.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from mergemart.llm.batches import as_strings, compute_histogram, map_texts
from mergemart.llm.characters import (
    BMP_SIZE,
    FOLDING_TABLE,
    code_points,
    concat_texts,
    lookup_code_points,
)

# Maps digits, symbols and homoglyphs from other scripts to the Latin letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "£": "l",
    "*": "aeiou",
    "а": "a",
    "с": "c",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "ѕ": "s",
    "х": "x",
    "у": "y",
    "ο": "o",
}
# Characters that may be inserted between letters: space, punctuation, soft hyphen and zero-width characters.
SEPARATORS = " .-_*·\u00ad\u200b\u200c\u200d"
# Homoglyphs that are treated as literal punctuation at the end of a word.
CLOSING_MARKS = "!*"

# Channel model costs, in nats.
SUBSTITUTION_COST = 1.0
SINGLE_REPEAT_COST = 5.0
REPEAT_COST = 0.1
SINGLE_SEPARATOR_COST = 2.0
SPACING_COST = 0.2
# Digits and symbols are rarely literal next to a word, and even less often inside one. So are spaced-out letters.
LITERAL_SIGN_COST = 3.0
LITERAL_INNER_SIGN_COST = 8.0
LITERAL_SPACING_COST = 2.0

# Model alphabet: a word boundary, a to z, and five buckets shared by all other letters.
_SYMBOL_BITS = 5
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_CONTEXT_LENGTH = 3
_NUM_CONTEXTS = _NUM_SYMBOLS**_CONTEXT_LENGTH
_SMOOTHING = 0.05
_AMBIGUOUS_DOUBLE_COST = 6.0
_SPAN_CACHE_SIZE = 1 << 16
_MAX_CACHED_SPAN_LENGTH = 64


def _build_symbol_table() -> np.ndarray:
    symbols = np.where(
        FOLDING_TABLE < 0x80,
        FOLDING_TABLE.astype(np.int64) - ord("a") + 1,
        27 + FOLDING_TABLE % 5,
    )
    return symbols.clip(min=0).astype(np.uint8)


def _build_flag_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(BMP_SIZE), code_points(characters))


SYMBOL_TABLE = _build_symbol_table()
_IS_HOMOGLYPH = _build_flag_table("".join(HOMOGLYPHS))
_IS_SEPARATOR = _build_flag_table(SEPARATORS)
_IS_CLOSING_MARK = _build_flag_table(CLOSING_MARKS)


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model, stored as a fixed-size table of negative log probabilities in nats."""

    costs: np.ndarray

    def restore(self, text: Column | str) -> Column:
        """Return the most likely deobfuscated form of ``text``, preserving nulls."""

        def restore_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(self)
            for texts in slices:
                null_mask = texts.is_null().to_numpy(zero_copy_only=False)
                yield pa.array(
                    decoder.restore(as_strings(texts)), pa.string(), mask=null_mask
                )

        return map_texts(text, restore_slices, "string")


def fit_character_model(docs: DataFrame, text: str = "text") -> CharacterModel:
    """Fit a character model on within-word 4-gram counts. A corpus with no 4-grams gives a uniform model.

    Each order is interpolated with the next lower order using Witten-Bell weights. The lower order always gets
    a weight of at least ``_SMOOTHING``, so out-of-vocabulary words can be decoded however large the corpus is.
    """

    def extract_ngrams(texts: pa.Array) -> np.ndarray:
        codes = _ngram_codes(
            lookup_code_points(
                SYMBOL_TABLE, code_points(concat_texts(as_strings(texts))[0])
            )
        )
        return codes[codes != 0]

    ngram_counts = compute_histogram(
        docs, text, extract_ngrams, _NUM_CONTEXTS * _NUM_SYMBOLS
    )
    probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    for context_length in range(_CONTEXT_LENGTH + 1):
        counts = ngram_counts.reshape(
            -1, _NUM_SYMBOLS**context_length, _NUM_SYMBOLS
        ).sum(axis=0)
        totals = counts.sum(axis=1, keepdims=True)
        num_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
        weight = (1 - _SMOOTHING) * totals / (totals + num_distinct).clip(min=1)
        probs = weight * counts / totals.clip(min=1) + (1 - weight) * np.resize(
            probs, counts.shape
        )
    return CharacterModel(-np.log(probs).astype(np.float32).ravel())


class Decoder:
    """A Viterbi decoder for obfuscated text. It caches decoded spans, so reuse one instance per task."""

    def __init__(self, model: CharacterModel) -> None:
        self._costs = model.costs
        self._recall = lru_cache(_SPAN_CACHE_SIZE)(self.decode)

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return the most likely deobfuscated form of each text."""
        joined, offsets = concat_texts(texts)
        points = code_points(joined)
        symbols = lookup_code_points(SYMBOL_TABLE, points)
        codes = _ngram_codes(symbols)
        starts, ends = _find_ambiguous_spans(
            points, symbols, self._ambiguous(points, symbols, codes)
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        contexts = codes[starts] >> _SYMBOL_BITS
        word_end_mask = symbols[ends] == 0

        parts = [[] for _ in texts]
        cursors = offsets[:-1].tolist()
        for row, start, end, context, ends_word in zip(
            *[a.tolist() for a in (rows, starts, ends, contexts, word_end_mask)]
        ):
            decode = (
                self._recall if end - start <= _MAX_CACHED_SPAN_LENGTH else self.decode
            )
            parts[row] += [
                joined[cursors[row] : start],
                decode(joined[start:end], context, ends_word),
            ]
            cursors[row] = end
        return [
            "".join([*row_parts, joined[start : end - 1]])
            for row_parts, start, end in zip(parts, cursors, offsets[1:])
        ]

    def decode(self, span: str, context: int = 0, ends_word: bool = True) -> str:
        """Return the minimum-cost decoding of ``span``, given the preceding symbols in ``context``."""
        costs = memoryview(self._costs)
        symbol_table = memoryview(SYMBOL_TABLE)
        # Map each state (the last three symbols) to its minimum cost so far and its path as a linked list.
        paths = {context: (0.0, None)}
        for candidates in build_lattice(span):
            next_paths = {}
            for candidate, channel_cost in candidates:
                symbol = (
                    symbol_table[min(ord(candidate), BMP_SIZE - 1)]
                    if candidate
                    else None
                )
                for state, (cost, path) in paths.items():
                    cost += channel_cost
                    if symbol or (symbol == 0 and state):
                        code = state << _SYMBOL_BITS | symbol
                        cost, state = cost + costs[code], (
                            code % _NUM_CONTEXTS if symbol else 0
                        )
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = (cost, (candidate, path))
            paths = next_paths
        end_costs = {
            state: costs[state << _SYMBOL_BITS] if state and ends_word else 0.0
            for state in paths
        }
        path = paths[min(paths, key=lambda state: paths[state][0] + end_costs[state])][
            1
        ]
        reversed_chars = []
        while path:
            candidate, path = path
            reversed_chars.append(candidate)
        return "".join(reversed(reversed_chars))

    def _ambiguous(
        self, points: np.ndarray, symbols: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of homoglyphs next to Latin letters, unlikely repeats and separators within words."""
        is_latin = (symbols > 0) & (symbols <= len(string.ascii_lowercase))
        is_homoglyph = lookup_code_points(_IS_HOMOGLYPH, points)
        in_word = (symbols > 0) | is_homoglyph
        is_separator = lookup_code_points(_IS_SEPARATOR, points)
        is_ambiguous = is_homoglyph & _shift(is_latin, -1)
        trailing = np.flatnonzero(is_homoglyph & _shift(is_latin, 1))
        is_ambiguous[
            trailing[~lookup_code_points(_IS_CLOSING_MARK, points[trailing])]
        ] = True

        folded = lookup_code_points(FOLDING_TABLE, points)
        is_repeat = (folded == _shift(folded, 1)) & (symbols > 0)
        repeats = np.flatnonzero(is_repeat)
        is_ambiguous[
            repeats[
                is_repeat[repeats - 1]
                | (self._costs[codes[repeats]] > _AMBIGUOUS_DOUBLE_COST)
            ]
        ] = True

        prev_in_word = _shift(in_word, 1)
        next_in_word = _shift(in_word, -1)
        is_ambiguous |= (
            is_separator
            & (points != ord(" "))
            & _shift(is_latin, 1)
            & _shift(is_latin, -1)
        )
        is_isolated = in_word & ~prev_in_word & ~next_in_word
        is_gap = is_separator & _shift(is_isolated, 1) & _shift(is_isolated, -1)
        is_spacing = is_gap & (_shift(is_gap, 2) | _shift(is_gap, -2))
        if is_spacing.any():
            in_run = is_spacing | _shift(is_spacing, 1) | _shift(is_spacing, -1)
            run_ids = np.cumsum(in_run & ~_shift(in_run, 1))
            is_ambiguous |= is_spacing & np.isin(run_ids, run_ids[in_run & is_latin])
        return is_ambiguous


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and channel costs for each character. An empty candidate is a deletion."""
    padded = f"\n\n\n{span}\n\n"
    is_upper = span.isupper()
    for i in range(len(span)):
        candidates = _candidate_decodings(
            padded[i : i + 3], span[i], padded[i + 4 : i + 6]
        )
        yield (
            [(candidate.upper(), cost) for candidate, cost in candidates]
            if is_upper
            else candidates
        )


def _candidate_decodings(before: str, char: str, after: str) -> list[tuple[str, float]]:
    """Return the ``(decoding, cost)`` candidates for a character, given the three before it and the two after."""
    is_inner = _is_word_char(before[-1]) and _is_word_char(after[0])
    is_spacing = (
        char in SEPARATORS
        and is_inner
        and not _is_word_char(before[-2])
        and not _is_word_char(after[1])
    )
    if is_spacing:
        return [(char, LITERAL_SPACING_COST), ("", SPACING_COST)]

    in_long_run = char.lower() * 3 in (before[1:] + char + after).lower()
    word_continues = any(_is_word_char(other) and other != char for other in after)
    candidates = [(char, 0.0)]
    if char in HOMOGLYPHS and (word_continues or char not in CLOSING_MARKS):
        is_decorative = in_long_run and not word_continues and not char.isdigit()
        candidates = [
            (
                char,
                (
                    0.0
                    if is_decorative
                    else LITERAL_INNER_SIGN_COST if is_inner else LITERAL_SIGN_COST
                ),
            )
        ]
        candidates += [
            (replacement, SUBSTITUTION_COST) for replacement in HOMOGLYPHS[char]
        ]
    if char in SEPARATORS and char != " " and is_inner:
        candidates.append(("", SINGLE_SEPARATOR_COST))
    elif char.lower() == before[-1].lower() and _is_word_char(char):
        has_adjacent_repeat = any(
            pair[0] == pair[1] and pair.isalpha() for pair in (before[:2], after)
        )
        candidates.append(
            (
                "",
                (
                    REPEAT_COST
                    if in_long_run or has_adjacent_repeat
                    else SINGLE_REPEAT_COST
                ),
            )
        )
    return candidates


def _is_word_char(char: str) -> bool:
    return char.isalpha() or (char in HOMOGLYPHS and char not in SEPARATORS)


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values right by ``offset``. Wraparound is safe because concatenated texts start and end with a newline."""
    return np.roll(values, offset)


def _ngram_codes(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and up to three preceding symbols from the same word into one integer."""
    codes = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for distance in range(1, _CONTEXT_LENGTH + 1):
        prev_symbols = _shift(symbols, distance) * in_word
        codes |= prev_symbols.astype(np.int32) << _SYMBOL_BITS * distance
        in_word = prev_symbols != 0
    return codes


def _find_ambiguous_spans(
    points: np.ndarray, symbols: np.ndarray, is_ambiguous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ambiguous positions within their words by the model's context length, and return span starts and ends."""
    in_word = (symbols > 0) | lookup_code_points(_IS_HOMOGLYPH, points)
    for _ in range(_CONTEXT_LENGTH):
        is_ambiguous = is_ambiguous | (
            in_word & (_shift(is_ambiguous, 1) | _shift(is_ambiguous, -1))
        )
    bounds = np.flatnonzero(is_ambiguous[1:] != is_ambiguous[:-1]) + 1
    return bounds[::2], bounds[1::2]
