"""Vectorised text operations on code point arrays, avoiding slow per-character loops."""

import unicodedata
from collections.abc import Sequence

import numpy as np

BMP_SIZE = 0x10000

# Kana and ideographs are written without spaces, so each character is treated as a word.
_CJK_RANGE = range(0x3040, 0xA000)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _fold_code_point(code_point: int) -> int:
    folded = unicodedata.normalize("NFKC", chr(code_point)).lower()[0]
    return (
        ord(folded)
        if unicodedata.category(folded)[0] in "LMN" and ord(folded) < BMP_SIZE
        else 0
    )


# Maps each letter, mark and digit to its lower-case NFKC form, and any other character to 0.
FOLDING_TABLE = np.array(
    [_fold_code_point(code_point) for code_point in range(BMP_SIZE)], np.uint16
)


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lookup_code_points(table: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Look up code points in a Basic Multilingual Plane table. Those outside the BMP are treated as noncharacters."""
    return table.take(points, mode="clip")


def concat_texts(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Join texts with a newline before and after each. Also return their start offsets, followed by the total length."""
    return "\n".join(["", *texts, ""]), np.cumsum(
        [1, *(len(text) + 1 for text in texts)]
    )


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive 32-bit word hashes, and each text's start offset in them followed by the total count.

    A word is a run of letters and digits.
    """
    joined, offsets = concat_texts(texts)
    folded = lookup_code_points(FOLDING_TABLE, code_points(joined))
    in_word = folded != 0
    is_boundary = ~in_word | ((folded >= _CJK_RANGE.start) & (folded < _CJK_RANGE.stop))
    starts = np.flatnonzero(in_word[1:] & (is_boundary[1:] | is_boundary[:-1])) + 1

    # Polynomial hash: weight characters by increasing powers, then divide out the power at each word's start.
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_MULTIPLIER), len(folded)))
    prefix_sums = np.cumsum(powers * folded)
    shifted = (
        np.diff(prefix_sums[starts - 1], append=prefix_sums[-1:])
        * powers[len(folded) - starts]
    )
    hashes = shifted * np.uint64(pow(_HASH_MULTIPLIER, -len(folded), 1 << 64))
    return (hashes >> np.uint64(32)).astype(np.uint32), np.searchsorted(starts, offsets)


def extend_ngrams(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by the next word, returning the 64-bit hashes of all (n + 1)-grams."""
    hashes = ngram_hashes[:-1] * np.uint64(_HASH_MULTIPLIER)
    hashes ^= hashes >> np.uint64(29)
    hashes += word_hashes[len(word_hashes) - len(hashes) :]
    hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes
