"""Batched Smith-Waterman local alignment of word sequences."""

from collections.abc import Sequence

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


def align(
    patterns: Sequence[np.ndarray],
    score_masks: Sequence[np.ndarray],
    passages: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best local alignment score and its start and end offsets in the passage.

    Pattern words excluded by ``score_masks`` get no match reward and no gap penalty.
    Ties go to the alignment that ends first in the pattern. A pair with no match scores 0.
    """
    pattern_words, pattern_mask = _pad_sequences(patterns)
    passage_words, passage_mask = _pad_sequences(passages)
    # Pack each cell as score * scale + start, so taking maxima propagates the start without a traceback.
    scale = np.int32(len(passage_words) + 1)
    initial_cells = np.arange(scale, dtype=np.int32)[:, None]
    gap_scores = initial_cells * GAP_SCORE * scale
    cells = np.tile(initial_cells, (1, len(passages)))
    best, ends = np.zeros((2, len(passages)), np.int32)
    for words, is_valid, weight in zip(
        pattern_words, pattern_mask, _pad_sequences(score_masks)[0] * scale
    ):
        diagonal = cells[:-1] + np.where(
            (passage_words == words) & passage_mask & is_valid,
            MATCH_SCORE * weight,
            MISMATCH_SCORE * scale,
        )
        cells[1:] = np.maximum(
            np.maximum(diagonal, cells[1:] + GAP_SCORE * weight), initial_cells[1:]
        )
        # With a linear gap penalty, one cumulative maximum handles all gaps along the passage.
        cells = np.maximum.accumulate(cells - gap_scores) + gap_scores
        row_best = cells.max(axis=0)
        improved = row_best // scale > best // scale
        best[improved], ends[improved] = row_best[improved], cells[:, improved].argmax(
            axis=0
        )
    return best // scale, best % scale, ends


def _pad_sequences(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one column per sequence, and a mask of its non-padding entries."""
    lengths = np.array([len(sequence) for sequence in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(mask.shape, sequences[0].dtype)
    padded[mask] = np.concatenate(sequences)
    return np.ascontiguousarray(padded.T), np.ascontiguousarray(mask.T)
