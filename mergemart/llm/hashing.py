"""Vectorized XXH64 over overlapping slices of a buffer, several times faster than one library call per slice."""

import numpy as np

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the hash of each ``data[start : start + length]``. Each step runs only on the slices that need it."""
    padded = np.append(data, np.zeros(8, np.uint8))
    # Strided view of the little-endian 64-bit word at each byte offset.
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    state = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    striped_idx = np.flatnonzero(lengths >= _STRIPE_BYTES)
    state[striped_idx] = _consume_stripes(
        words, starts[striped_idx], lengths[striped_idx] // _STRIPE_BYTES, seed
    )
    state += lengths.astype(np.uint64)

    ends = starts + lengths
    for step_bytes, block_bytes in ((8, 32), (4, 8), (1, 4)):
        remaining = lengths & block_bytes - 1
        offsets = ends - remaining
        for consumed in range(0, block_bytes - step_bytes, step_bytes):
            active_idx = np.flatnonzero(remaining >= consumed + step_bytes)
            state[active_idx] = _consume_tail(
                state[active_idx], words[offsets[active_idx] + consumed], step_bytes
            )

    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _consume_stripes(
    words: np.ndarray, starts: np.ndarray, stripe_counts: np.ndarray, seed: int
) -> np.ndarray:
    initial = np.array(
        [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)], np.uint64
    )
    lane_offsets = starts + np.arange(0, _STRIPE_BYTES, 8)[:, None]
    lanes = _round(initial[:, None], words[lane_offsets])
    active_idx = np.arange(len(starts))
    for stripe in range(1, stripe_counts.max(initial=0)):
        active_idx = active_idx[stripe_counts[active_idx] > stripe]
        lanes[:, active_idx] = _round(
            lanes[:, active_idx],
            words[lane_offsets[:, active_idx] + stripe * _STRIPE_BYTES],
        )
    state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
    for lane in lanes:
        state = (state ^ _round(0, lane)) * _P1 + _P4
    return state


def _consume_tail(state: np.ndarray, values: np.ndarray, step_bytes: int) -> np.ndarray:
    if step_bytes == 8:
        return _rotate_left(state ^ _round(0, values), 27) * _P1 + _P4
    if step_bytes == 4:
        return _rotate_left(state ^ (values & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    return _rotate_left(state ^ (values & 0xFF) * _P5, 11) * _P1


def _round(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    return _rotate_left(state + values * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
