"""64-bit hashes of sliding windows over the words or bytes of a text."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> _HALF_WORD_BITS
    return mixed


def word_run_hashes(words: Sequence[bytes], length: int) -> np.ndarray:
    """Hash each window of ``length`` consecutive words."""
    return _extend_window_hashes(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), 1, length
    )


def byte_run_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash each window of ``length`` consecutive bytes. ``length`` must be at least 8."""
    if len(text) < length:
        return np.empty(0, np.uint64)
    return _extend_window_hashes(
        np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy(), 8, length
    )


def _extend_window_hashes(
    hashes: np.ndarray, current_length: int, length: int
) -> np.ndarray:
    while current_length < length:
        shift = min(current_length, length - current_length)
        hashes = mix64(hashes[:-shift]) + hashes[shift:]
        current_length += shift
    return mix64(hashes)
