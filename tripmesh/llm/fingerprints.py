"""64-bit fingerprints of words and of sliding windows over words or bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

# SplitMix64 generator constants.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def word_fingerprints(text: bytes) -> np.ndarray:
    """Return one fingerprint per whitespace-separated word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two fingerprint arrays element-wise with an order-sensitive hash."""
    mixed = first * np.uint64(_GAMMA)
    mixed += second
    mixed ^= mixed >> 30
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def doubling_steps(length: int, target: int) -> Iterator[int]:
    """Yield the increments that repeatedly double ``length``, capping the last one to stop at ``target``."""
    while length < target:
        step = min(length, target - length)
        yield step
        length += step


def reduce_windows(values: np.ndarray, length: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` values to its fingerprint, or its min or max with a custom ``merge``."""
    for step in doubling_steps(1, length):
        values = merge(values[:-step], values[step:])
    return values
