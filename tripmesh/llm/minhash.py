"""Shingling, b-bit MinHash sketches, and approximate and exact Jaccard similarity checks for document pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tripmesh.llm import arrays
from tripmesh.llm.fingerprints import combine, reduce_windows, word_fingerprints
from tripmesh.llm.linking import PairPredicate

SKETCH_SCHEMA = "id long, text_hash long, n_shingles long, digest binary, signature binary, bands array<long>"


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using b-bit MinHash over shingles of ``shingle_words`` words.

    Two documents are near-duplicates if the Jaccard similarity of their shingle sets is at least ``percent`` / 100.
    The signature keeps ``bits`` bits from each of ``permutations`` minima, and every ``band_rows`` minima form one LSH
    band. With the defaults, a pair exactly at the threshold has a one-in-a-million chance of sharing no band, and an
    even smaller chance of being underestimated by more than ``margin`` standard deviations.
    """

    percent: int = 75
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    band_rows: int = 5
    margin: float = 5.5
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.band_rows <= self.permutations
        ):
            raise ValueError("percent, shingle_words or band_rows is out of range")
        if self.permutations % 64 or not 1 <= self.bits <= 32:
            raise ValueError(
                "permutations must be a multiple of 64, and bits from 1 to 32"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word shingles, ASCII-lowercased. A text shorter than one shingle forms a single one."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_fingerprints(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle fingerprints in ascending order."""
        word_hashes = word_fingerprints(text.lower())
        fingerprints = np.sort(
            reduce_windows(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return fingerprints[arrays.is_run_start(fingerprints)]

    def sketch(self, docs: pa.Table) -> pa.Table:
        """Compute a ``SKETCH_SCHEMA`` row for each keyed text.

        Equal shingle sets have equal digests. The sketch of an empty set is not meaningful.
        """
        shingle_sets = [
            self.shingle_fingerprints(text) for text in docs["text"].to_pylist()
        ]
        minima = self._minima(shingle_sets)
        bands = minima[:, : self.permutations - self.permutations % self.band_rows]
        band_keys = (
            bands.reshape(len(shingle_sets), -1, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        # Store the signature as bit planes, so a few word-level operations compare 64 minima at once.
        bit_planes = np.hstack(
            [np.packbits(minima >> bit & 1 == 1, axis=1) for bit in range(self.bits)]
        )
        row_offsets = np.arange(len(shingle_sets) + 1)
        return pa.table(
            {
                "id": docs["id"],
                "text_hash": docs["text_hash"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "signature": arrays.pack(
                    bit_planes.ravel(), row_offsets * bit_planes.shape[1]
                ),
                "bands": pa.ListArray.from_arrays(
                    row_offsets * band_keys.shape[1], band_keys.ravel()
                ),
            }
        )

    def estimate(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures (rows of 64-bit words), correcting for random collisions."""
        bit_planes = np.split(first ^ second, self.bits, axis=1)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes)).sum(axis=1)
        collision_prob = 2.0**-self.bits
        return (1 - n_mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def signature_test(self, signatures: list[bytes]) -> PairPredicate:
        """Build a predicate accepting pairs whose estimated similarity meets the threshold minus the error margin."""
        packed = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), -1
        )
        threshold = self.percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        min_estimate = threshold - self.margin * std_dev
        return (
            lambda probes, candidates: self.estimate(packed[probes], packed[candidates])
            >= min_estimate
        )

    def exact_test(self, texts: list[bytes]) -> PairPredicate:
        """Build an exact Jaccard threshold predicate that filters on fingerprints, then verifies on word shingles."""
        shingle_sets = [self.shingle_fingerprints(text) for text in texts]
        sizes = np.array([len(fingerprints) for fingerprints in shingle_sets])

        def match_probe(probe: int, candidates: np.ndarray) -> np.ndarray:
            hashes = np.concatenate(
                [shingle_sets[candidate] for candidate in candidates]
            )
            is_shared = (
                shingle_sets[probe].take(
                    np.searchsorted(shingle_sets[probe], hashes), mode="clip"
                )
                == hashes
            )
            intersection_sizes = np.add.reduceat(
                is_shared, arrays.offsets(sizes[candidates])[:-1]
            )
            is_match = self._reaches(
                intersection_sizes, sizes[probe] + sizes[candidates]
            )
            probe_shingles = self.shingles(texts[probe]) if is_match.any() else set()
            for index in np.flatnonzero(is_match):
                candidate = self.shingles(texts[candidates[index]])
                is_match[index] = self._reaches(
                    len(probe_shingles & candidate),
                    len(probe_shingles) + len(candidate),
                )
            return is_match

        def match_pairs(probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            is_match = self._reaches(
                np.minimum(sizes[probes], sizes[candidates]),
                sizes[probes] + sizes[candidates],
            )
            eligible = np.flatnonzero(is_match)
            for start, end in pairwise(
                [*np.flatnonzero(arrays.is_run_start(probes[eligible])), len(eligible)]
            ):
                pairs = eligible[start:end]
                is_match[pairs] = match_probe(probes[pairs[0]], candidates[pairs])
            return is_match

        return match_pairs

    def _reaches(self, intersection_size, total_size):
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash matrix (sets by permutations), rehashed so that the columns' low bits are independent."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            1 << 32, size=(2, self.permutations), dtype=np.uint32
        )
        padded = [
            fingerprints if len(fingerprints) else np.zeros(1, dtype=np.uint64)
            for fingerprints in shingle_sets
        ]
        starts = arrays.offsets([len(fingerprints) for fingerprints in padded])[:-1]
        values = np.concatenate(padded).astype(np.uint32)
        permuted = np.empty_like(values)
        minima = np.empty((len(shingle_sets), self.permutations), dtype=np.uint64)
        for column, (multiplier, increment) in enumerate(
            zip(multipliers | 1, increments, strict=True)
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            minima[:, column] = np.minimum.reduceat(permuted, starts)
        return combine(minima, np.arange(self.permutations, dtype=np.uint64))
