"""Word shingling, MinHash signatures, and near-duplicate detection within a bounded set of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil, sqrt

import numpy as np

from tillworks.llm.arrays import extend_hashes, sorted_distinct, hash_words

# Hash shingles in batches so that the hash matrix fits in the CPU cache.
SHINGLE_BATCH_SIZE = 256

# Standard deviations by which signature agreement may fall below its expected value at the similarity threshold.
AGREEMENT_TOLERANCE = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings for candidate generation and near-duplicate verification.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent`` / 100. A pair
    with similarity s shares no band with probability ``(1 - s ** band_rows) ** bands``. By default that is 1.3e-7 at
    the threshold and 3e-16 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive and percent must lie in (0, 100]")

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature positions, which near duplicates reach with very high probability."""
        num_hashes = self.bands * self.band_rows
        threshold = self.percent / 100
        return max(
            1,
            ceil(
                num_hashes * threshold
                - AGREEMENT_TOLERANCE * sqrt(num_hashes * threshold * (1 - threshold))
            ),
        )

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return np.random.PCG64(self.seed).random_raw((2, self.bands * self.band_rows))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Text shorter than ``shingle_words`` forms one shingle."""
        word_hashes = hash_words(text)
        width = min(self.shingle_words, len(word_hashes))
        shingle_hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            shingle_hashes = extend_hashes(
                shingle_hashes, word_hashes[offset : offset + len(shingle_hashes)]
            )
        return sorted_distinct(shingle_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature using the strongly universal hash family ``(a x + b mod 2^64) >> 32``."""
        multipliers, offsets = self._coefficients
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max)
        keys = shingles[:, None] >> np.uint64(32)
        for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
            hashes = keys[start : start + SHINGLE_BATCH_SIZE] * multipliers
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band, hashed from the band number and its MinHash values."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for min_hashes in signatures.reshape(-1, self.bands, self.band_rows).transpose(
            2, 0, 1
        ):
            keys = extend_hashes(np.broadcast_to(keys, min_hashes.shape), min_hashes)
        return keys.view(np.int64)

    def spanning_links(
        self, shingle_sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs that form a spanning forest of the near duplicates among non-empty shingle sets.

        Sets with the same label are already in one connected component. Pairs are filtered by signature agreement,
        then verified against the full sets. Pairs already connected through other edges are skipped.
        """
        signatures = np.array([self.signature(shingles) for shingles in shingle_sets])
        labels = labels.copy()
        for current in range(1, len(shingle_sets)):
            unconnected = np.flatnonzero(labels[:current] != labels[current])
            agreement = np.count_nonzero(
                signatures[unconnected] == signatures[current], axis=1
            )
            is_candidate = agreement >= self.least_agreement
            candidates = unconnected[is_candidate][
                np.argsort(-agreement[is_candidate], kind="stable")
            ]
            while len(candidates):
                candidate = int(candidates[0])
                candidates = candidates[1:]
                if self.confirms(shingle_sets[candidate], shingle_sets[current]):
                    labels[labels == labels[current]] = labels[candidate]
                    candidates = candidates[labels[candidates] != labels[candidate]]
                    yield candidate, current

    def confirms(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.concatenate([first, second])
        merged.sort(kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )
