"""Compute shingle sets, MinHash LSH bands and odd sketches for batches of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014)
flips one bit per MinHash sample. Samples shared by two texts cancel in the XOR of their sketches, so its population
count measures only their difference, and a few machine words estimate high similarities as well as all samples would.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedsift.functions.arrays import from_matrix
from feedsift.llm.words import Words, distinct, splitmix64

SIGNATURE_SCHEMA = "struct<n_shingles: long, fingerprint: binary, bands: array<long>, sketch: array<long>>"
# A candidate is pruned if its estimated similarity is more than this many MinHash standard errors below the threshold.
_MARGIN_STD_ERRORS = 6


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Attributes:
        percent: the minimum Jaccard similarity of two shingle sets, as a percentage.
        miss_rate: the probability that a pair exactly at the threshold shares no band (a false negative). It drops
            sharply at higher similarities.
        bits: the size of an odd sketch, a multiple of 64.
    """

    percent: int = 80
    shingle_words: int = 5
    samples: int = 512
    bits: int = 1024
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            not 50 <= self.percent <= 100
            or self.shingle_words < 1
            or self.samples < 64
            or self.bits % 64
        ):
            raise ValueError(
                "needs 50 to 100 percent, a shingle of some words, 64 samples and whole 64-bit words"
            )

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and width, using the widest bands that meet ``miss_rate`` within ``samples``."""
        for band_width in range(self.samples, 0, -1):
            collision_prob = (self.percent / 100) ** band_width
            num_bands = (
                1
                if collision_prob == 1
                else math.ceil(
                    math.log(self.miss_rate) / math.log1p(-max(collision_prob, 1e-12))
                )
            )
            if num_bands * band_width <= self.samples:
                return num_bands, band_width
        raise ValueError("too few samples for this miss rate")

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = Words.of(texts)
        padding = self.shingle_words - 1
        word_counts = words.counts()
        padded_size = len(words.starts) + padding * len(texts)
        word_hashes = np.zeros(padded_size + padding, np.uint64)
        word_hashes[np.arange(len(words.starts)) + padding * words.owners()] = (
            words.hashes()
        )
        multipliers = _generate_odd_multipliers(self.shingle_words)
        shingles = splitmix64(
            sum(
                word_hashes[i : padded_size + i] * multiplier
                for i, multiplier in enumerate(multipliers)
            )
        )
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(word_counts - padding, word_counts > 0)
        return [
            distinct(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return a ``SIGNATURE_SCHEMA`` struct per text. Equal sets share a fingerprint; it is null for empty sets."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        index_prefixes = np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
        samples = splitmix64(self._minima(shingle_sets, sizes) | index_prefixes)
        num_bands, band_width = self.banding()
        band_keys = (
            samples[:, : num_bands * band_width]
            .reshape(len(shingle_sets), num_bands, band_width)
            .sum(axis=2)
        )
        bit_indices = (samples % np.uint64(self.bits)).astype(
            np.int64
        ) + self.bits * np.arange(len(shingle_sets))[:, None]
        parities = (
            np.bincount(
                bit_indices.ravel(), minlength=self.bits * len(shingle_sets)
            ).astype(np.uint8)
            & 1
        )
        columns = (
            sizes,
            pa.array(
                [
                    hashlib.blake2b(s, digest_size=16).digest() if len(s) else None
                    for s in shingle_sets
                ],
                pa.binary(),
            ),
            from_matrix(band_keys.astype(np.int64)),
            from_matrix(
                np.packbits(parities)
                .view(np.int64)
                .reshape(len(shingle_sets), self.bits // 64)
            ),
        )
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "bands", "sketch"]
        )

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between one text and each of the others from their odd sketches."""
        hamming_distances = np.bitwise_count(
            (other_sketches ^ sketch).view(np.uint64)
        ).sum(axis=1)
        return 1 + self.bits / (4 * self.samples) * np.log(
            np.maximum(1 - 2 * hamming_distances / self.bits, 1 / self.bits)
        )

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity at which a pair is compared exactly."""
        threshold = self.percent / 100
        return threshold - _MARGIN_STD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / self.samples
        )

    def _minima(self, shingle_sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Compute the MinHash values of each set.

        Each odd multiplier permutes the odd 32-bit integers, over which the shingle hashes are randomly distributed.
        """
        hashes = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        permuted = np.empty_like(hashes)
        non_empty_minhashes = np.empty((self.samples, len(starts)), np.uint32)
        for row, multiplier in zip(
            non_empty_minhashes,
            _generate_odd_multipliers(self.samples).astype(np.uint32),
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        minhashes = np.zeros((len(shingle_sets), self.samples), np.uint64)
        minhashes[sizes > 0] = non_empty_minhashes.T
        return minhashes


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
