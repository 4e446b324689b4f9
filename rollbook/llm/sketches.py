"""MinHash LSH band keys and odd sketches computed from a text's word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash
sample. Shared samples cancel when two bitmaps are XORed, so the remaining set bits estimate the
number of differing samples. The estimate is more precise for more similar texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    counts_to_offsets,
    mix64,
    segment_sums,
    to_list_array,
    to_struct_array,
)
from rollbook.llm.texts import NOT_SPACE, TextBuffer, WordSpans, ngram_hashes

SKETCH_SCHEMA = (
    "n_shingles bigint, set_high bigint, set_low bigint,"
    " bands array<bigint>, odd_sketch array<bigint>, set_parity array<bigint>"
)
ODD_SKETCH_WORDS = 16
_ODD_SKETCH_BITS = 64 * ODD_SKETCH_WORDS
_NUM_PERMUTATIONS = 256
_MULTIPLIERS = (
    mix64(np.arange(1, _NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    )
    | 1
)
# Acceptable probability that a pair exactly at the threshold shares no band.
_FALSE_NEGATIVE_RATE = 3e-6
# Number of standard errors an estimate may fall below the threshold before the pair is discarded.
_TOLERANCE = 6


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: shingle sets with a Jaccard similarity of at least ``percent`` / 100.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text without words has none.
    """

    shingle_words: int = 5
    percent: int = 80

    def holds(self, left: bytes, right: bytes) -> bool:
        """Check the threshold using exact Jaccard similarity on the unhashed shingles."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        n_shared = len(left_shingles & right_shingles)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left_shingles) + len(right_shingles) - n_shared
        )

    def banding(self) -> tuple[int, int]:
        """Return the band count and size, using the largest size that meets the false negative rate."""
        for band_size in range(16, 0, -1):
            for n_bands in range(1, _NUM_PERMUTATIONS // band_size + 1):
                if (
                    1 - (self.percent / 100) ** band_size
                ) ** n_bands <= _FALSE_NEGATIVE_RATE:
                    return n_bands, band_size
        return _NUM_PERMUTATIONS, 1

    def is_plausible(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Return whether pairs with these odd sketch distances could be near duplicates."""
        threshold = self.percent / 100
        std_error = math.sqrt(threshold * (1 - threshold) / _NUM_PERMUTATIONS)
        return (
            estimate_similarity(hamming_distances) >= threshold - _TOLERANCE * std_error
        )

    def allows(self, n_different: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check the threshold given two sets' symmetric difference size and the sum of their sizes."""
        return n_different * (100 + self.percent) <= total_size * (100 - self.percent)

    def shingle_hashes(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles, and the per-text offsets."""
        words = WordSpans(texts.lower(), NOT_SPACE)
        remaining = words.remaining()
        is_complete = remaining >= np.minimum(words.counts, self.shingle_words).repeat(
            words.counts
        )
        hashes = ngram_hashes(words.hashes(), remaining, self.shingle_words)[
            is_complete
        ]
        return distinct(
            hashes, counts_to_offsets(segment_sums(is_complete, words.offsets))
        )

    def sketch(self, texts: TextBuffer) -> pa.Array:
        """Compute the ``SKETCH_SCHEMA`` fields for each text.

        ``set_high`` and ``set_low`` together form a digest of the shingle set.
        """
        shingles, offsets = self.shingle_hashes(texts)
        signatures = _minhash_signatures(shingles, offsets)
        n_bands, band_size = self.banding()
        bands = signatures[:, : n_bands * band_size].reshape(-1, band_size).sum(axis=1)
        row_offsets = np.arange(len(texts) + 1)
        sizes = np.diff(offsets)
        # Use four to eight bits per shingle, with a power-of-two width so bitmaps can be XOR-folded.
        parity_words = 1 << np.frexp(np.maximum(sizes - 1, 0) // 16)[1].astype(np.int64)
        return to_struct_array(
            n_shingles=sizes,
            set_high=segment_sums(shingles, offsets, np.uint64).view(np.int64),
            set_low=segment_sums(mix64(shingles), offsets, np.uint64).view(np.int64),
            bands=to_list_array(bands, row_offsets * n_bands),
            odd_sketch=_parity(
                signatures.ravel(),
                row_offsets * _NUM_PERMUTATIONS,
                np.full(len(texts), ODD_SKETCH_WORDS),
            ),
            set_parity=_parity(shingles, offsets, parity_words),
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        shifts = range(min(self.shingle_words, len(words)))
        return set(zip(*(words[shift:] for shift in shifts), strict=False))


def estimate_similarity(hamming_distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    unsaturated = np.maximum(
        1 - 2 * hamming_distances / _ODD_SKETCH_BITS, 1 / _ODD_SKETCH_BITS
    )
    return np.maximum(
        1 + _ODD_SKETCH_BITS / (4 * _NUM_PERMUTATIONS) * np.log(unsaturated), 0
    )


def _minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one MinHash signature per set, with each sample hashed with its permutation index."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    values = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.empty((_NUM_PERMUTATIONS, len(non_empty)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, row in zip(_MULTIPLIERS, min_hashes, strict=True):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(offsets) - 1, _NUM_PERMUTATIONS), np.uint64)
    signatures[non_empty] = min_hashes.T
    return mix64(
        signatures + (np.arange(1, _NUM_PERMUTATIONS + 1, dtype=np.uint64) << 32)
    )


def _parity(
    hashes: np.ndarray, offsets: np.ndarray, n_words: np.ndarray
) -> pa.ListArray:
    """Build a parity bitmap of ``n_words`` 64-bit words per sequence, flipping one bit per hash."""
    word_offsets = counts_to_offsets(n_words)
    counts = np.diff(offsets)
    bit_indices = hashes.view(np.int64) & (64 * n_words - 1).repeat(counts)
    words = np.zeros(word_offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        word_offsets[:-1].repeat(counts) + (bit_indices >> 6),
        1 << (bit_indices & 63),
    )
    return to_list_array(words, word_offsets)
