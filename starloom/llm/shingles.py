"""Word shingle sets as sorted arrays of 64-bit hashes, with filters that prune most pairwise comparisons."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    ASCII_WHITE_SPACE,
    TokenizedTexts,
    iter_chunk_slices,
    run_start_mask,
)

SKETCH_BITS = 20
# The low bits of a blocking key hold its size band and the core prefix flag.
BAND_MASK, CORE = 63, 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_BLOCK = 2**20


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingle hashes. Shorter texts have one shingle, or none if blank."""
    for chunk_slice in iter_chunk_slices(texts):
        words = TokenizedTexts.split(texts[chunk_slice], ASCII_WHITE_SPACE)
        # Zero-pad each text so that its shingles do not extend into the next.
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
        shingles = np.zeros(len(hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles * _HASH_MULTIPLIER + hashes[offset : offset + len(shingles)]
            )
        starts = words.offsets + (width - 1) * np.arange(len(words.offsets))
        n_words = np.diff(words.offsets)
        for start, count in zip(
            starts.tolist(), np.maximum(n_words - width + 1, n_words > 0).tolist()
        ):
            sorted_shingles = np.sort(shingles[start : start + count])
            yield sorted_shingles[run_start_mask(sorted_shingles)]


def sketch_indices(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's index in a frequency sketch of ``2**SKETCH_BITS`` counters."""
    return (shingles >> (64 - SKETCH_BITS)).astype(np.intp)


@dataclass(frozen=True)
class JaccardThreshold:
    """Match rule requiring two sets to have a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction

    def reached(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether ``overlap`` meets the threshold for two sets whose sizes sum to ``total_size``."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def bands(self, size: int) -> range:
        """Return a set's power-of-two size bands: its own and those of any larger sets it could match."""
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        return range(size.bit_length(), max_match_size.bit_length() + 1)

    def keys(self, shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return blocking keys for prefix filtering: the set's rarest shingles, with a size band in the low bits.

        Any two matching sets share a key: under any common ordering, sets with ``k`` common elements share one among
        all but the last ``k - 1`` of each. Ordering rare shingles first stops common passages from generating candidate
        pairs. A larger fraction of the smaller set must overlap, so its key falls in a shorter prefix, flagged ``CORE``.
        """
        size = len(shingles)
        num = self.threshold.numerator
        denom = self.threshold.denominator
        min_overlap = -(-size * num // denom)
        min_overlap_with_larger = -(-2 * size * num // (num + denom))
        order = np.argsort(
            frequencies[sketch_indices(shingles)] << 32 | np.arange(size)
        )
        prefix = shingles[order[: size - min_overlap + 1]]
        prefix = prefix.view(np.int64) & ~(BAND_MASK | CORE)
        core_prefix = prefix[: size - min_overlap_with_larger + 1]
        core_prefix |= CORE
        own_band, *larger_bands = self.bands(size)
        return np.concatenate(
            [prefix | own_band, *(core_prefix | band for band in larger_bands)]
        )

    def bitmap(self, shingles: np.ndarray) -> bytes:
        """Build an XOR bitmap signature with at least two bits per shingle. Each shingle flips the bit it hashes to."""
        n_bits = max(2 << self.bands(len(shingles))[-1], 64)
        flip_counts = np.bincount(
            (shingles >> 8 & (n_bits - 1)).astype(np.intp), minlength=n_bits
        )
        return np.packbits(flip_counts & 1).tobytes()

    def overlap_bounds(
        self,
        bitmaps: Sequence[bytes],
        sizes: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the intersection size for each (row, column) pair of sets.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. Wider
        bitmaps are XOR-folded to the narrowest width, which is equivalent to hashing to that width.
        """
        n_words = min(map(len, bitmaps)) // 8
        folded = np.array(
            [
                np.bitwise_xor.reduce(
                    np.frombuffer(bits, np.uint64).reshape(-1, n_words)
                )
                for bits in bitmaps
            ]
        )
        hamming_distances = np.empty((len(rows), len(columns)), np.int64)
        block_size = max(_CELLS_PER_BLOCK // max(len(columns) * n_words, 1), 1)
        column_bitmaps = folded[columns]
        for start in range(0, len(rows), block_size):
            block = slice(start, start + block_size)
            hamming_distances[block] = np.bitwise_count(
                folded[rows[block], None] ^ column_bitmaps
            ).sum(axis=2)
        min_sizes = np.minimum(sizes[rows, None], sizes[columns])
        return np.minimum(
            (sizes[rows, None] + sizes[columns] - hamming_distances) // 2, min_sizes
        )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
    )
