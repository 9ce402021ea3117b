"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorised batch search."""

from __future__ import annotations

import numpy as np

from starloom.llm.arrays import run_start_mask
from starloom.llm.bit_vectors import RankBitVector

SAMPLE_DISTANCE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling: each pass sorts the suffixes that are still tied on a prefix twice as long as before.
    """
    count = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    keys = np.zeros(count, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: max(count - offset, 0)] |= symbols[offset:]
    order = np.arange(count)
    ranks = np.empty(count, np.int64)
    positions = suffixes = np.arange(count)
    while len(positions):
        sort_idx = np.argsort(keys)
        order[positions] = suffixes = suffixes[sort_idx]
        is_group_start = run_start_mask(keys[sort_idx])
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] * count + ranks[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return order


class WaveletTree:
    """A wavelet tree with one bit vector per level, in the wavelet matrix layout.

    Levels run from the least to the most significant bit, so the symbols are sorted after the last one. A single
    traversal from a position therefore gives the number of smaller symbols plus its rank among equal ones.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each position and symbol, count all smaller symbols plus the equal ones before that position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            go_right = bits[positions] if symbols is None else symbols >> level & 1
            positions = np.where(go_right, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """Phrase index over positive symbols, backed by their Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_DISTANCE == 0
        self._rows = len(symbols)
        self._largest = symbols.max()
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and match count for each phrase ``symbols[start:start + length]``.

        Uses backward search: each step prepends one more symbol for the phrases that still have matches.
        """
        lo = np.zeros(len(starts), np.int64)
        hi = np.full(len(starts), self._rows)
        active_phrases = np.arange(len(starts))
        matched_len = 0
        while len(
            active_phrases := active_phrases[lengths[active_phrases] > matched_len]
        ):
            matched_len += 1
            symbol = symbols[
                starts[active_phrases] + lengths[active_phrases] - matched_len
            ]
            bounds = self._preceding.sorted_rank(
                np.stack([lo[active_phrases], hi[active_phrases]]), symbol
            )
            lo[active_phrases], hi[active_phrases] = bounds * (
                (symbol > 0) & (symbol <= self._largest)
            )
            active_phrases = active_phrases[lo[active_phrases] < hi[active_phrases]]
        return lo, hi - lo

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text offset of each suffix array row, applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
