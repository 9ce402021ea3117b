"""Succinct bit vectors with rank (count the set bits before a position) and select (find the n-th set bit)."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from starloom.llm.arrays import lengths_to_offsets

_ONES_PER_SAMPLE = 256
# Header fields: value count, bit width of the low parts, and number of 64-bit words holding the high parts.
_ELIAS_FANO_HEADER = struct.Struct("<QQQ")


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, least significant bit first, with at least one bit of padding."""
    words = np.zeros(len(bits) // 64 + 1, "<u8")
    packed_bytes = np.packbits(bits, bitorder="little")
    words.view(np.uint8)[: len(packed_bytes)] = packed_bytes
    return words


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = pack_bits(bits)
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] >> _bit_offsets(positions) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & ((1 << _bit_offsets(positions)) - 1)
        )


@dataclass(frozen=True)
class EliasFano:
    """Elias-Fano encoding of ``n`` non-decreasing integers up to ``u``, using about ``2 + log2(u / n)`` bits each.

    The low bits of all values are packed contiguously. The high part of value ``i`` is stored by setting bit
    ``high_part + i`` of ``high``, so decoding it requires a select query for the ``i``-th set bit. ``samples`` holds
    the position of every 256th set bit.
    """

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode up to a billion unsigned 64-bit values."""
        values = values.astype(np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("values must not decrease")
        low_width = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        low = np.empty((len(values), low_width), bool)
        for bit in range(low_width):
            low[:, bit] = values >> bit & 1
        set_positions = (values >> low_width).astype(np.int64) + np.arange(len(values))
        high = np.zeros(set_positions.max(initial=0) + 1, bool)
        high[set_positions] = True
        return cls(
            len(values),
            low_width,
            pack_bits(low.ravel()),
            pack_bits(high),
            set_positions[::_ONES_PER_SAMPLE].astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise the output of ``to_bytes``, leaving ``stream`` positioned immediately after it."""
        count, low_width, n_high_words = _ELIAS_FANO_HEADER.unpack(
            stream.read(_ELIAS_FANO_HEADER.size)
        )
        low = np.frombuffer(stream.read(8 * (count * low_width // 64 + 1)), "<u8")
        high = np.frombuffer(stream.read(8 * n_high_words), "<u8")
        samples = np.frombuffer(stream.read(4 * -(-count // _ONES_PER_SAMPLE)), "<u4")
        return cls(count, low_width, low, high, samples)

    def to_bytes(self) -> bytes:
        """Serialise the header, low parts, high parts and samples, all little-endian."""
        header = _ELIAS_FANO_HEADER.pack(self.count, self.low_width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the sequence has {self.count} values")
        high = (self._select(indices) - indices).astype(np.uint64)
        first_bit = indices * self.low_width
        word_idx = first_bit >> 6
        shift = _bit_offsets(first_bit)
        low = self.low[word_idx] >> shift | self.low.take(
            word_idx + 1, mode="clip"
        ) << 1 << (63 - shift)
        return high << self.low_width | low & ((1 << self.low_width) - 1)

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Locate set bits: start at the preceding sample, skip words by popcount, then binary search the last word."""
        start = self.samples[indices // _ONES_PER_SAMPLE].astype(np.int64)
        ones_to_skip = indices % _ONES_PER_SAMPLE
        word_idx = start >> 6
        bits = self.high[word_idx] >> _bit_offsets(start) << _bit_offsets(start)
        active = np.arange(len(indices))
        while len(
            active := active[np.bitwise_count(bits[active]) <= ones_to_skip[active]]
        ):
            ones_to_skip[active] -= np.bitwise_count(bits[active])
            word_idx[active] += 1
            bits[active] = self.high[word_idx[active]]
        position = word_idx << 6
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & ((1 << width) - 1))
            in_upper_half = lower_popcount <= ones_to_skip
            ones_to_skip = ones_to_skip - in_upper_half * lower_popcount
            position = position + in_upper_half * width
            bits = np.where(in_upper_half, bits >> width, bits)
        return position


def _bit_offsets(positions: np.ndarray) -> np.ndarray:
    return (positions & 63).astype(np.uint64)
