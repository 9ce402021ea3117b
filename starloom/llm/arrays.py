"""Flat NumPy representations of text batches and ragged arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.memory import release_memory

# Intermediate arrays use roughly 30 times as much memory as the input text.
CHUNK_BYTES = 2 * 1024**2
ASCII_WHITE_SPACE = b" \t\n\v\f\r"
_ALL_BYTES = bytes(range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each 64-bit value, so that every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: bytes) -> pa.Array:
    """Build an Arrow binary array of the slices between consecutive offsets, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts, each at most ``max_bytes`` excluding its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    boundaries = [
        *np.flatnonzero(run_start_mask(ends // max_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` one chunk at a time, so that memory usage is independent of Spark's batch size."""
    results = pa.concat_arrays(
        [func(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)]
    )
    release_memory()
    return results


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words and dictionary-encoded against a per-batch vocabulary.

    ``offsets`` holds the text boundaries in ``codes``. ``starts`` and ``ends`` are each word's byte offsets in
    ``data``, the concatenated text bytes, and ``text_offsets`` holds the text boundaries in ``data``.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    text_offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes, fold_case: bool = True
    ) -> TokenizedTexts:
        """Split texts on runs of the given ASCII separators. ``fold_case`` lowercases A-Z only."""
        data, text_offsets = to_utf8_buffer(texts)
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in _ALL_BYTES)), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = data.translate(
            _ALL_BYTES.lower() if fold_case else None, separators
        )
        words = binary_array(
            lengths_to_offsets(ends - starts), word_bytes
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            words.indices.to_numpy(),
            words.dictionary,
            offsets,
            starts,
            ends,
            data,
            text_offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across batches."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]
