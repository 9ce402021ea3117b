"""Word-level caching for tokenization.

Common BPE tokenizers never merge across word boundaries. Texts are therefore split at those boundaries into *pieces*,
and only pieces missing from the worker's cache are tokenized.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import binary_array, to_utf8_buffer

CACHE_BYTES = 48 * 1024**2

# tokenizer.json steps that give the same result for a piece in isolation as within a text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLIT_INTO_WORDS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_OTHER, _SPACE, _PUNCTUATION = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if byte in b" \n" else _PUNCTUATION if byte in b".,;:!?" else _OTHER
    for byte in range(256)
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning a flat array of pieces in order and each text's offsets into it.

    Splits occur before a space or line feed that follows a visible character, and before punctuation that follows an
    ASCII letter.
    """
    data, text_offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    candidates = np.flatnonzero(byte_classes != _OTHER)
    padded = np.frombuffer(b"   " + data, np.uint8)
    prev1 = padded[2:][candidates]
    prev2 = padded[1:][candidates]
    prev3 = padded[candidates]
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    follows_visible = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        byte_classes[candidates] == _SPACE, follows_visible, _IS_LETTER[prev1]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(boundaries, data).view(pa.large_string()), np.searchsorted(
        boundaries, text_offsets
    )


def supports_piecewise_encoding(spec: dict[str, Any]) -> bool:
    """Return whether a tokenizer.json spec is known to produce the same tokens piecewise as for the whole text."""
    pre_tokenizers = list(_flatten_steps(spec["pre_tokenizer"]))
    byte_steps = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    splits_words = _SPLIT_INTO_WORDS in pre_tokenizers[:1] or any(
        step.get("use_regex", True) for step in byte_steps[:1]
    )
    added_tokens = spec["added_tokens"]
    return (
        splits_words
        and all(
            step in byte_steps or step == _SPLIT_INTO_WORDS for step in pre_tokenizers
        )
        and all(
            step in _LOCAL_NORMALIZERS for step in _flatten_steps(spec["normalizer"])
        )
        and not spec["model"].get("dropout")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and all(
            len(split_into_pieces(pa.array([token["content"]]))[0]) == 1
            for token in added_tokens
        )
    )


class PieceCache:
    """Memory-bounded cache of ``compute`` results, keyed by piece."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._pieces = pa.array([], pa.large_string())
        self._results = compute(self._pieces)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the equivalent of ``compute(pieces)``, computing only the cache misses."""
        if self._pieces.nbytes + self._results.nbytes > self._limit:
            # Frequent pieces tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._results = self._pieces[:half], self._results[:half]
        encoded = pieces.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._pieces, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[dictionary_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached_pieces = encoded.dictionary.take(misses)
        self._results = pa.concat_arrays(
            [self._results, self._compute(uncached_pieces)]
        )
        self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])


def _flatten_steps(step: dict[str, Any] | None) -> Iterator[dict[str, Any]]:
    if step is None:
        return
    if step["type"] != "Sequence":
        yield step
    for child in step.get("normalizers") or step.get("pretokenizers") or ():
        yield from _flatten_steps(child)
