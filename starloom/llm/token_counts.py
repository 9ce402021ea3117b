"""Count tokens for a byte-level BPE vocabulary using vectorised, rank-ordered merges.

All pre-tokens in a batch are stored in one ragged array of symbols. Each pass applies every pre-token's lowest-ranked
merge at once. A pre-token with no merges left is removed from the array, and its symbols are counted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.arrays import map_chunks, lengths_to_offsets, to_utf8_buffer
from starloom.llm.corpus import read_table, sanitise_text
from starloom.llm.pieces import (
    PieceCache,
    split_into_pieces,
    resolve_tokenizer_path,
    supports_piecewise_encoding,
)
from starloom.workers import ship_library

# Byte-level vocabularies map these bytes to themselves, and all others to consecutive characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)
# A piece made of Latin letters is already a single pre-token.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_NO_MERGE = np.iinfo(np.int32).max
_CACHE_BYTES = 8 * 1024**2


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using the tokenizer.json at ``tokenizer_path``.

    No BOS or EOS token is added, and a special token appearing in a text counts as one token. Null or empty texts
    have zero bytes and zero tokens, and long texts are never truncated. Each row is counted independently, even if
    its id is null or duplicated. Other columns are ignored; empty input returns no rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    counter = spark.sparkContext.broadcast(
        TokenCounter(json.loads(Path(tokenizer_path).read_bytes()))
    )

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return map_chunks(counter.value.count, texts)

    n_bytes = F.octet_length(sanitise_text()).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens(sanitise_text()).alias("n_tokens")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed a context window of ``limit`` tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


class MergeTable:
    """BPE merge rules in rank order, each given as the symbol ids ``(left, right, merged)``."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_symbols: int):
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(left), dtype=np.int32)
        creation_ranks = np.full(n_symbols, -1)
        np.maximum.at(creation_ranks, self._merged, ranks)
        if np.any(np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks):
            raise ValueError(
                "a merge ranks before one that makes its parts, so merges cannot be applied rank by rank"
            )
        self._boundary = n_symbols
        pairs = self._pairs(left, right)
        order = np.argsort(pairs)
        self._sorted_pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._sorted_ranks = np.append(ranks[order], np.int32(_NO_MERGE))

    def surviving_symbols(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of symbols in each ragged sequence after all merges have been applied."""
        # End each sequence with an unmergeable sentinel so that no merge crosses a sequence boundary.
        symbols = np.insert(symbols, offsets[1:], self._boundary)
        lengths = np.diff(offsets) + 1
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        counts = lengths - 1
        active = np.arange(len(lengths))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[positions], ranks[positions], keep_mask[positions + 1] = (
                self._merged[ranks[positions]],
                -1,
                False,
            )
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = self._ranks(symbols[merged], symbols[merged + 1])
            ranks[merged - 1] = self._ranks(symbols[merged - 1], symbols[merged])

            lengths = lengths - np.diff(np.searchsorted(positions, offsets))
            counts[active] = lengths - 1
            active = active[min_ranks != _NO_MERGE]
            lengths = lengths[min_ranks != _NO_MERGE]
        return counts

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._boundary + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pairs(left, right)
        positions = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[positions] == pairs,
            self._sorted_ranks[positions],
            _NO_MERGE,
        )


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer, built from its parsed tokenizer.json."""

    def __init__(self, spec: dict[str, Any]):
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        unsupported_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_byte_level_bpe = (
            model["type"],
            pre_tokenizer.get("type"),
            spec["normalizer"],
        ) == ("BPE", "ByteLevel", None)
        if (
            not is_byte_level_bpe
            or any(map(model.get, unsupported_options))
            or not supports_piecewise_encoding(spec)
        ):
            raise ValueError("tokens can be counted only for plain byte-level BPE")
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
            max(vocab.values()) + 1,
        )
        self._symbol_of_byte = np.empty(256, np.int32)
        self._symbol_of_byte[list(_CHAR_TO_BYTE.values())] = [
            vocab[chr(code)] for code in _CHAR_TO_BYTE
        ]
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pieces, offsets = split_into_pieces(texts)
        return pa.array(
            np.diff(lengths_to_offsets(self._cache(pieces).to_numpy())[offsets])
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._count_pieces, _CACHE_BYTES)

    def _count_pieces(self, pieces: pa.Array) -> pa.Array:
        counts = np.zeros(len(pieces), np.int32)
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        mixed_indices = np.flatnonzero(~is_plain)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        piece_indices, parts = [], []
        for piece_index, piece in zip(
            mixed_indices.tolist(), pieces.take(mixed_indices).to_pylist()
        ):
            segments = self._special.split(piece)
            counts[piece_index] = len(segments) - 1
            for part, _ in (
                part for segment in segments for part in pre_tokenize(segment)
            ):
                piece_indices.append(piece_index)
                parts.append(part.translate(_CHAR_TO_BYTE).encode("latin-1"))

        pre_tokens = [
            pieces.take(plain_indices).view(pa.large_binary()),
            pa.array(parts, pa.large_binary()),
        ]
        data, offsets = to_utf8_buffer(pa.concat_arrays(pre_tokens))
        n_tokens = self._merges.surviving_symbols(
            self._symbol_of_byte[np.frombuffer(data, np.uint8)], offsets
        )
        np.add.at(
            counts,
            np.concatenate([plain_indices, np.array(piece_indices, np.int64)]),
            n_tokens.astype(np.int32),
        )
        return pa.array(counts)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in a run of overlapping pair matches (as in ``aaaa``), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
