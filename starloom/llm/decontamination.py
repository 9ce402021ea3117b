"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Each task indexes the words of its documents, a few megabytes at a time, and searches the index for every n-gram of
every benchmark item. Matches are located and merged into spans. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    TokenizedTexts,
    iter_chunk_slices,
    list_array,
    concat_ranges,
    run_start_mask,
)
from starloom.llm.corpus import read_table, sanitise_text
from starloom.llm.fm_index import FmIndex
from starloom.llm.memory import release_memory
from starloom.storage.scratch import materialize
from starloom.workers import ship_library

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_OVERLAP_SCHEMA = (
    "struct<n_words: long, n_hit: long, items: array<string>, "
    "spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)
_ABSENT, _END_OF_DOCUMENT, _FIRST_WORD = range(3)


def with_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Add an ``overlap`` struct describing the matches between each row's ``text`` and the benchmark (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word counts as a hit if it
    is part of a match of ``ngram_size`` consecutive words of an item, or of an entire item shorter than that. The
    struct holds ``n_words``, ``n_hit``, the distinct ids of the matched ``items`` as sorted strings, and the merged
    ``spans``, as zero-based word ranges ``[first_word, end_word)`` and character ranges ``[start, end)``.

    At most ``block_bytes`` of the benchmark are broadcast at a time; each additional block requires another pass.

    Null and empty texts have no words in either input, and long texts are never truncated. An item with a null id
    produces hits but is not listed in ``items``. Rows are evaluated independently, regardless of document id, and an
    existing ``overlap`` column is replaced. An empty benchmark produces no hits, and an empty corpus returns no rows.
    """
    overlap_df = _find_overlaps(docs_df, benchmark_df, ngram_size, block_bytes)
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() != "overlap"
    )
    return overlap_df.select(*passthrough_cols, "overlap")


def is_contaminated(overlap: Column, min_percent: int = 5) -> Column:
    """Check whether at least one word, and at least ``min_percent`` percent of all words, match the benchmark."""
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= min_percent * overlap["n_words"]
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Filter out contaminated rows and return the rest unchanged. See ``with_overlap``."""
    overlap_df = _find_overlaps(docs_df, benchmark_df, ngram_size, block_bytes)
    return overlap_df.filter(~is_contaminated(F.col("overlap"), min_percent)).select(
        "row.*"
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the overlap spans from a text, so that the rest of a lightly contaminated document can be kept."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(clean_segments, ""))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: word counts, a summary of the matched items, and the matched spans."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_overlap(docs_df, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("overlap")).alias("contaminated"),
        "overlap.spans",
    )


class BenchmarkNgramIndex:
    """The word n-grams of a block of benchmark items, given as ``(item_id, text)`` pairs."""

    def __init__(self, items: Sequence[tuple[str | None, str]], ngram_size: int):
        words = TokenizedTexts.split(
            pa.array([text for _, text in items], pa.string()), _SEPARATORS
        )
        n_words = np.diff(words.offsets)
        ngram_counts = np.maximum(n_words - ngram_size + 1, n_words > 0)
        self._item_ids = [item_id for item_id, _ in items]
        self._vocabulary = words.vocabulary
        self._codes = words.codes
        self._items = np.repeat(np.arange(len(items), dtype=np.int32), ngram_counts)
        self._starts = concat_ranges(words.offsets[:-1], ngram_counts).astype(np.int32)
        self._lengths = np.minimum(n_words, ngram_size).astype(np.int32)[self._items]

    def overlap(self, texts: pa.Array, prev_overlap: pa.StructArray) -> pa.StructArray:
        """Index one shard of texts and merge this block's matches with ``prev_overlap`` from previous blocks."""
        words = TokenizedTexts.split(texts, _SEPARATORS)
        starts, ends, item_ids_by_doc = self._occurrences(words)
        prev_spans = prev_overlap.field("spans")
        doc_offsets = words.offsets[pc.list_parent_indices(prev_spans).to_numpy()]
        prev_starts, prev_ends = (
            doc_offsets + prev_spans.flatten().field(name).to_numpy()
            for name in _SPAN_FIELDS[:2]
        )
        starts, ends = _merge_spans(
            np.concatenate([starts, prev_starts]), np.concatenate([ends, prev_ends])
        )

        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )
        byte_offsets = np.stack(
            [
                words.text_offsets[doc_indices],
                words.starts[starts],
                words.ends[ends - 1],
            ]
        )
        doc_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        spans = [
            starts - words.offsets[doc_indices],
            ends - words.offsets[doc_indices],
            start - doc_start,
            end - doc_start,
        ]
        merged_ids = [
            sorted(ids.union(prev_ids))
            for ids, prev_ids in zip(
                item_ids_by_doc, prev_overlap.field("items").to_pylist()
            )
        ]
        return pa.StructArray.from_arrays(
            [
                np.diff(words.offsets),
                np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
                pa.array(merged_ids, pa.list_(pa.string())),
                list_array(
                    np.searchsorted(starts, words.offsets),
                    pa.StructArray.from_arrays(spans, _SPAN_FIELDS),
                ),
            ],
            ["n_words", "n_hit", "items", "spans"],
        )

    def _occurrences(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        """Return the start and end word offsets of every n-gram match, and the matched item ids for each text."""
        index = FmIndex(
            np.insert(words.codes + _FIRST_WORD, words.offsets[1:], _END_OF_DOCUMENT)
        )
        codes = pc.index_in(self._vocabulary, value_set=words.vocabulary).fill_null(
            _ABSENT - _FIRST_WORD
        )
        rows, counts = index.search(
            codes.to_numpy()[self._codes] + _FIRST_WORD, self._starts, self._lengths
        )

        # N-grams with the same length and FM-index row are identical, so deduplicate them to locate each only once.
        matched = np.flatnonzero(counts)
        matched = matched[np.lexsort([rows[matched], self._lengths[matched]])]
        group_starts = np.flatnonzero(
            run_start_mask(rows[matched]) | run_start_mask(self._lengths[matched])
        )
        distinct_ngrams = matched[group_starts]
        positions = index.locate(
            concat_ranges(rows[distinct_ngrams], counts[distinct_ngrams])
        )
        ngram_indices = np.repeat(
            np.arange(len(distinct_ngrams)), counts[distinct_ngrams]
        )
        doc_indices = (
            np.searchsorted(
                words.offsets + np.arange(len(words.offsets)), positions, "right"
            )
            - 1
        )

        item_ids = [
            self._item_ids[item_idx] for item_idx in self._items[matched].tolist()
        ]
        boundaries = [*group_starts.tolist(), len(matched)]
        item_ids_by_ngram = [
            set(item_ids[start:end]) - {None}
            for start, end in zip(boundaries, boundaries[1:])
        ]
        item_ids_by_doc = [set() for _ in words.offsets[1:]]
        for doc_idx, ngram_idx in set(
            zip(doc_indices.tolist(), ngram_indices.tolist())
        ):
            item_ids_by_doc[doc_idx] |= item_ids_by_ngram[ngram_idx]
        return (
            positions - doc_indices,
            positions - doc_indices + self._lengths[distinct_ngrams][ngram_indices],
            item_ids_by_doc,
        )


def _find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, together with its ``overlap`` across all benchmark blocks."""
    spark = docs_df.sparkSession
    ship_library(spark)
    empty_overlap = F.struct(F.lit(0), F.lit(0), F.array(), F.array()).cast(
        _OVERLAP_SCHEMA
    )
    overlap_df = docs_df.select(
        F.struct("*").alias("row"), empty_overlap.alias("overlap")
    )
    broadcast_index = None
    for block in _iter_benchmark_blocks(benchmark_df, block_bytes):
        if broadcast_index is not None:
            overlap_df = materialize(overlap_df)
            broadcast_index.destroy()
        broadcast_index = spark.sparkContext.broadcast(
            BenchmarkNgramIndex(block, ngram_size)
        )
        overlap_df = overlap_df.withColumn(
            "overlap", _accumulate_overlap(broadcast_index)
        )
    return overlap_df


def _accumulate_overlap(broadcast_index: Broadcast[BenchmarkNgramIndex]) -> Column:
    @F.arrow_udf(_OVERLAP_SCHEMA)
    def update_overlap(texts: pa.Array, prev_overlap: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                broadcast_index.value.overlap(texts[shard], prev_overlap[shard])
                for shard in iter_chunk_slices(texts)
            ]
        )
        release_memory()
        return result

    # Mark the UDF nondeterministic so the optimizer does not run it twice when its result is both filtered on and selected.
    return update_overlap.asNondeterministic()(sanitise_text("row.text"), "overlap")


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield the benchmark items in one or more blocks. Only a single-item block can exceed ``block_bytes``."""
    block, block_size = [], 0
    for item_id, text in benchmark_df.select(
        F.col("item_id").cast("string"), sanitise_text()
    ).toLocalIterator():
        item_size = len(f"{item_id} {text}".encode())
        if block and block_size + item_size > block_bytes:
            yield block
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += item_size
    yield block


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that overlap by at least one word."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_span = starts >= np.concatenate([[0], running_max_end])[:-1]
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]
