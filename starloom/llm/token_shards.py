"""Store a corpus as binary files of token ids that can be memory-mapped for training.

A store is a folder of shards and a Parquet ``manifest`` that lists them in order. Each shard consists of two files:

- ``<shard>.ids``: the concatenated token ids of its documents, as little-endian unsigned 16-bit integers (32-bit for
  larger vocabularies), with no header.
- ``<shard>.index``: a header followed by two Elias-Fano sequences: the document boundaries within the token ids, and
  each ``doc_id`` relative to the shard's first. Documents with a null id come last and are omitted from the second.

Each task attempt writes to unique file names, and only attempts that Spark accepts are added to the manifest. A lost
executor can therefore leave orphaned files, but cannot corrupt the store.
"""

from __future__ import annotations

import io
import json
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    binary_array,
    iter_chunk_slices,
    lengths_to_offsets,
    run_start_mask,
)
from starloom.llm.bit_vectors import EliasFano
from starloom.llm.corpus import read_table, sanitise_text
from starloom.llm.memory import release_memory, small_batches
from starloom.llm.pieces import (
    PieceCache,
    split_into_pieces,
    resolve_tokenizer_path,
    supports_piecewise_encoding,
)
from starloom.operators.ordering import with_sums_before
from starloom.session import get_shuffle_partitions
from starloom.storage.locations import Location
from starloom.storage.scratch import (
    create_app_temp_folder,
    materialize,
    scratch_scope,
    short_lived_shuffles,
)
from starloom.workers import ship_library

MANIFEST = "manifest"
_MAGIC = b"TOKENS01"
# Magic number, bytes per token id, and the first document's id.
_HEADER = struct.Struct("<8sQq")
_SHARD_DOCUMENTS = 2**20
_ENCODE_CHUNK_BYTES = 64 * 1024
_READ_TOKENS = 2**21


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**28,
) -> None:
    """Encode each text with a tokenizer.json, append ``end_id``, and write the token ids sorted by ``doc_id``.

    ``folder`` must not already contain a store, and executors must be able to access it through ``pyarrow.fs``. A shard
    is closed once it reaches ``shard_tokens`` tokens; documents are never split or truncated.

    A null or empty text is stored as just ``end_id``. No rows are dropped: duplicate ids are stored adjacently in a
    deterministic order, and null ids come last. Other columns are ignored; empty input produces an empty store.
    """
    spark = docs.sparkSession
    store = Location(spark, folder)
    if (store / MANIFEST).exists():
        raise FileExistsError(f"{store.path} holds token shards already")
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )
    uri = store.arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"][rows], *encoder.value.encode(batch["text"][rows]))
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        )
        for shard_number, first_batch in enumerate(encoded):
            name = f"shard-{TaskContext.get().partitionId():08d}-{shard_number:06d}-{uuid.uuid4().hex}"
            n_documents, n_tokens = _write_shard(
                f"{uri}/{name}", chain([first_batch], encoded), shard_tokens
            )
            yield pa.record_batch(
                {"shard": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
            )
        release_memory()

    # The last two columns break ties between duplicate ids and let a skewed id be split across partitions.
    rows = docs.select(
        F.col("doc_id").cast("long"),
        sanitise_text(),
        F.xxhash64(sanitise_text()),
        F.spark_partition_id(),
    )
    order = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_docs = (
        rows.toDF("doc_id", "text", *order[1:])
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    shard_stats = sorted_docs.mapInArrow(
        write_partition, "shard string, n_documents long, n_tokens long"
    )
    with scratch_scope(), short_lived_shuffles(spark), small_batches(spark):
        manifest, _ = with_sums_before(
            materialize(shard_stats), ["shard"], {"start": F.col("n_tokens")}
        )
        staging_dir = store / f"_staged-{uuid.uuid4().hex}"
        manifest.write.parquet(staging_dir.path)
        staging_dir.publish_as(store / MANIFEST)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids`` and ``shard``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    ship_library(spark)
    store = Location(spark, folder)
    uri = store.arrow_uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            release_memory()
            shard = ShardReader.open(f"{uri}/{entry['shard']}")
            boundaries = shard.offsets(np.arange(len(shard) + 1))
            doc_ids = shard.doc_ids()
            batch_bounds = [
                *np.flatnonzero(run_start_mask(boundaries[:-1] // _READ_TOKENS)),
                len(shard),
            ]
            for start_doc, end_doc in zip(batch_bounds, batch_bounds[1:]):
                offsets = boundaries[start_doc : end_doc + 1]
                ids = shard.tokens(start_doc, end_doc).astype("<u4").tobytes()
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start_doc:end_doc],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(4 * (offsets - offsets[0]), ids).cast(
                            pa.binary()
                        ),
                        "shard": pa.repeat(entry["shard"], end_doc - start_doc),
                    }
                )

    manifest = spark.read.parquet((store / MANIFEST).path).repartition(
        get_shuffle_partitions(spark), "shard"
    )
    return manifest.mapInArrow(
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary, shard string",
    )


def export_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards using the word-level vocabulary, then read back each document's offset, length and checksum.

    If ``folder`` is not given, a temporary store is created in the checkpoint folder.
    """
    spark = docs.sparkSession
    folder = folder or create_app_temp_folder(spark, "tokens").path
    write_token_shards(
        docs,
        folder,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, length and checksum."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


@dataclass(frozen=True)
class ShardReader:
    """Random-access reader for one shard. Only the compressed index is held in memory."""

    uri: str
    id_bytes: int
    first_doc_id: int
    boundaries: EliasFano
    doc_id_offsets: EliasFano

    @classmethod
    def open(cls, uri: str) -> ShardReader:
        """Load the index of the shard stored in ``<uri>.index`` and ``<uri>.ids``."""
        fs, path = FileSystem.from_uri(f"{uri}.index")
        with fs.open_input_stream(path) as source:
            index = io.BytesIO(source.read())
        magic, id_bytes, first_doc_id = _HEADER.unpack(index.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{uri}.index is not the index of a token shard")
        return cls(
            uri, id_bytes, first_doc_id, EliasFano.read(index), EliasFano.read(index)
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def offsets(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the token offset within the shard for each zero-based document index."""
        return self.boundaries[doc_indices].astype(np.int64)

    def tokens(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Fetch the token ids of documents ``start_doc`` (inclusive) to ``end_doc`` (exclusive) in a single read."""
        start, stop = (
            self.id_bytes * self.offsets(np.array([start_doc, end_doc]))
        ).tolist()
        fs, path = FileSystem.from_uri(f"{self.uri}.ids")
        with fs.open_input_file(path) as source:
            data = source.read_at(stop - start, start)
        if len(data) < stop - start:
            raise EOFError(f"{self.uri}.ids is shorter than its index says")
        return np.frombuffer(data, f"<u{self.id_bytes}")

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of every document in the shard."""
        non_null_ids = (
            self.doc_id_offsets[np.arange(self.doc_id_offsets.count)].view(np.int64)
            + self.first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )


class Encoder:
    """Batch encoder using ``tokenizers``. Encodes piecewise when that gives the same ids, otherwise as whole texts."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._json, self._end_id = tokenizer_json, end_id
        self._by_piece = supports_piecewise_encoding(json.loads(tokenizer_json))
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self._dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the token count per text."""
        if self._by_piece:
            pieces, offsets = split_into_pieces(texts)
            ids = self._cache(pieces)
        else:
            ids = _encode_each(self._tokenizer, self._dtype, texts)
            offsets = np.arange(len(texts) + 1)
        offsets = ids.offsets.to_numpy()[offsets]
        return (
            np.insert(ids.values.to_numpy(), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    @cached_property
    def _cache(self) -> PieceCache:
        # A bound method would create a reference cycle, keeping the cache and tokenizer alive after the job ends.
        return PieceCache(partial(_encode_each, self._tokenizer, self._dtype))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_each(
    tokenizer: Tokenizer, dtype: np.dtype, texts: pa.Array
) -> pa.ListArray:
    chunks = [pa.array([], pa.list_(pa.from_numpy_dtype(dtype)))]
    for rows in iter_chunk_slices(texts, _ENCODE_CHUNK_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], chunks[0].type)
        )
    return pa.concat_arrays(chunks)


def _write_shard(
    uri: str, encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], limit: int
) -> tuple[int, int]:
    """Write batches from ``encoded`` until the shard is full, and return its document and token counts."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    doc_ids = []
    lengths = []
    n_documents = 0
    n_tokens = 0
    with fs.open_output_stream(f"{path}.ids") as output:
        for batch_doc_ids, ids, batch_lengths in encoded:
            output.write(ids.tobytes())
            doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
            lengths.append(batch_lengths)
            n_documents, n_tokens = n_documents + len(batch_lengths), n_tokens + len(
                ids
            )
            if n_tokens >= limit or n_documents >= _SHARD_DOCUMENTS:
                break
    non_null_ids = np.concatenate(doc_ids)
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with fs.open_output_stream(f"{path}.index") as output:
        output.write(_HEADER.pack(_MAGIC, ids.itemsize, first_doc_id))
        output.write(
            EliasFano.encode(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        output.write(EliasFano.encode(non_null_ids - first_doc_id).to_bytes())
    return n_documents, n_tokens
