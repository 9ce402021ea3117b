"""Tests that token shards round-trip the exact output of the tokenizers library, ordered by document ID."""

import io
import json
import math
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.bit_vectors import EliasFano
from starloom.llm.pieces import resolve_tokenizer_path, supports_piecewise_encoding
from starloom.llm.token_shards import (
    Encoder,
    ShardReader,
    document_token_export,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows, random_text
from tests.llm.test_token_counts import TRICKY_TEXTS
from tests.support import to_multiset

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@cache
def encoder_and_library(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, end_id=2), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text, name=WORDS, end_id=2):
    return [
        *encoder_and_library(name)[1].encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def stored(spark, shard_dir):
    rows = read_token_shards(spark, str(shard_dir)).orderBy("start").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    return [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)), st.integers(1, 300))
def test_elias_fano_round_trip(values, repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), repeats)
    stream = io.BytesIO(EliasFano.encode(values).to_bytes() + b"rest")
    reversed_indices = np.arange(len(values))[::-1]
    assert np.array_equal(
        EliasFano.read(stream)[reversed_indices], values[reversed_indices]
    )
    assert stream.read() == b"rest"


def test_elias_fano_size_is_near_theoretical_minimum():
    end_offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert (
        8 * len(EliasFano.encode(end_offsets).to_bytes()) / len(end_offsets)
        < math.log2(end_offsets[-1] / len(end_offsets)) + 2.2
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=TRICKY_TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    ids, lengths = encoder_and_library(name)[0].encode(pa.array(texts))
    expected = [reference_token_ids(text, name) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_falls_back_to_full_text_when_piecewise_encoding_is_unsupported():
    spec = json.loads(Path(resolve_tokenizer_path(BYTES)).read_bytes())
    assert supports_piecewise_encoding(spec)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(spec), end_id=2).encode(pa.array(["one, two\nthree"]))
    assert ids.tolist() == [
        *Tokenizer.from_str(json.dumps(spec)).encode("one, two\nthree").ids,
        2,
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    rows = make_edge_case_rows()
    write_token_shards(
        documents(spark, rows),
        str(tmp_path / "my store"),
        resolve_tokenizer_path(WORDS),
        end_id,
    )
    actual = stored(spark, tmp_path / "my store")
    assert to_multiset(actual) == to_multiset(
        (doc_id, tuple(reference_token_ids(text, end_id=end_id)))
        for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]


def test_shards_roll_over_when_full_and_are_readable_without_spark(spark, tmp_path):
    session = spark.newSession()
    rows = [(doc_id, random_text(doc_id, 30)) for doc_id in range(200)]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    write_token_shards(
        documents(session, rows),
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        2,
        shard_tokens=1000,
    )
    expected = [(doc_id, tuple(reference_token_ids(text))) for doc_id, text in rows]
    assert stored(session, tmp_path) == expected

    files = sorted(tmp_path.glob("*.ids"))
    assert len(files) > 8 and max(file.stat().st_size for file in files) < 2 * 2000
    memmap_tokens = np.concatenate([np.memmap(file, "<u2") for file in files])
    assert memmap_tokens.tolist() == [token for _, ids in expected for token in ids]
    shard = ShardReader.open(files[3].with_suffix("").as_uri())
    assert tuple(shard.tokens(1, 2)) == expected[shard.doc_ids()[1].as_py()][1]


def test_ignores_failed_attempt_files_and_detects_truncated_shard(spark, tmp_path):
    write_token_shards(
        documents(spark, [(1, "some words")]),
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        2,
    )
    (shard,) = tmp_path.glob("*.ids")
    # Simulate an orphan file from a failed task attempt, then a truncated shard.
    (tmp_path / "shard-00000000-000000-lost.ids").write_bytes(b"half written")
    assert stored(spark, tmp_path) == [(1, tuple(reference_token_ids("some words")))]
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(Exception, match="shorter than its index"):
        stored(spark, tmp_path)


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_token_shards(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORDS), 2
    )
    assert stored(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, [(1, "late")]),
            str(tmp_path),
            resolve_tokenizer_path(WORDS),
            2,
        )


def test_export_reports_offset_and_checksum_per_document(large, small_dir):
    expected, offset = [], 0
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(reference_token_ids(doc["text"]), "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(document_token_export(large, small_dir)) == to_multiset(expected)
