"""Tests that Python workers process rows in small batches and release memory after use."""

import gc
import platform
import re
import weakref
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starloom.llm.arrays import map_chunks
from starloom.llm.pieces import resolve_tokenizer_path
from starloom.llm.token_shards import Encoder, write_token_shards

WORD_TOKENIZER = "word_bpe_49k.json"


def resident_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="reads the memory of a Linux process"
)
def test_releases_working_memory_after_batch():
    def process_chunk(texts):
        buffers = [pa.repeat("x" * 1024, 1024) for _ in range(200)]
        rss_samples_mb.append(resident_mb())
        return pc.add(pc.binary_length(texts), len(buffers))

    rss_samples_mb = []
    assert map_chunks(process_chunk, pa.array(["a", "bc"])).to_pylist() == [201, 202]
    assert resident_mb() < rss_samples_mb[0] - 150


def test_encoder_is_freed_without_cyclic_garbage_collection():
    encoder = Encoder(
        Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8"),
        end_id=2,
    )
    encoder.encode(pa.array(["one, two"]))
    encoder_ref = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert encoder_ref() is None
    finally:
        gc.enable()


def test_encodes_in_small_batches_without_changing_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    docs_df = session.range(120).selectExpr("id doc_id", "repeat('word ', 20000) text")
    # shard_tokens=1 closes a shard after every chunk, so shard sizes reflect chunk sizes.
    write_token_shards(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        shard_tokens=1,
    )
    docs_per_shard = [
        row.n_documents
        for row in session.read.parquet(str(tmp_path / "manifest")).collect()
    ]
    assert sum(docs_per_shard) == 120 and max(docs_per_shard) <= 22
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
