"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from starloom.llm.corpus import read_table
from starloom.storage.scratch import materialize
from tests.llm.corpus import (
    benchmark_hits,
    make_near_duplicate,
    jaccard_pairs,
    min_component_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_shards import reference_token_ids
from tests.support import to_multiset, losing_shuffle_output, write_tables


@pytest.fixture(scope="module")
def tables(small_dir):
    """Sample tables plus synthetic documents: a duplicate, a near duplicate, a benchmark leak, numeric and null text."""
    docs, benchmark = (
        pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    original = max(docs.to_pylist(), key=lambda doc: len(doc["text"]))
    texts = [
        original["text"],
        make_near_duplicate(original["text"], 0, 5),
        benchmark["text"][0].as_py(),
        "1 2 3",
        None,
    ]
    synthetic_docs = [
        original | {"doc_id": 9000 + i, "text": text} for i, text in enumerate(texts)
    ]
    return {
        "documents": pa.concat_tables(
            [docs, pa.Table.from_pylist(synthetic_docs, docs.schema)]
        ),
        "benchmark": benchmark,
    }


@pytest.fixture(scope="module")
def corpus_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    return run_pipeline_stages(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )


def run_pipeline_stages(spark, docs, data_dir):
    results, input_dtypes = {}, docs.dtypes
    for name, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def ids(rows):
    return sorted(row.doc_id for row in rows)


def test_language_id_drops_unidentified_documents_and_keeps_most_others(
    results, tables
):
    retained_ids = ids(results["language_id"])
    assert not {9003, 9004} & set(retained_ids)
    assert len(retained_ids) >= 0.98 * (len(tables["documents"]) - 2)


def test_deduplication_keeps_lowest_doc_id_per_cluster(results):
    input_rows = results["language_id"]
    canonical_ids = min_component_ids(
        [row.doc_id for row in input_rows],
        jaccard_pairs([row.text for row in input_rows], 5, 80),
    )
    assert ids(results["near_duplicates"]) == sorted(set(canonical_ids) - {9000, 9001})


def test_decontamination_drops_exactly_the_contaminated_documents(results, tables):
    input_rows = results["near_duplicates"]
    hits = benchmark_hits(
        [row.text for row in input_rows], zip(*tables["benchmark"].to_pydict().values())
    )
    clean_rows = [
        row
        for row, (n_words, hit, _) in zip(input_rows, hits)
        if 20 * len(hit) < n_words
    ]
    assert to_multiset(results["decontamination"]) == to_multiset(clean_rows)
    assert 9002 in set(ids(input_rows)) - set(ids(clean_rows))


def test_all_decontaminated_documents_are_mixed_and_written_to_shards(results):
    input_rows = results["decontamination"]
    mixture = results["source_mixing"]
    assert to_multiset(mixture) == to_multiset(input_rows)
    assert max(Counter(ids(mixture)).values()) <= 2
    expected = [
        (row.doc_id, zlib.crc32(np.array(reference_token_ids(row.text), "<u4")))
        for row in mixture
    ]
    assert to_multiset(
        (row.doc_id, row.ids_crc32) for row in results["token_shards"]
    ) == to_multiset(expected)


def test_full_run_is_deterministic_under_repeated_shuffle_output_loss(
    large, corpus_dir, results, tmp_path
):
    with losing_shuffle_output(large):
        output_rows = run(large, corpus_dir, str(tmp_path)).collect()
    assert to_multiset(output_rows) == to_multiset(results["token_shards"])
    assert list(tmp_path.glob("*.ids"))


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, tables, tmp_path
):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en" if doc_id else None}
        for doc_id, text in make_edge_case_rows()
    ]
    data_dir = write_tables(
        tmp_path,
        tables | {"documents": pa.Table.from_pylist(rows, tables["documents"].schema)},
    )
    results = run_pipeline_stages(
        spark,
        with_conflicting_columns(read_table(spark, data_dir, "documents")),
        data_dir,
    )
    assert max(to_multiset(results["near_duplicates"]).values()) == 1
    assert len(results["token_shards"]) == len(results["source_mixing"])


def test_empty_corpus_produces_empty_output(spark, tables, tmp_path):
    assert (
        run(
            spark,
            write_tables(tmp_path, {name: table[:0] for name, table in tables.items()}),
        ).collect()
        == []
    )
