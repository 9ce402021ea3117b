"""Tests that corpus reports expressible in SQL match their reference queries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm.decontamination import document_contamination
from starloom.llm.jaccard import document_near_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_matches_sql, connect_duckdb, write_tables


@pytest.fixture(scope="module")
def corpus_dir(medium_dir, tmp_path_factory):
    """Write the sample corpus with each edge-case text added twice to the documents and once to the benchmark."""
    docs, items = (
        pq.read_table(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    edge_case_docs = [
        {"doc_id": -i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2, start=1)
    ]
    edge_case_items = pa.table(
        {"item_id": range(-len(EDGE_CASE_TEXTS), 0), "text": EDGE_CASE_TEXTS}
    ).cast(items.schema)
    tables = {
        "documents": pa.concat_tables(
            [docs, pa.Table.from_pylist(edge_case_docs, docs.schema)]
        ),
        "benchmark": pa.concat_tables([items, edge_case_items]),
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


@pytest.mark.parametrize("report", [document_near_duplicates, document_contamination])
def test_report_matches_reference_sql(spark, corpus_dir, report):
    assert_matches_sql(
        report(spark, corpus_dir).toArrow(), report.__name__, connect_duckdb(corpus_dir)
    )
