"""Tests that source mixing follows its config, spreads the token budget evenly and uses only Spark SQL."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm.mixing import PRETRAINING_CONFIG, MixtureConfig, mix_sources
from starloom.session import clone_session
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.support import to_multiset, make_df

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 1600 + ["books"] * 300 + [None] * 70 + [""] * 30
ROWS = [
    (doc_id, "word " * (doc_id % 19), source) for doc_id, source in enumerate(SOURCES)
]
TOKENS_PER_SOURCE = Counter(source for _, text, source in ROWS for _ in text.split())


def build_mixture(session, rows=ROWS, partitions=3, **config_kwargs):
    docs = with_conflicting_columns(
        make_df(session, rows, SCHEMA).repartition(partitions)
    )
    return mix_sources(docs, MixtureConfig(block_tokens=100, **config_kwargs))


def collect_sampled_rows(mixture):
    return mixture.rows.select(
        "document.doc_id", "document.source", "n_tokens", "epoch", "position"
    ).collect()


def test_weights_reach_target_entropy_and_match_sampled_tokens(session):
    mixture = build_mixture(
        session, target_entropy=0.9, max_epochs=20, token_budget=30_000
    )
    weights = {row.source: row for row in mixture.weights.collect()}
    rows = collect_sampled_rows(mixture)
    normalizer = sum(tokens**mixture.exponent for tokens in TOKENS_PER_SOURCE.values())
    entropy = -sum(row.weight * math.log(row.weight) for row in weights.values())
    assert entropy / math.log(len(TOKENS_PER_SOURCE)) == pytest.approx(0.9, abs=1e-6)

    doc_counts = Counter(row.doc_id for row in rows)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    for source, tokens in TOKENS_PER_SOURCE.items():
        source_rows, budget = [row for row in rows if row.source == source], weights[
            source
        ].budget
        assert budget == round(30_000 * tokens**mixture.exponent / normalizer)
        assert budget - 18 < sum(row.n_tokens for row in source_rows) <= budget
        assert sum(
            row.n_tokens for row in source_rows if row.position < 0.5
        ) == pytest.approx(budget / 2, abs=150)
        sample_counts = [
            doc_counts[doc_id] for doc_id, _, doc_source in ROWS if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1


def test_max_epochs_caps_upsampling(spark):
    weights = build_mixture(spark, target_entropy=1.0, max_epochs=3).weights.collect()
    assert max(row.budget / row.tokens for row in weights) == 3


def test_samples_each_document_once_when_target_entropy_is_already_met(spark):
    mixture = build_mixture(spark, target_entropy=0.1)
    assert mixture.exponent == 1
    assert sorted(row.doc_id for row in collect_sampled_rows(mixture)) == list(
        range(len(ROWS))
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark):
    baseline = to_multiset(collect_sampled_rows(build_mixture(spark)))
    assert (
        baseline
        == to_multiset(
            collect_sampled_rows(build_mixture(spark, ROWS[::-1], partitions=7))
        )
        != to_multiset(collect_sampled_rows(build_mixture(spark, seed=1)))
    )


def test_preserves_edge_case_rows_and_drops_sources_without_tokens(spark):
    rows = [(*row, None) for row in make_edge_case_rows()]
    documents = build_mixture(
        spark, [*rows, (50, None, "blank"), (51, " ", "blank")]
    ).rows.select("document.*")
    assert to_multiset(documents) == to_multiset(
        with_conflicting_columns(make_df(spark, rows, SCHEMA))
    )


def test_pretraining_config_samples_each_document_once_for_balanced_sources(spark):
    rows = [(doc_id, "word " * 10, "abc"[doc_id % 3]) for doc_id in range(300)]
    mixture = mix_sources(make_df(spark, rows, SCHEMA), PRETRAINING_CONFIG)
    assert sorted(row.doc_id for row in collect_sampled_rows(mixture)) == list(
        range(300)
    )


def test_uses_precomputed_token_counts_without_python_udfs(spark, capsys):
    docs = make_df(
        spark,
        [(1, "a", "x", 10), (2, "b", "x", None), (3, "c", "x", -5)],
        f"{SCHEMA}, counted int",
    )
    mixture = mix_sources(docs, tokens=F.col("counted"))
    assert {row.doc_id: row.n_tokens for row in collect_sampled_rows(mixture)} == {
        1: 10,
        2: 0,
        3: 0,
    }
    mixture.rows.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_text_is_not_shuffled_when_block_list_exceeds_broadcast_threshold(
    spark, capsys
):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"})
    docs = session.range(300_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id % 3 = 0, 'a', 'b') AS source"
    )
    mixture = mix_sources(docs, MixtureConfig(block_tokens=2))
    mixture.rows.explain()
    assert "partitioning" not in capsys.readouterr().out
    assert to_multiset(mixture.rows.groupBy("document.source").count()) == to_multiset(
        mixture.weights.select("source", "budget")
    )
    decile_counts = mixture.rows.groupBy(F.floor(10 * F.col("position"))).count()
    assert dict(decile_counts.collect()) == pytest.approx(
        dict.fromkeys(range(10), 30_000), rel=0.01
    )


def test_empty_input_returns_no_rows_and_infeasible_budget_raises(spark):
    assert collect_sampled_rows(build_mixture(spark, [])) == []
    with pytest.raises(ValueError, match="cannot fill"):
        build_mixture(spark, corpus_share=3)
