"""Tests for cross-parsing language identification: greedy phrase counts and accuracy on held-out documents."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.languages import (
    LanguageModel,
    document_languages,
    fit_language_model,
    filter_by_language_score,
    predict_language,
)
from starloom.llm.suffix_automata import SEGMENT_BYTES, Segments, SuffixAutomaton
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import to_multiset, make_df, write_tables

SAMPLES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft dann in den wald",
    "en": "the quick brown fox jumps over the lazy dog and then runs into the forest",
    "ru": "быстрая бурая лиса прыгает через ленивую собаку и бежит в лес",
}
LABELLED_SCHEMA = "lang string, text string"


def greedy_phrases(sample, text):
    n_phrases = 0
    for segment in (
        text[i : i + SEGMENT_BYTES] for i in range(0, len(text), SEGMENT_BYTES)
    ):
        while segment:
            length = 1
            while length < len(segment) and segment[: length + 1] in sample:
                length += 1
            n_phrases = n_phrases + 1
            segment = segment[length:]
    return n_phrases


def predict_languages(model, *texts):
    return [
        (row["lang_pred"], row["score"])
        for row in model.predict(pa.array(texts)).to_pylist()
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abé ", max_size=80),
    st.lists(st.text("abcé ", max_size=40)),
    st.sampled_from([1, 30]),
)
def test_automaton_phrase_counts_match_greedy_parse(sample, texts, repeats):
    sample, texts = sample.encode(), [text.encode() * repeats for text in texts]
    counts = SuffixAutomaton(sample).count_phrases(Segments(texts))
    assert counts.tolist() == [greedy_phrases(sample, text) for text in texts]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.held_out} == set(true_labels)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ) >= 0.97 * len(true_labels)

    relabelled = [
        doc | {"lang": "xx"} if doc["doc_id"] in true_labels else doc
        for doc in reversed(docs)
    ]
    relabelled_dir = write_tables(
        tmp_path, {"documents": pa.Table.from_pylist(relabelled)}
    )
    assert to_multiset(document_languages(spark, relabelled_dir)) == to_multiset(rows)


def test_prediction_uses_full_text_and_is_not_biased_towards_small_samples():
    model = LanguageModel({**SAMPLES, "xx": "the"})
    texts = [
        "the lazy dog " * 500 + "DER FAULE FUCHS LÄUFT " * 900,
        "The dog runs!",
        "Лиса бежит",
    ]
    assert [language for language, _ in predict_languages(model, *texts)] == [
        "de",
        "en",
        "ru",
    ]


def test_ties_resolve_alphabetically_with_zero_score():
    assert predict_languages(
        LanguageModel({"b": "same text", "a": "same text"}), "same"
    ) == [("a", 0)]


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark):
    labelled = [
        *SAMPLES.items(),
        *SAMPLES.items(),
        (None, "no label"),
        ("xx", None),
        ("yy", "123"),
    ]
    model = fit_language_model(
        with_conflicting_columns(make_df(spark, labelled, LABELLED_SCHEMA))
    )
    assert model.languages == list(SAMPLES)
    rows = [*make_edge_case_rows(), (60, "12 + 30 = 42 € 😀")]
    predictions = (
        documents(spark, rows).select("text", predict_language(spark, model)).collect()
    )
    assert len(predictions) == len(rows)
    for text, (language, score) in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert language in (SAMPLES if has_letter else ["und"])
        assert 0 <= score <= has_letter


def test_filter_drops_low_score_documents_and_preserves_others(spark):
    docs_df = documents(
        spark,
        [
            (1, "the brown dog"),
            (1, "the brown dog"),
            (2, "404"),
            (3, None),
            (4, "漢字かな"),
        ],
    )
    assert to_multiset(
        filter_by_language_score(docs_df, LanguageModel(SAMPLES))
    ) == to_multiset(docs_df.filter("doc_id = 1"))


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert predict_languages(model, "words") == [("und", 0)]
    assert filter_by_language_score(documents(spark, []), model).collect() == []


def test_fit_raises_when_label_count_exceeds_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            make_df(spark, SAMPLES.items(), LABELLED_SCHEMA), max_languages=2
        )
