"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's labelled sample. Encoding a phrase costs
log(sample length), so the phrase count times that cost estimates the text's cross entropy regardless of sample size.
The language with the lowest cross entropy is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import map_chunks, to_utf8_buffer
from starloom.llm.corpus import read_table, sanitise_text
from starloom.llm.suffix_automata import Segments, SuffixAutomaton
from starloom.workers import ship_library

UNDETERMINED = "und"
_KEEP_LETTERS = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


class LanguageModel:
    """Language classifier backed by one text sample per language. Suffix automata are built lazily on the workers."""

    def __init__(self, samples: Mapping[str, str]):
        self.languages = sorted(samples)
        self._samples = normalise(
            pa.array([samples[language] for language in self.languages], pa.string())
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        normalised = normalise(texts)
        segments = Segments(normalised)
        # Each phrase is encoded as either a position in the sample or one of 256 literal bytes.
        costs = [
            automaton.count_phrases(segments) * np.log(len(sample) + 256)
            for automaton, sample in zip(self._automata, self._samples)
        ]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        costs = np.array([*costs, np.where(has_letter, np.inf, -1.0)])
        best_indices = costs.argmin(axis=0)
        best_costs = costs.min(axis=0)
        costs[best_indices, np.arange(len(texts))] = [
            max(len(text), 1) * np.log(256) for text in normalised
        ]
        is_determined = best_indices < len(self.languages)
        scores = np.zeros(len(texts))
        scores[is_determined] = np.maximum(
            1 - best_costs[is_determined] / costs.min(axis=0)[is_determined], 0
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return [SuffixAutomaton(sample) for sample in self._samples]


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 256,
    excerpt_chars: int = 256,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using excerpts from at most ``sample_rows`` distinct texts per language.

    Texts are sampled from the whole table by hash, which also sets the excerpt offset, so row order and duplicate rows
    do not affect the model. Rows with a null language or no letters are skipped. The three limits bound the model size.
    Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    df = labelled_df.select(
        F.col("lang").cast("string"),
        sanitise_text().alias("text"),
        F.xxhash64(sanitise_text()).alias("draw"),
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    n_offsets = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpt = F.substring(
        "text",
        F.pmod(F.shiftright("draw", 32), n_offsets).cast("int") + 1,
        excerpt_chars,
    )
    df = df.select(
        "lang",
        "draw",
        F.pmod("draw", F.lit(sample_rows)).alias("slot"),
        excerpt.alias("excerpt"),
    )
    sampled_df = df.groupBy("lang", "slot").agg(
        F.min_by("excerpt", "draw").alias("excerpt")
    )
    excerpts = F.sort_array(F.collect_list(F.struct("slot", "excerpt")))["excerpt"]
    samples = dict(
        sampled_df.groupBy("lang")
        .agg(F.array_join(excerpts, " "))
        .take(max_languages + 1)
    )
    if len(samples) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return LanguageModel(samples)


def predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct column of ``lang_pred`` and ``score``, computed from the full ``text`` and no other column.

    The score is the relative saving in code length over the next best language or a literal byte encoding, whichever is
    cheaper. Ties score 0 and resolve to the alphabetically first language. Null texts and texts without letters get
    ``und`` with score 0, as does every text if the model was fitted on no rows.
    """
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def detect_language(texts: pa.Array) -> pa.Array:
        return map_chunks(broadcast_model.value.predict, texts)

    return detect_language(sanitise_text())


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.02
) -> DataFrame:
    """Keep rows with a determined language and a score of at least ``min_score``. Columns are unchanged."""
    prediction = predict_language(docs.sparkSession, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def document_languages(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Predict every document's language, training on all folds except the one marked ``held_out``.

    A document with a null id belongs to no fold: it is excluded from training and its ``held_out`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    prediction = predict_language(spark, fit_language_model(docs.filter(~held_out)))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("language")
    )
    return predictions_df.select("doc_id", "held_out", "language.*")


def normalise(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse every run of non-letter ASCII characters into a single space."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    symbols = np.frombuffer(data.translate(_KEEP_LETTERS), np.uint8)
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = (symbols[1:] == 0x20) & (symbols[:-1] == 0x20)
    is_repeated_space[offsets] = False
    collapsed = symbols[~is_repeated_space[:-1]].tobytes()
    offsets = (
        offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    ).tolist()
    return [collapsed[start:end] for start, end in zip(offsets, offsets[1:])]
