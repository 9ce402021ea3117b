"""Boilerplate line removal using log-parser-style template mining.

A fixed-depth tree routes each line to a *leaf* by its token count and then by its leading tokens. Obviously variable
tokens (numbers, email addresses, URLs) are masked as wildcards up front. The tokens after the leading ones are the
line's *fields*. Field values are counted within each leaf, and a line's template keeps its highest-support fields as
constants and replaces the rest with wildcards. Lines whose template recurs across documents are dropped.

Unlike an incremental parser, this produces the same templates regardless of row order or cluster size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    ASCII_WHITE_SPACE,
    TokenizedTexts,
    list_array,
    map_chunks,
    lengths_to_offsets,
    mix64,
)
from starloom.llm.corpus import read_table, text_digest, sanitise_text
from starloom.operators.joins import lookup_join, measured
from starloom.storage.scratch import materialize, short_lived_shuffles
from starloom.workers import ship_library

_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://|^www\."
_POSITION_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def drop_template_lines(
    docs: DataFrame,
    min_docs: int = 5,
    depth: int = 2,
    similarity: float = 0.7,
    min_tokens: int = 3,
    short_line_factor: int = 3,
) -> DataFrame:
    """Drop all occurrences of lines whose template appears in at least ``min_docs`` distinct texts.

    The first ``depth`` tokens route a line to its leaf. A template keeps at least a ``similarity`` fraction of the
    line's tokens at any line length, and more than ``min_tokens`` tokens if it generalises any. A line with fewer than
    ``min_tokens`` tokens is its own template, with no wildcards. Such lines also recur by chance, so they must appear in
    ``short_line_factor`` times as many texts. Lines split on line feeds, tokens on ASCII whitespace. Blank lines are kept.

    Returns each row's ``doc_id``, cleaned ``text``, original ``n_lines``, and ``dropped``: the zero-based line number
    and template id of every dropped line.

    Null and empty texts have no lines and are returned unchanged. Long texts and lines are never truncated. Duplicate
    texts count once, so duplicate rows are not mistaken for boilerplate, and ids do not affect the result. Other columns
    are ignored. Empty input returns no rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        "doc_id", F.col("text").cast("string"), text_digest().alias("digest")
    )
    with short_lived_shuffles(spark):
        lines = materialize(
            _filter_frequent_leaves(
                materialize(_parse_documents(texts, depth, min_tokens)), min_docs
            )
        )
        templates = measured(
            _mine_templates(lines, min_docs, depth, similarity, min_tokens)
        )
        matches = lookup_join(lines, templates, "form", "inner").groupBy(
            "template", "is_short", "digest"
        )
        matches = materialize(matches.agg(F.collect_list("line").alias("lines")))
        is_frequent = F.col("count") >= F.when(
            F.col("is_short"), short_line_factor * min_docs
        ).otherwise(min_docs)
        frequent_df = measured(
            matches.groupBy("template", "is_short")
            .count()
            .filter(is_frequent)
            .select("template")
        )
        dropped_df = lookup_join(
            matches, frequent_df, "template", "left_semi"
        ).withColumn("line", F.explode("lines"))
        dropped_df = dropped_df.groupBy("digest").agg(
            F.sort_array(F.collect_list(F.struct("line", "template")))
        )
        annotated_df = lookup_join(
            texts, measured(dropped_df.toDF("digest", "dropped")), "digest"
        )

    annotated_df = annotated_df.withColumns(
        {
            "lines": F.when(F.col("text") != "", F.split("text", "\n")).otherwise(
                F.array()
            ),
            "dropped": F.coalesce("dropped", F.array()),
        }
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped.line"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return annotated_df.select(
        "doc_id",
        F.when(F.size("dropped") > 0, cleaned_text)
        .otherwise(F.col("text"))
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        "dropped",
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, dropping lines whose template appears in five or more distinct documents."""
    cleaned_df = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.withColumn("n_dropped", F.size("dropped").cast("long"))


def _parse_documents(texts: DataFrame, depth: int, min_tokens: int) -> DataFrame:
    """Return one (digest, line, leaf, fields, is_short) row per non-blank line."""

    @F.arrow_udf(
        "array<struct<line: int, leaf: long, fields: array<int>, is_short: boolean>>"
    )
    def parse(batch: pa.Array) -> pa.Array:
        return map_chunks(
            partial(_parse_lines, depth=depth, min_tokens=min_tokens), batch
        )

    return texts.select("digest", F.inline(parse(sanitise_text())))


def _filter_frequent_leaves(lines: DataFrame, min_docs: int) -> DataFrame:
    """Keep distinct lines from leaves with at least ``min_docs`` lines, adding ``form``, a hash of leaf and fields."""
    frequent_leaves = measured(
        lines.groupBy("leaf").count().filter(F.col("count") >= min_docs).select("leaf")
    )
    return (
        lookup_join(lines, frequent_leaves, "leaf", "left_semi")
        .distinct()
        .withColumn("form", F.xxhash64("leaf", "fields"))
    )


def _mine_templates(
    lines: DataFrame, min_docs: int, depth: int, similarity: float, min_tokens: int
) -> DataFrame:
    """Return the ``template`` id for each ``form`` that has enough frequent field values."""
    forms = lines.groupBy("leaf", "fields").agg(F.count("*").alias("uses"))
    min_matching_tokens = F.ceil(F.round(similarity * (depth + F.size("fields")), 9))
    min_constants = F.greatest(min_matching_tokens, F.lit(min_tokens + 1)) - depth
    forms = materialize(forms).withColumns(
        {
            "form": F.xxhash64("leaf", "fields"),
            "needed": F.greatest(F.least(min_constants, F.size("fields")), F.lit(1)),
        }
    )
    # The outer explode gives a line with only leading tokens a single null field.
    cells = forms.select("form", "needed", "uses", "leaf", F.posexplode_outer("fields"))
    cells = cells.select(
        "form", "needed", "uses", F.xxhash64("leaf", "pos", "col").alias("cell")
    )
    frequent_cells = (
        cells.groupBy("cell")
        .agg(F.sum("uses").alias("support"))
        .filter(F.col("support") >= min_docs)
    )
    cells_by_form = lookup_join(
        cells.drop("uses"), measured(frequent_cells), "cell", "inner"
    ).groupBy("form", "needed")
    ranked_df = cells_by_form.agg(
        F.sort_array(F.collect_list(F.struct("support", "cell")), asc=False).alias(
            "cells"
        )
    )
    min_support = F.col("cells")[F.col("needed") - 1]["support"]
    constants = F.filter("cells", lambda cell: cell["support"] >= min_support)
    return ranked_df.filter(F.size("cells") >= F.col("needed")).select(
        "form", F.xxhash64(constants["cell"]).alias("template")
    )


def _parse_lines(texts: pa.Array, depth: int, min_tokens: int) -> pa.Array:
    words = TokenizedTexts.split(texts, ASCII_WHITE_SPACE, fold_case=False)
    line_feeds = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[words.offsets] = is_line_start[
        np.searchsorted(words.starts, line_feeds)
    ] = True
    line_starts = np.flatnonzero(is_line_start[:-1])
    n_tokens = np.diff(np.flatnonzero(is_line_start))
    position = np.arange(len(words.starts)) - np.repeat(line_starts, n_tokens)

    # Don't mask short lines or lines made up entirely of variable tokens, such as a row of numbers.
    is_short = n_tokens < min_tokens
    is_variable = pc.match_substring_regex(
        words.vocabulary, _VARIABLE_TOKEN_PATTERN
    ).to_numpy(False)[words.codes]
    is_variable &= ~np.repeat(
        is_short | np.logical_and.reduceat(is_variable, line_starts), n_tokens
    )
    token_hashes = mix64(
        words.hashes() * ~is_variable
        + (position + 1).astype(np.uint64) * _POSITION_HASH_MULTIPLIER
    )

    is_leading = position < depth
    leaves = mix64(
        np.add.reduceat(token_hashes * is_leading, line_starts)
        + n_tokens.astype(np.uint64)
    ).view(np.int64)
    fields = list_array(
        lengths_to_offsets(np.maximum(n_tokens - depth, 0)),
        token_hashes[~is_leading].astype(np.int32),
    )

    text_indices = np.searchsorted(words.offsets, line_starts, "right") - 1
    lines_before_text = np.searchsorted(line_feeds, words.text_offsets)
    line_numbers = (
        np.searchsorted(line_feeds, words.starts[line_starts])
        - lines_before_text[text_indices]
    )
    columns = [line_numbers.astype(np.int32), leaves, fields, is_short]
    lines = pa.StructArray.from_arrays(columns, ["line", "leaf", "fields", "is_short"])
    return list_array(np.searchsorted(line_starts, words.offsets), lines)
