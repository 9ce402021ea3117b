"""Synthetic documents and pure-Python reference implementations of the corpus operators."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import make_df

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row key node group size count draw block epoch position n_tokens overlap digest dropped lines document others "
    "component_id score turns part text_hash tokens a.b"
).split()
# Synthetic edge cases for tokenizers and splitters: whitespace, Unicode scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "It's  DONE,isn't it?\n\n  Yes:42 times!!  ",
    "café café ́x ΟΔΟΣ İstanbul straße  à  b　\n漢字かな 한글 😀👍🏽 .",
    "before  <|endoftext|>after\n <|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "nul\x00 byte\x1c \x1f \x85 next\x0b\x0cline",
    "a" * 5001 + " " * 700 + "=" * 333,
]


def random_text(seed, n_words, vocabulary=5000):
    """Generate a text of ``n_words`` random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioustrnl")
    return " ".join(
        "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def make_near_duplicate(text, seed, n_edits):
    """Return a near-duplicate of ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = random_text(
            rng.random(), rng.randrange(2)
        ).split()
    return " ".join(words)


def documents(session, rows):
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra columns that have conflicting names."""
    return with_conflicting_columns(
        make_df(session, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df):
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows():
    """Return rows covering the edge-case texts, a very long text, duplicate rows, a duplicate id and null ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2**63 - 1, random_text(0, 450_000)),
        (-(2**63), "the least id"),
    ]
    return [
        *rows,
        rows[0],
        rows[4],
        (4, "another text under a used id"),
        (None, "no id"),
        (None, None),
    ]


def shingle_set(text, width):
    """Return the distinct shingles of ``width`` words."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def jaccard_pairs(texts, width, threshold_pct):
    """Return the Jaccard similarity of each pair of texts that meets the threshold, keyed by index pair."""
    sets = [shingle_set(text, width) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    unions = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in unions
        if 100 * overlap >= threshold_pct * union
    }


def min_component_ids(ids, edges):
    """Return the minimum non-null id in each row's connected component, given edges as index pairs."""
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for i in components[b]:
                components[i] = components[a]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def benchmark_words(text):
    """Tokenize text into the normalised words used for decontamination."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def benchmark_hits(texts, items, ngram_size=13):
    """Yield the word count, matched word positions and sorted ids of the matched benchmark items for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = benchmark_words(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[i : i + ngram_size])].add(item_id)
    for words in map(benchmark_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for i in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= ids
        yield len(words), matched_positions, sorted(map(str, matched_ids - {None}))
