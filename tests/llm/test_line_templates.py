"""Tests that lines whose template recurs across documents are dropped and all other text is preserved."""

import math
import random
import re
from collections import Counter

from starloom.llm.line_templates import drop_template_lines
from tests.llm.corpus import documents, make_edge_case_rows, random_text
from tests.support import to_multiset


def cleaned(session, texts, **options):
    result_df = drop_template_lines(
        documents(session, list(enumerate(texts))), **options
    )
    return [row.text for row in result_df.orderBy("doc_id").collect()]


def parse(line):
    tokens = line.split()
    masked = [
        "<*>" if re.search(r"[0-9@]|://|^www\.", token) else token for token in tokens
    ]
    tokens = tokens if set(masked) == {"<*>"} else masked
    return [(len(tokens), *tokens[:2], *field) for field in enumerate(tokens[2:])]


def brute_force(texts, min_docs):
    lines = [(text, line) for text in set(texts) for line in text.split("\n")]
    support = Counter(key for _, line in lines for key in parse(line))

    def extract_template(line):
        if len(line.split()) < 3:
            return tuple(line.split())
        token_keys = parse(line)
        n_required = min(
            max(math.ceil(round(0.7 * (2 + len(token_keys)), 9)), 4) - 2,
            len(token_keys),
        )
        min_support = (
            sorted(map(support.get, token_keys))[-n_required] if token_keys else 0
        )
        return frozenset(
            key for key in token_keys if support[key] >= min_support >= min_docs
        )

    def should_keep(line):
        return doc_freq[extract_template(line)] < (
            3 * min_docs if len(line.split()) < 3 else min_docs
        )

    doc_freq = Counter(
        template
        for _, template in {(text, extract_template(line)) for text, line in lines}
        if template
    )
    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def test_templates_treat_numbers_addresses_and_names_as_wildcards(spark):
    names = "ada bob cyd dee eli fay".split()
    bodies = [
        f"{random_text(i, 12)}\n\nPosted by {random_text(-i - 1, 7)}\nYes."
        for i in range(len(names))
    ]
    # The email addresses are synthetic.
    texts = [
        f"Page {i} of 9\n{body}\nPosted by {name} in the {name[::-1]}s section at {i}:15\nWrite to {name}@example.org"
        for i, (name, body) in enumerate(zip(names, bodies))
    ]
    rows = (
        drop_template_lines(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_lines) for row in rows] == [(body, 7) for body in bodies]
    assert [dropped.line for dropped in rows[0].dropped] == [0, 5, 6]
    assert all(row.dropped == rows[0].dropped for row in rows)


def test_template_requires_minimum_number_of_distinct_texts(spark):
    below_threshold = [
        f"all rights reserved here\n{random_text(i, 9)}" for i in range(4)
    ]
    others = [
        "sing the chorus again\n" * 20,
        *[random_text("copy", 30)] * 9,
        *(f"{i} {i + 1} {i + 2}" for i in range(9)),
    ]
    assert cleaned(spark, below_threshold + others) == below_threshold + others
    assert cleaned(spark, [*below_threshold, " all  rights\treserved here\r"]) == [
        *(random_text(i, 9) for i in range(4)),
        "",
    ]


def test_short_lines_require_exact_match_in_three_times_as_many_texts(spark):
    bodies = [
        f"Chapter {i}\n\n{random_text(i, 9)}" + "\nYes.\nYes." * (i > 0)
        for i in range(15)
    ]
    texts = [
        f"Advertisement\n{body}\nRead more\nCopyright 2024\n版权所有" for body in bodies
    ]
    assert cleaned(spark, texts) == bodies
    assert cleaned(spark, texts[:14] * 2) == texts[:14] * 2


def test_similarity_threshold_scales_with_token_count_in_long_lines(spark):
    def make_notices(variable_positions):
        words = list(enumerate(random_text("notice", 34).split()))
        return [
            " ".join(name if i in variable_positions else word for i, word in words)
            for name in "ada bob cyd dee eli".split()
        ]

    assert cleaned(spark, make_notices(range(4, 34, 8))) == [""] * 5
    assert cleaned(spark, make_notices(range(4, 34, 3))) == [""] * 5
    assert cleaned(spark, make_notices(range(3, 34, 3))) == make_notices(
        range(3, 34, 3)
    )


def test_matches_brute_force_with_many_lines_per_leaf(large):
    rng = random.Random(0)

    def make_line():
        words = random_text(
            rng.randrange(4), rng.choice([1, 3, 4, 6, 9, 14, 30]), vocabulary=3
        ).split()
        for _ in range(rng.randrange(6)):
            variable = rng.choice(
                [random_text(rng.random(), 1, 40), str(rng.randrange(99))]
            )
            words[rng.randrange(len(words))] = variable
        return " ".join(words)

    texts = [
        "\n".join(make_line() for _ in range(rng.randrange(1, 8))) for _ in range(400)
    ]
    expected = brute_force(texts, min_docs=4)
    assert cleaned(large, texts, min_docs=4) == expected
    assert 0.2 < sum(map(len, expected)) / sum(map(len, texts)) < 0.8


def test_preserves_edge_case_rows(spark):
    rows = make_edge_case_rows()
    result_df = drop_template_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_lines"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, text, text.count("\n") + 1 if text else 0) for doc_id, text in rows
    )


def test_handles_empty_input_and_blank_texts(spark):
    assert cleaned(spark, []) == []
    assert cleaned(spark, [None, "", "\n"]) == [None, "", "\n"]
