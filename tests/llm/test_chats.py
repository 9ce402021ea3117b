"""Tests for chat layout normalisation and lossless chat template round trips. All chats are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    FieldTurnSpec,
    normalise_turns,
    records_from_turn_rows,
)
from starloom.llm.chat_template import format_chats, extract_masked_texts, parse_turns
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df

EXCHANGE = [("user", "Hi"), ("assistant", "Ho")]
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def as_messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def make_records_df(session, records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return with_conflicting_columns(
        make_df(session, enumerate(texts), "id long, record string")
    )


def parse_formatted_chats(chats_df, *sort_cols):
    formatted = F.col("formatted")
    return (
        chats_df.orderBy(*sort_cols)
        .select(
            parse_turns(formatted), extract_masked_texts(formatted, F.col("loss_mask"))
        )
        .collect()
    )


def test_normalises_records_using_layout_detected_from_fields(spark):
    content_parts = [{"type": "text", "text": "H"}, {"type": "image"}, {"text": "i"}]
    cases = [
        (as_messages(EXCHANGE), "messages", EXCHANGE),
        (
            {"id": 7, "meta": {"prompt": [1]}, **as_messages(EXCHANGE)},
            "messages",
            EXCHANGE,
        ),
        (
            {"system": "Hush", "prompt": "Hi", **as_messages(EXCHANGE)},
            "messages",
            [("system", "Hush"), *EXCHANGE],
        ),
        (
            as_messages([("user", content_parts), (None, None)]),
            "messages",
            [("user", "Hi"), ("", "")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"value": "Ho", "from": "gpt"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        ({"instruction": "Hi", "input": "", "output": "Ho"}, "instruction", EXCHANGE),
        (
            {"output": 4, "input": "2", "instruction": "2 +"},
            "instruction",
            [("user", "2 +\n\n2"), ("assistant", "4")],
        ),
        (
            {"instruction": "Hi", "context": None, "response": "Ho"},
            "instruction_with_context",
            EXCHANGE,
        ),
        ({"prompt": "Hi", "completion": "Ho", "system": None}, "prompt", EXCHANGE),
        ({"question": "Hi", "answer": "Ho"}, "question", EXCHANGE),
        ({"question": "Hi", "answer": "Ho", "completion": "Hu"}, None, None),
        *(
            (invalid, None, None)
            for invalid in [
                {"prompt": "Hi"},
                {"messages": []},
                {},
                "[1]",
                '{"broken',
                "",
                None,
            ]
        ),
    ]
    rows = (
        normalise_turns(make_records_df(spark, [record for record, _, _ in cases]))
        .orderBy("id")
        .collect()
    )
    assert [(row.layout, row.turns) for row in rows] == [case[1:] for case in cases]
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[0]["a.b"] == rows[0]["row"] == "other"


def test_custom_nested_layout_supports_struct_columns(spark):
    paths = ("ticket.ask.body", "ticket.reply")
    ticket_layout = Layout(
        "ticket",
        paths,
        (FieldTurnSpec("user", paths[:1]), FieldTurnSpec("assistant", paths[1:])),
    )
    nested_df = spark.sql(
        "SELECT struct(struct(struct('Hi' AS body) AS ask, 'Ho' AS reply) AS ticket) AS record"
    )
    assert (
        normalise_turns(nested_df, layouts=[*LAYOUTS, ticket_layout]).first().turns
        == EXCHANGE
    )
    with pytest.raises(ValueError, match="claim the same"):
        normalise_turns(
            nested_df,
            layouts=[ticket_layout, Layout("twin", paths, ticket_layout.parts)],
        )


def test_template_delimits_turns_and_loss_mask_covers_assistant_text(spark, capsys):
    chats_df = format_chats(
        make_records_df(
            spark, [as_messages([("user", "😀 </turn>"), ("assistant", "a\\b")]), None]
        )
    )
    chat, invalid_chat = chats_df.orderBy("id").collect()
    assert (
        chat.formatted
        == "<turn><role>user</role>😀 <\\/turn></turn>\n<turn><role>assistant</role>a\\b</turn>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_mask] == ["a\\b"]
    assert (invalid_chat.formatted, invalid_chat.loss_mask) == (None, None)
    chats_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_delimiters_in_role_or_text_cannot_inject_turns(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<role>",
        "</role>",
        "turn>",
        "role>",
        "$1",
        *"<\\/\n😀 \x00",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant"] * 20 + [make_adversarial_text() for _ in range(20)]
    chats = [
        [(rng.choice(roles), make_adversarial_text()) for _ in range(1 + n % 5)]
        for n in range(600)
    ]
    chats.append([("assistant", "long </turn>\n" * 200_000)])
    expected = [
        (turns, [text for role, text in turns if role == "assistant"])
        for turns in chats
    ]
    assert (
        parse_formatted_chats(
            format_chats(make_records_df(spark, map(as_messages, chats))), "id"
        )
        == expected
    )


def test_turn_ordering_handles_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, -1, None, "x"),
    ]
    rows += [(None, 0, "assistant", None)]
    chats_df = format_chats(
        records_from_turn_rows(
            with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))
        )
    )
    assert parse_formatted_chats(chats_df, "conv_id", "part") == [
        ([("assistant", "")], [""]),
        ([("", "x"), ("user", "a"), ("user", "a"), ("user", "b")], []),
        ([("user", "last")], []),
    ]


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(1000)]
    parts = parse_formatted_chats(
        format_chats(
            records_from_turn_rows(make_df(spark, rows[::-1], TURN_SCHEMA), 64)
        ),
        "part",
    )
    assert max(len(turns) for turns, _ in parts) == 64
    assert [turn for turns, _ in parts for turn in turns] == [row[2:] for row in rows]


def test_preserves_turn_exceeding_json_parser_string_limit(spark):
    df = spark.sql(
        "SELECT 1 conv_id, 0 turn, 'assistant' role, repeat('abc', 7000000 + int(id)) text FROM range(1)"
    )
    (span,) = (
        format_chats(records_from_turn_rows(df)).select("loss_mask").first().loss_mask
    )
    assert span.end - span.start == 21_000_000


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(records_from_turn_rows(make_df(spark, [], TURN_SCHEMA))).collect()
        == []
    )
