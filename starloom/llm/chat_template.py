r"""Render canonical turns as training text with a loss mask, and parse them back, using only Spark SQL.

A turn is rendered as ``<turn><role>user</role>Hello</turn>`` followed by a newline. Any of these four markers inside a
role or text is escaped by inserting a backslash after its ``<``, even if it is already escaped: ``</turn>`` becomes
``<\/turn>``, which becomes ``<\\/turn>``. This prevents turn injection and leaves all other text unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.chat_layouts import LAYOUTS, Layout, normalise_turns

_OPEN = "<turn><role>"
_AFTER_ROLE = "</role>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*/?(?:turn|role)>)"


def format_chats(
    records_df: DataFrame,
    column: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Replace a column of records with ``fingerprint``, ``layout``, the ``formatted`` text and its ``loss_mask``.

    The mask has one ``[start, end)`` span, in zero-based code points, for the text of each turn whose role is in
    ``trained_roles``; an empty text gets an empty span. The text and mask are null for records that match no layout.
    Existing columns with the output names are overwritten, and an existing ``turns`` column is dropped. See
    ``normalise_turns`` for other edge cases.
    """
    chats_df = normalise_turns(records_df, column, layouts)
    chats_df = chats_df.withColumn(
        "turns", F.transform("turns", lambda turn: _transform_turn_fields(turn, escape))
    )
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(_turn_header(turn), turn["text"], F.lit(_CLOSE))
    )

    def accumulate_spans(state: Column, turn: Column) -> Column:
        start = state["position"] + F.length(_turn_header(turn))
        end = start + F.length(turn["text"])
        extended_spans = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"].isin(*trained_roles), extended_spans).otherwise(
            state["spans"]
        )
        return F.struct((end + len(_CLOSE)).alias("position"), spans.alias("spans"))

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<position: int, spans: array<struct<start: int, end: int>>>"
    )
    mask = F.aggregate("turns", initial_state, accumulate_spans)["spans"]
    return chats_df.withColumns(
        {"formatted": F.array_join(rendered_turns, ""), "loss_mask": mask}
    ).drop("turns")


def escape(text: Column) -> Column:
    """Escape all turn and role markers in the text."""
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into turns (role, text)."""

    def parse_turn(rendered_turn: Column) -> Column:
        role = F.substr(
            F.substring_index(rendered_turn, _AFTER_ROLE, 1), F.lit(len(_OPEN) + 1)
        )
        text = F.substring_index(rendered_turn, _AFTER_ROLE, -1)
        return _transform_turn_fields(
            F.struct(role.alias("role"), text.alias("text")), unescape
        )

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the text covered by each span of a loss mask."""
    return F.transform(
        loss_mask,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _turn_header(turn: Column) -> Column:
    return F.concat(F.lit(_OPEN), turn["role"], F.lit(_AFTER_ROLE))


def _transform_turn_fields(turn: Column, func: Callable[[Column], Column]) -> Column:
    return F.struct(func(turn["role"]).alias("role"), func(turn["text"]).alias("text"))
