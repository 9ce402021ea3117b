"""Normalise JSON records in common chat and instruction layouts to canonical turns, using only Spark SQL.

A record's *fingerprint* is a hash of its nested field paths, restricted to those declared by at least one layout. The
fingerprint selects the layout, which specifies where to find the turns. A table can therefore mix layouts across rows,
and supporting a new layout only requires declaring it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's JSON parser rejects strings over 20 million UTF-16 code units, so longer texts are written in chunks.
_STRING_CHARS = 2**23


@dataclass(frozen=True)
class FieldTurnSpec:
    """Spec for a single turn with a fixed role, built by joining the non-empty fields in ``paths`` with blank lines."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        """Extract this spec's turns from a parsed record."""
        text = F.concat_ws(
            "\n\n",
            *(
                F.nullif(_get_string_field(record, path), F.lit(""))
                for path in self.paths
            ),
        )
        turns = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnListSpec:
    """Spec for a list with one object per turn. ``roles`` maps the layout's role names to canonical ones."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that this spec reads."""
        return self.path, f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self, record: Column) -> Column:
        """Extract this spec's turns from a parsed record, concatenating the ``text`` fields of multipart content."""

        def parse_turn(item: Column) -> Column:
            role = _get_string_field(item, self.role)
            canonical_role = F.coalesce(
                *(
                    F.when(role == source, target)
                    for source, target in self.roles.items()
                ),
                role,
            )
            text_parts = F.try_variant_get(
                item, f"$.{self.text}", "array<struct<text: string>>"
            )["text"]
            return _make_turn(
                canonical_role,
                F.coalesce(
                    F.array_join(text_parts, ""), _get_string_field(item, self.text)
                ),
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    """A record layout. All ``required`` paths must be present; other ``parts`` and ``redundant`` paths are optional."""

    name: str
    required: tuple[str, ...]
    parts: tuple[FieldTurnSpec | TurnListSpec, ...]
    redundant: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        """All paths that can contribute to the fingerprint of a record in this layout."""
        return {
            *self.required,
            *self.redundant,
            *(path for part in self.parts for path in part.paths),
        }

    def fingerprints(self) -> Iterator[str]:
        """Yield this layout's fingerprint for every combination of optional paths."""
        optional_paths = sorted(self.paths - set(self.required))
        for count in range(len(optional_paths) + 1):
            for present_paths in combinations(optional_paths, count):
                yield hashlib.sha256(
                    ",".join(sorted([*self.required, *present_paths])).encode()
                ).hexdigest()


_SYSTEM_TURN = FieldTurnSpec("system", ("system",), optional=True)
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, TurnListSpec("messages", "role", "content")),
        redundant=("prompt",),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_TURN,
            TurnListSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("instruction", "input")),
            FieldTurnSpec("assistant", ("output",)),
        ),
    ),
    Layout(
        "instruction_with_context",
        ("instruction", "response"),
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("instruction", "context")),
            FieldTurnSpec("assistant", ("response",)),
        ),
    ),
    Layout(
        "prompt",
        ("prompt", "completion"),
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("prompt",)),
            FieldTurnSpec("assistant", ("completion",)),
        ),
    ),
    Layout(
        "question",
        ("question", "answer"),
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", ("context", "question")),
            FieldTurnSpec("assistant", ("answer",)),
        ),
    ),
)


def normalise_turns(
    records_df: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Replace a JSON string or struct column with ``fingerprint``, ``layout`` and ``turns`` (role, text).

    Fields not declared by any layout are ignored. A row is kept with null ``layout`` and ``turns`` if its record is
    null, is not a JSON object that Spark can parse (at most 128 MB, and 20 million characters per string), or matches
    no layout because it lacks fields or mixes fields from two layouts. Null roles and texts become empty strings, and
    text is never truncated. Records are converted independently and are not deduplicated. Other columns pass through
    unless they share a name with one of the three output columns. Empty input returns no rows.
    """
    layout_by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if (
                layout_by_fingerprint.setdefault(fingerprint, layout.name)
                != layout.name
            ):
                raise ValueError(
                    f"the layouts {layout_by_fingerprint[fingerprint]} and {layout.name} claim the same records"
                )
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))

    is_nested = records_df.schema[column].dataType.typeName() in ("struct", "map")
    json_text = F.to_json(column) if is_nested else F.col(column).cast("string")
    passthrough_cols = [
        records_df[f"`{name}`"]
        for name in records_df.drop(column, "fingerprint", "layout", "turns").columns
    ]
    parsed_df = records_df.select(
        F.struct(*passthrough_cols).alias("row"),
        F.try_parse_json(json_text).alias("record"),
    )

    record = F.col("record")
    paths = F.array_intersect(
        F.lit(known_paths),
        _field_paths(record, 1 + max(path.count(".") for path in known_paths)),
    )
    parsed_df = parsed_df.withColumn(
        "fingerprint", F.sha2(F.array_join(paths, ","), 256)
    )
    layout_name = _build_case_when(
        (F.col("fingerprint").isin(*layout.fingerprints()), F.lit(layout.name))
        for layout in layouts
    )
    turns = _build_case_when(
        (
            F.col("layout") == layout.name,
            F.concat(*(part.turns(record) for part in layout.parts)),
        )
        for layout in layouts
    )
    return parsed_df.withColumn("layout", layout_name).select(
        "row.*", "fingerprint", "layout", turns.alias("turns")
    )


def records_from_turn_rows(turns_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into (conv_id, part, record), with JSON in the ``messages`` layout.

    Each record covers at most ``turns_per_part`` turn numbers, so a very long conversation is split across rows and
    tasks; concatenating its parts in order reconstructs it. Rows with duplicate turn numbers are all kept, ordered by
    role and text, and rows with a null turn number form a final part. Null roles and texts become empty strings, and
    rows with a null ``conv_id`` are grouped as one conversation. Other columns are ignored. Empty input returns no rows.
    """
    part = F.coalesce(F.expr(f"bigint(turn) div {turns_per_part:d}"), F.lit(2**63 - 1))
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(_STRING_CHARS)
    )
    content = F.transform(
        chunk_starts,
        lambda start: F.struct(F.substring(text, start, _STRING_CHARS).alias("text")),
    )
    message = F.struct(role.alias("role"), content.alias("content"))
    entries_df = turns_df.select(
        "conv_id",
        part.alias("part"),
        F.struct("turn", message.alias("message")).alias("entry"),
    )
    messages = F.sort_array(F.collect_list("entry"))["message"]
    return entries_df.groupBy("conv_id", "part").agg(
        F.to_json(F.struct(messages.alias("messages"))).alias("record")
    )


def _field_paths(value: Column, depth: int) -> Column:
    """List the field paths in a parsed JSON value up to ``depth`` levels deep, such as ``a``, ``a.b`` and ``a[].b``."""
    fields = F.coalesce(
        F.map_entries(value.try_cast("map<string, variant>")), F.array()
    )
    if depth == 1:
        return fields["key"]

    def get_entry_paths(entry: Column) -> Column:
        items = entry["value"].try_cast("array<variant>")
        prefix = F.concat(entry["key"], F.when(items.isNull(), ".").otherwise("[]."))
        child_paths = F.transform(
            F.coalesce(items, F.array(entry["value"])),
            lambda item: _field_paths(item, depth - 1),
        )
        prefixed_paths = F.transform(
            F.array_distinct(F.flatten(child_paths)),
            lambda path: F.concat(prefix, path),
        )
        return F.array_prepend(prefixed_paths, entry["key"])

    return F.flatten(F.transform(fields, get_entry_paths))


def _build_case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases, F.when(F.lit(False), None))


def _get_string_field(value: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
