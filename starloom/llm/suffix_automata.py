"""Cross-parsing: greedily split texts into the longest phrases found in a sample, using its suffix automaton."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from starloom.llm.arrays import lengths_to_offsets

SEGMENT_BYTES = 256
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = b"\xff"
_FILLER_COLUMN, _UNKNOWN_COLUMN = 0, 1


class Segments:
    """Texts split into padded, fixed-length segments, so each parsing step is vectorised across all segments."""

    def __init__(self, texts: Sequence[bytes]):
        counts = [-(-len(text) // SEGMENT_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(count * SEGMENT_BYTES, _PADDING_BYTE)
            for text, count in zip(texts, counts)
        )
        self.offsets = lengths_to_offsets(counts)
        self.by_step = (
            np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.tobytes()
        )


class SuffixAutomaton:
    """Suffix automaton of ``sample``: paths from the root correspond exactly to its substrings."""

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample))
        columns = np.full(256, _UNKNOWN_COLUMN, np.uint8)
        columns[alphabet], columns[_PADDING_BYTE[0]] = (
            2 + np.arange(len(alphabet)),
            _FILLER_COLUMN,
        )
        self._columns = columns.tobytes()
        self._width = 2 + len(alphabet)
        transitions = _build_transitions(sample.translate(self._columns))
        self._states = len(transitions)
        edges = (
            value
            for state, row in enumerate(transitions)
            for edge in row.items()
            for value in (state, *edge)
        )
        self._edges = np.fromiter(edges, np.int32).reshape(-1, 3).T

    def count_phrases(self, segments: Segments) -> np.ndarray:
        """Count the phrases in each text. Phrases end at segment boundaries, and each unknown byte counts as one."""
        table = self._parsing_table()
        phrase_start_limit = self._width**2
        steps = np.frombuffer(
            segments.by_step.translate(self._columns), np.uint8
        ).reshape(SEGMENT_BYTES, -1)
        row_offsets = np.zeros(steps.shape[1], np.int32)
        cell_indices = np.empty(steps.shape[1], np.intp)
        phrase_counts = -np.count_nonzero(steps == _FILLER_COLUMN, axis=0).astype(
            np.int16
        )
        for columns in steps:
            table.take(
                np.add(row_offsets, columns, out=cell_indices),
                out=row_offsets,
                mode="clip",
            )
            phrase_counts += row_offsets < phrase_start_limit
        return np.diff(lengths_to_offsets(phrase_counts)[segments.offsets])

    def _parsing_table(self) -> np.ndarray:
        """Build a flat transition table of next-row offsets, on demand so only one table is in memory at a time.

        A byte with no transition starts a new phrase. To detect this, each byte has a dedicated row at the top of the
        table, copied from the state it reaches from the root. Entering one of these rows counts as a new phrase.
        """
        width, (states, columns, targets) = self._width, self._edges
        table = np.tile(
            width * np.arange(width, dtype=np.int32), (width + self._states, 1)
        )
        table[width + states, columns] = width * (width + targets)
        table[columns[states == 0]] = table[width + targets[states == 0]]
        return table.ravel()


def _build_transitions(symbols: bytes) -> list[dict[int, int]]:
    """Build each state's transitions with the online construction of Blumer et al. (1985). State 0 is the root."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(row: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(row)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
