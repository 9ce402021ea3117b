"""Row-level data-quality rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Expectation:
    """A named SQL predicate. A row passes only if the predicate is true, so a null result counts as a failure."""

    name: str
    predicate: str

    @property
    def fails(self) -> Column:
        """True for rows that fail the rule; never null."""
        return ~F.expr(self.predicate).eqNullSafe(True)


def failure_counts(rules: Iterable[Expectation]) -> list[Column]:
    """Return one aggregate per rule that counts its failing rows, aliased to the rule name."""
    return [F.count_if(rule.fails).alias(rule.name) for rule in rules]


def failed_rule_names(rules: Iterable[Expectation]) -> Column:
    """Return the names of the rules that a row fails, in alphabetical order."""
    return F.array_compact(
        F.array(*(F.when(rule.fails, rule.name) for rule in sorted(rules)))
    )


def fails_any_rule(rules: Iterable[Expectation]) -> Column:
    """Check whether a row fails at least one rule."""
    return ~F.expr(" AND ".join(f"({rule.predicate})" for rule in rules)).eqNullSafe(
        True
    )
