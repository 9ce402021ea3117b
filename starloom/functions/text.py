"""Column expressions for standardising keys and coded values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with ``n/a``. Empty strings are left unchanged."""
    return F.coalesce(text, F.lit(UNKNOWN))


def remove_hyphens(text: Column | str) -> Column:
    """Remove all hyphens from the text."""
    return F.replace(text, F.lit("-"))


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` if present (case-sensitive)."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def decode(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring its case and surrounding spaces. Null and unmapped codes become ``n/a``."""
    return fill_unknown(_map_lookup(F.upper(F.trim(code)), labels))


def spell_out(text: Column | str, names: Mapping[str, str]) -> Column:
    """Trim the text and expand it if it is a known abbreviation (case-sensitive). Nulls and blanks become ``n/a``."""
    trimmed = F.trim(text)
    return F.coalesce(
        _map_lookup(trimmed, names), F.nullif(trimmed, F.lit("")), F.lit(UNKNOWN)
    )


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    entries = ", ".join(f"{code!r}, {label!r}" for code, label in mapping.items())
    return F.try_element_at(F.expr(f"map({entries})"), key)
