"""Column expressions for splitting single-line CSV records and strictly casting their cells.

Spark's CSV reader applies one fixed schema to all files, fails the whole read on a single mismatched header and
silently accepts malformed values such as ``2024-1-5``. These expressions handle any number of cells and validate
them strictly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType, StructType

# Possessive quantifiers prevent backtracking, so matching stays linear and long lines cannot overflow the stack.
_QUOTED_CELL_PATTERN = r'"((?:[^"]++|"")*+)"(?=,|\z)'
_COMMA_AND_CELL_PATTERN = rf",(?:{_QUOTED_CELL_PATTERN}|([^,]*+))"
_WELL_QUOTED_LINE_PATTERN = rf'\A(?:,(?:{_QUOTED_CELL_PATTERN}|[^",]*+))*+\z'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Cells that are always valid for their type: unquoted strings, integers too short to overflow, and dates up to day 28.
_PLAIN_CELL_PATTERNS = {
    "string": r'[^",]++',
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "date": r"[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}


def split_cells(line: Column) -> Column:
    """Split a line into unquoted, untrimmed cells. Empty cells become empty strings."""
    # A line never contains a newline, so it is safe to use one as a temporary delimiter.
    unquoted = F.replace(
        F.regexp_replace(_prepend_comma(line), _COMMA_AND_CELL_PATTERN, "\n$1$2"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(
        line.contains('"'), F.split(F.substr(unquoted, F.lit(2)), r"\n")
    ).otherwise(F.split(line, ","))


def is_well_quoted(line: Column) -> Column:
    """Check that every double quote either encloses a cell or is escaped by doubling inside a quoted cell."""
    return ~line.contains('"') | _prepend_comma(line).rlike(_WELL_QUOTED_LINE_PATTERN)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")


def plainly_fits(line: Column, schema: StructType) -> Column:
    """Run a fast schema check that lets most valid records skip full validation. Invalid records never pass."""
    cell_patterns = (
        f"(?:{_PLAIN_CELL_PATTERNS.get(field.dataType.simpleString(), '')})?"
        for field in schema
    )
    return line.rlike(rf"\A{','.join(cell_patterns)}\z")


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, returning null if it is empty or invalid.

    Integers must be in range and consist of an optional sign and digits. Dates must be valid ``yyyy-MM-dd`` dates.
    Strings are not trimmed. Other types follow Spark's cast rules.
    """
    if isinstance(data_type, StringType):
        return F.when(cell != "", cell)
    if isinstance(data_type, IntegralType):
        return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))
    if isinstance(data_type, DateType):
        return F.when(cell.rlike(_DATE_PATTERN), cell.try_cast(data_type))
    return cell.try_cast(data_type)


def _prepend_comma(line: Column) -> Column:
    return F.concat(F.lit(","), line)
