"""Delimited-text field access that matches the log writers' conventions.

Lines are split on a one-character delimiter, and empty fields at the end of
a line are dropped before fields are counted, so ``a<TAB>b<TAB><TAB>`` has two
fields and an empty line has none.  Numbers are read after trimming the
characters U+0000 to U+0020 at both ends, and must be an optional sign and
ASCII digits that fit the target width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters U+0000 through U+0020, trimmed from both ends of a number.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def strip_trailing(line: Column, delimiter: str) -> Column:
    """``line`` without the delimiters at its end."""
    return F.rtrim(line, F.lit(delimiter))


def field_count(line: Column, delimiter: str) -> Column:
    """Number of fields once trailing empty fields are dropped (0 for an empty line)."""
    stripped = strip_trailing(line, delimiter)
    return F.when(stripped == "", F.lit(0)).otherwise(
        F.size(F.split(stripped, _regex_literal(delimiter), -1))
    )


def field(fields: Column, index: int) -> Column:
    """Zero-based field ``index``, or NULL when the line is shorter."""
    return F.get(fields, index)


def trim_controls(text: Column) -> Column:
    """``text`` with U+0000..U+0020 removed from both ends."""
    return F.trim(text, F.lit(CONTROL_AND_SPACE))


def parse_long(text: Column) -> Column:
    """``text`` as a 64-bit integer, or NULL if it is not one."""
    t = trim_controls(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """``text`` as a 32-bit integer, or NULL if it is not one."""
    t = trim_controls(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def _regex_literal(delimiter: str) -> str:
    """The delimiter as a regular expression that matches only itself."""
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    return f"\\x{{{ord(delimiter):X}}}"


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds ``columns`` so that each is computed once per row.

    Catalyst pushes filters below projections by copying the projected
    expressions into the filter, so an expensive column that is both filtered
    on and selected (a split line, a regular-expression match) would be
    computed several times per row.  A one-row ``inline`` generator is a
    boundary that filters are not pushed through, so the values are computed
    once and later expressions read them as plain columns.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def fields_array(line: Column, delimiter: str) -> Column:
    """Fields of ``line`` with trailing empty fields dropped; an empty array for an empty line."""
    stripped = strip_trailing(line, delimiter)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, _regex_literal(delimiter), -1))
