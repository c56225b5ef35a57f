"""Regex-delimited text as a table.

A delimited line is trimmed, split on a separator pattern and its fields are
picked by position.  The schema is fixed and positional: there is no header,
quoting or escaping, and extra fields are allowed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.numbers import exact_decimal, finite_double, finite_float, int32, int64
from textmill.functions.text import drop_trailing_empty, java_trim
from textmill.operators.parse import parse_once

# Separator patterns of the classic text layouts.
PIPE = r"\|"
TWO_OR_MORE_BLANKS = r"\s\s+"
PADDED_COMMA = r"\s*,\s*"
BLANK_RUN = r"\s+"

# How a field is read as each type.
READERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text, "int": int32, "bigint": int64, "float": finite_float, "double": finite_double, "money": exact_decimal,
}


def with_fields(lines: DataFrame, sep_regex: str, line_col: str = "line", out_col: str = "fields") -> DataFrame:
    """Add the trimmed line's fields as an array column; the line is split once."""
    trimmed = java_trim(F.col(line_col))
    split = parse_once(lines, lines.columns, {"_trimmed": trimmed, "_parts": F.split(trimmed, sep_regex)})
    fields = drop_trailing_empty(F.col("_parts"), F.col("_trimmed"))
    return split.withColumn(out_col, fields).drop("_trimmed", "_parts")


def typed_fields(layout: Mapping[str, tuple[int, str]], fields: str = "fields") -> list[Column]:
    """Columns picked from an array of fields: ``layout`` maps a name to ``(field index, type)``.

    Types are those of :data:`READERS`; a field that is missing or is no
    number of its type is NULL.
    """
    return [READERS[kind](F.get(fields, i)).alias(name) for name, (i, kind) in layout.items()]


def scan_delimited(lines: DataFrame, sep_regex: str, layout: Mapping[str, tuple[int, str]], line_col: str = "line") -> DataFrame:
    """Delimited lines as a table: the other columns of ``lines`` and the typed fields of ``layout``.

    Use the validators in :mod:`textmill.operators.validate` to set lines with
    missing values aside with a reason.
    """
    keep = [c for c in lines.columns if c != line_col]
    return with_fields(lines, sep_regex, line_col, "_fields").select(*keep, *typed_fields(layout, "_fields"))
