"""String expressions with the semantics of the classic text-processing jobs.

The jobs this library rebuilds trim lines the way ``String.trim`` does on the
JVM and split them the way ``String.split(regex)`` does: trailing empty fields
are dropped, and a string with no separator is a single field.  Spark's own
``trim`` and ``split`` differ on both points, so these helpers restate the
rules as plain column expressions that stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set String.trim() strips from both ends.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (tabs and control characters included)."""
    return F.trim(col, F.lit(JAVA_TRIM_CHARS))


def split_fields(col: Column, sep_regex: str) -> Column:
    """Split on a regex and drop trailing empty fields.

    ``'a,b,,'`` gives ``['a', 'b']``, ``',,'`` gives ``[]`` and the empty
    string gives ``['']``: the result of ``String.split(regex)``.
    """
    return drop_trailing_empty(F.split(col, sep_regex), col)


def drop_trailing_empty(parts: Column, text: Column) -> Column:
    """The fields of ``String.split`` from the array Spark's ``split`` gave for ``text``.

    Pass column references: both arguments are used more than once.
    """
    last_filled = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, last_filled))


def full_match(col: Column, regex: str) -> Column:
    """True when the whole value matches ``regex`` (case-sensitive)."""
    return col.rlike(anchored(regex))


def anchored(regex: str) -> str:
    """Wrap a pattern so that it must match the whole input."""
    return r"\A(?:" + regex + r")\z"
