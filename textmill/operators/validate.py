"""Quarantine of unusable rows.

Classic text jobs drop malformed lines and print a warning.  Here every check
is an ordered ``(reason, failed)`` pair; a row gets the reason of the first
check it fails, and the caller splits accepted rows from rejected ones
without losing either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first failed check, or NULL when every check passes.

    A check whose condition is NULL counts as passed, so conditions should
    be written to be NULL-free (``isNull`` rather than comparisons).
    """
    if not checks:
        return F.lit(None).cast("string")
    (reason, failed), *rest = checks
    expr = F.when(failed, F.lit(reason))
    for reason, failed in rest:
        expr = expr.when(failed, F.lit(reason))
    return expr


def validate_records(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add a ``reason`` column: NULL for usable rows, else the first failed check."""
    return df.withColumn(REASON, first_failure(checks))


def accepted(df: DataFrame) -> DataFrame:
    """Rows that passed validation."""
    return df.filter(F.col(REASON).isNull())


def rejected(df: DataFrame) -> DataFrame:
    """Rows that failed validation, with their reason."""
    return df.filter(F.col(REASON).isNotNull())
