"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def union_inputs(branches: Sequence[tuple[DataFrame, Sequence[Column]]]) -> DataFrame:
    """UNION ALL of several inputs, each projected to a shared shape first.

    When all branches read the same input, prefer :func:`unpivot_measures`,
    which scans it once.
    """
    projected = [df.select(*cols) for df, cols in branches]
    out = projected[0]
    for other in projected[1:]:
        out = out.unionByName(other)
    return out


def unpivot_measures(df: DataFrame, keep: Sequence[str], measures: dict[str, Column],
                     name_col: str = "measure", value_col: str = "value") -> DataFrame:
    """One row per input row and measure: ``keep`` columns, the measure's name and its value.

    Measure names must differ from the ``keep`` columns; values must share a type.
    """
    wide = df.select(*keep, *[value.alias(name) for name, value in measures.items()])
    return wide.unpivot(list(keep), list(measures), name_col, value_col)
