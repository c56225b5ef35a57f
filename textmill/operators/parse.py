"""Evaluate a row's parse exactly once.

Catalyst pushes filters below projections by substituting the projected
expressions into the filter.  For a parse built on regular expressions and
splits that means the same regex runs once in the filter and again in the
projection, often several times per line.  Emitting the parsed values
through a one-row generator (``inline(array(struct(...)))``) makes them
ordinary columns of the generator's output: later filters and projections
refer to them and cannot be pushed below the parse, so every expensive
expression runs once per line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame, keep: Sequence[str], parsed: Mapping[str, Column]) -> DataFrame:
    """``keep`` columns plus one column per ``parsed`` expression, each evaluated once per row."""
    entry = F.struct(*[expr.alias(name) for name, expr in parsed.items()])
    return df.select(*keep, F.inline(F.array(entry)))
