"""Rendering of results as text.

Currency and means are written with the ``#.00`` pattern: rounded half-even
to two places, no grouping and no zero before the point (``.50``, ``-.50``,
``1234.50``).  A negative value that rounds to zero keeps its sign (``-.00``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_text(exact: Column) -> Column:
    """Render an exact decimal with the ``#.00`` pattern (half-even)."""
    return F.call_function("format_number", exact, F.lit("#.00"))


def mean_text(total: Column, count: Column) -> Column:
    """Render the exact quotient ``total / count`` with the ``#.00`` pattern.

    ``total`` is an integral decimal and ``count`` a positive long.  The
    quotient is rounded half-even in integer arithmetic on decimals, so the
    text is exact for any mean below 10^30, however large the group is.
    """
    scaled = total.cast("decimal(38,0)") * F.lit(100)
    n = count.cast("decimal(20,0)")
    guess = F.floor(scaled / n)
    rest = scaled - guess * n
    floor_q = guess + F.when(rest >= n, 1).when(rest < 0, -1).otherwise(0)
    twice_rest = (scaled - floor_q * n) * 2
    round_up = (twice_rest > n) | ((twice_rest == n) & (F.pmod(floor_q, F.lit(2)) == 1))
    cents = F.abs(floor_q + F.when(round_up, 1).otherwise(0)).cast("decimal(38,0)")
    sign = F.when(scaled < 0, F.lit("-")).otherwise(F.lit(""))
    units = F.when(cents >= 100, F.floor(cents / 100).cast("string")).otherwise(F.lit(""))
    fraction = F.lpad((cents % 100).cast("string"), 2, "0")
    return F.concat(sign, units, F.lit("."), fraction)


def counts_json(pairs: Column) -> Column:
    """Compact JSON object from an array of ``struct(token, n)``, keys sorted by code point."""
    return F.to_json(F.map_from_entries(F.array_sort(pairs)))
