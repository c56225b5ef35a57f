"""Running sums and running last values over long ordered sequences without one task per sequence.

A running value partitioned by a key puts each key's whole sequence into one
window partition, so a key holding a third of the data becomes one task.
Here the sequence positions are grouped ``fanout`` at a time: a running value
inside each group, one result per group, and a running value over the
(``fanout`` times shorter) sequence of groups.  No window holds more than
``fanout`` rows or the number of groups of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 4096


def exclusive_running_sum(df: DataFrame, key: str, position: str, value: str, out_col: str = "offset",
                          fanout: int = FANOUT) -> DataFrame:
    """Per row ``key, position, out_col``: the sum of ``value`` over the key's rows at smaller positions.

    ``position`` is a non-negative integer, unique per key.
    """
    grouped = df.select(key, position, value, 
                        # Never NULL, so the join below infers no extra filter and both branches share one exchange.
                        F.coalesce(F.expr(f"`{position}` div {int(fanout)}"), F.lit(0)).alias("_group"))
    before_in_group = Window.partitionBy(key, "_group").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    within = grouped.withColumn("_within", F.coalesce(F.sum(value).over(before_in_group), F.lit(0)))
    totals = grouped.groupBy(key, "_group").agg(F.sum(value).alias("_total"))
    before_group = Window.partitionBy(key).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    group_offsets = totals.select(key, "_group", F.coalesce(F.sum("_total").over(before_group), F.lit(0)).alias("_base"))
    joined = within.join(group_offsets, [key, "_group"])
    return joined.select(key, position, (F.col("_base") + F.col("_within")).alias(out_col))


def exclusive_running_last(df: DataFrame, key: str, position: str, value: str, out_col: str = "carried",
                           fanout: int = FANOUT) -> DataFrame:
    """Per row ``key, position, out_col``: the last non-NULL ``value`` of the key's rows at smaller positions.

    NULL where no earlier row has a value.  ``position`` is a non-negative
    integer, unique per key.  To carry values that may be NULL themselves,
    wrap them in a struct.
    """
    grouped = df.select(key, position, value,
                        F.coalesce(F.expr(f"`{position}` div {int(fanout)}"), F.lit(0)).alias("_group"))
    before_in_group = Window.partitionBy(key, "_group").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    within = grouped.withColumn("_within", F.last(value, ignorenulls=True).over(before_in_group))
    at = F.when(F.col(value).isNotNull(), F.col(position))
    lasts = grouped.groupBy(key, "_group").agg(F.max_by(value, at).alias("_last"))
    before_group = Window.partitionBy(key).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(key, "_group", F.last("_last", ignorenulls=True).over(before_group).alias("_base"))
    joined = within.join(carried, [key, "_group"])
    return joined.select(key, position, F.coalesce("_within", "_base").alias(out_col))
