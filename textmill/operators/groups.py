"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every value in the columns ``a`` and ``b`` with a link to another, the smallest one that links lead to: ``node, group``.

    Each round first links the larger neighbours of every node to the smallest
    node it knows, then does so with its smaller ones, until every group is a
    star around its smallest node.  Links never become more, and a node of very
    many links is only a key and a minimum, never a list.  Rounds are
    checkpointed: a lost executor costs one round at most.  Needs the session's
    checkpoint folder.
    """
    pairs = links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).filter("low != high").distinct().checkpoint()
    state = None
    while state != (state := pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()):
        known = pairs.union(pairs.select("high", "low")).toDF("low", "other").groupBy("low").agg(F.least(F.min("other"), "low").alias("root"))
        raised = pairs.join(known, "low").select(F.col("root").alias("low"), "high").distinct()
        lowest = raised.groupBy("high").agg(F.min("low").alias("root"))
        lowered = raised.join(lowest, "high").select(F.col("root"), F.col("low").alias("high"))
        pairs = lowered.union(lowest.select("root", "high")).toDF("low", "high").filter("low != high").distinct().checkpoint()
    centres = pairs.select(F.col("low").alias("node"), F.col("low").alias("group")).distinct()
    return centres.union(pairs.select("high", "low"))
