"""Shared tables and connected components of links between documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it again.

    Later steps then start from files that survive lost executors.
    """
    spark = table.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of `links` (columns a, b) can reach: columns node, component.

    Every round first points a node's larger neighbours at its smallest one, then
    does the same for its smaller neighbours, until each component is a star.
    A node of any degree is only ever a minimum and a join key.
    """
    spark: SparkSession = links.sparkSession
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.union(smallest.filter("a != root")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(lowest).filter("a != b").distinct()
        edges = stored(smaller, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
