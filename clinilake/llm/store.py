"""Intermediate tables in the shared folder, and connected components over them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.sources.storage import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` from a written table: computed once, and safe from lost executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; a component is named by its smallest node.

    Stars are joined until nothing changes: each node's neighbours are linked to the
    smallest of them, first the larger ones, then the smaller ones.  Links stay as
    many as there were, and each round only aggregates and joins.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        if larger:
            moved = edges.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                low.select("a", F.col("low").alias("b")))
        return moved.where("a <> b").distinct()

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = stored(star(star(edges, larger=True), larger=False), "links")
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
