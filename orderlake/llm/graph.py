"""Connected components of a distributed link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.config import shared_work_dir


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so later steps survive lost executors without recomputing."""
    context = df.sparkSession.sparkContext
    folder = shared_work_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round points the larger neighbours of every node at its smallest
    one, then does the same for the smaller neighbours, until every component
    is a star. Rounds grow with the logarithm of the longest path. Only a
    link count and checksum per round reach the driver.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links, before = saved(links.distinct()), None
    while before != (before := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()):
        links = saved(_to_smallest_below(_to_smallest_above(links)))
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select("low", "low").distinct())


def _to_smallest_above(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours linked to the smallest of the node and its neighbours."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), "low").distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours linked to the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(smallest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(smallest.select("high", F.col("root").alias("low"))).distinct()


def first_reachable(near: np.ndarray) -> np.ndarray:
    """The first row reachable from each row of a symmetric matrix of links, the row itself included."""
    root = np.full(len(near), -1)
    for first in range(len(near)):
        if root[first] < 0:
            group = np.zeros(len(near), bool)
            group[first] = True
            reach = group
            while reach.any():
                reach = near[reach].any(axis=0) & ~group
                group = group | reach
            root[group] = first
    return root
