"""Connected components of links, within one task and over a whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from rostersync.session import shared_dir


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links a-b the smallest node of each node's component."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()


def _to_smallest(arcs: DataFrame) -> DataFrame:
    """arcs (a, b) with the smallest b of each a.  The minima are written first, so that the
    join has two plain inputs and a node with very many links is split over tasks."""
    least = arcs.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
    return arcs.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id that ``links`` (a, b) connects with another one.

    component_id is the smallest id reachable.  Links are turned into stars around ever
    smaller ids (large-star and small-star steps), which takes a number of rounds that grows
    with the logarithm of the ids; each is written to ``spark.checkpoint.dir``.
    """
    shared_dir(links.sparkSession)
    both = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars, before = _distinct(links.select(*both)).checkpoint(), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        before = state
        arcs = stars.union(stars.select("b", "a"))
        large = _distinct(_to_smallest(arcs).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))).checkpoint()
        near = _to_smallest(large)
        stars = _distinct(near.select("b", F.col("least")).toDF("a", "b").union(near.select("a", "least").toDF("a", "b"))).checkpoint()
