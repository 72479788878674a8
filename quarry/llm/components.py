"""Connected components, in Spark and within one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Each round points the larger neighbours of every node at its smallest neighbour, then
    the smaller ones, until every node points straight at its component.  Only pairs of
    numbers move; minima are aggregated before the shuffle, and a node with very many
    neighbours is a skewed join that Spark splits.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
        edges = small.where(F.col("a") != F.col("b")).distinct().checkpoint()
        # Exact sums over (node, target) tell whether the round changed anything.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def spread(count: int, close: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items, the first item of its component.

    ``close(item, others)`` tells which of ``others`` are linked with ``item``.  Items that
    have joined a component are never compared with each other, so a tight group takes
    about one comparison per item.
    """
    first = np.arange(count)
    rest = np.arange(count)
    while len(rest):
        seed, rest = rest[0], rest[1:]
        waiting = [seed]
        while waiting and len(rest):
            linked = close(waiting.pop(), rest)
            found = rest[linked]
            first[found] = seed
            waiting.extend(found.tolist())
            rest = rest[~linked]
    return first
