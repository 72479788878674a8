"""Joins that broadcast a side only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

BROADCAST_ROWS = 500_000     # rows of a few numbers each: some tens of megabytes at most


def measured(side: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` computed once and marked for broadcast if it has at most ``limit`` rows.

    Use it for narrow tables of numbers.  A larger side is returned without the mark, so
    that Spark shuffles the join.
    """
    ensure_checkpoint_dir(side.sparkSession)
    stable = side.checkpoint()
    return F.broadcast(stable) if stable.count() <= limit else stable
