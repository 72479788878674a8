"""Previous and next event within a series, without one window partition per series.

A window ``partitionBy(series)`` puts a whole series in one task; a hot series
can hold a large share of all events.  These helpers cut time into
epoch-aligned buckets and look for neighbours per (series, bucket).  Only the first and
last row of each bucket go into a window over the series, to find their neighbours across
bucket edges.  Both steps read one shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.parsing import bucket_index

# At ~1e12 events a week, one hot series holds ~3e9; 600 s keeps its bucket near
# 5e6 events (a few hundred MB) per window task, and a week is 1008 buckets per series.
DEFAULT_BUCKET_SECONDS = 600


def _neighbour(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], value: Column, alias: str,
               near: Callable[[str], Column], far: Callable[[str], Column], bucket_seconds: int) -> DataFrame:
    """Add ``value`` of the row that ``near`` (``F.lag`` or ``F.lead``) finds; ``far`` is the other one."""
    ascending = [F.col(c).asc_nulls_first() for c in order]
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(*ascending)
    in_series = Window.partitionBy(*keys).orderBy(F.col("_b").asc_nulls_first(), *ascending)
    # The value is wrapped, so that a null value differs from a missing neighbour.
    placed = (df.withColumn("_b", bucket_index(time, bucket_seconds)).withColumn("_v", F.struct(value.alias("v")))
              .withColumn("_near", near("_v").over(in_bucket)).withColumn("_far", far("_v").over(in_bucket)))
    inside = F.col("_near").isNotNull() & F.col("_far").isNotNull()
    edges = placed.filter(~inside).withColumn("_near", F.coalesce("_near", near("_v").over(in_series)))
    return (placed.filter(inside).unionByName(edges).withColumn(alias, F.col("_near.v"))
            .drop("_b", "_v", "_near", "_far"))


def previous_in_series(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str],
                       value: Column, alias: str = "previous",
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``alias``: ``value`` of the previous row of the series, ordered by the
    ``order`` columns ascending with nulls first (null for the first row).
    ``order`` must start with ``time``; rows that tie in it should have equal values."""
    return _neighbour(df, keys, time, order, value, alias, F.lag, F.lead, bucket_seconds)


def next_time_in_series(df: DataFrame, keys: Sequence[str], time: str, alias: str = "next_time",
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``alias``: the next strictly later ``time`` of the series (null for the
    last).  Rows must be distinct on (keys, time)."""
    return _neighbour(df, keys, time, [time], F.col(time), alias, F.lead, F.lag, bucket_seconds)
