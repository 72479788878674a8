"""Grouped aggregates.

All of these are one ``groupBy`` with partial (map-side) aggregation, so a hot
group costs one combined row per input partition before the shuffle, whatever
its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total_by(df: DataFrame, keys: Sequence[str], value: str, alias: str = "total",
             where: Column | None = None) -> DataFrame:
    """Sum ``value`` per group as BIGINT; null only when every value is null."""
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(alias))


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "n",
             where: Column | None = None) -> DataFrame:
    """Count rows per group (repeated rows count each time)."""
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def mean_by(df: DataFrame, keys: Sequence[str], values: dict[str, Column | str],
            where: Column | None = None) -> DataFrame:
    """Mean of each value per group over its non-null rows."""
    if where is not None:
        df = df.filter(where)
    aggs = [F.avg(v if isinstance(v, Column) else F.col(v)).alias(name) for name, v in values.items()]
    return df.groupBy(*keys).agg(*aggs)


def extremes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the minimum and maximum of each column, in one scan."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def distinct_values(df: DataFrame, cols: Sequence[str], where: Column | None = None) -> DataFrame:
    """Distinct values of ``cols`` among rows passing ``where``."""
    if where is not None:
        df = df.filter(where)
    return df.select(*cols).distinct()


def groups_exceeding(df: DataFrame, key: str, col: str, limit: float) -> DataFrame:
    """Distinct ``key`` values having any row with ``col`` strictly above ``limit``."""
    return df.filter(F.col(col) > F.lit(limit)).select(key).distinct()


def mean_group_size(df: DataFrame, key: str, alias: str = "mean_size") -> DataFrame:
    """Mean number of rows per distinct ``key`` value."""
    return df.groupBy(key).count().agg(F.avg("count").alias(alias))
