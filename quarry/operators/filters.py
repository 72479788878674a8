"""Row filters.  Each is a plain ``filter`` that Catalyst can push into the scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def below(df: DataFrame, col: str, limit: Any) -> DataFrame:
    """Rows with ``col`` strictly below ``limit``; nulls never qualify."""
    return df.filter(F.col(col) < F.lit(limit))


def above(df: DataFrame, col: str, limit: Any) -> DataFrame:
    """Rows with ``col`` strictly above ``limit``; nulls never qualify."""
    return df.filter(F.col(col) > F.lit(limit))


def matching(df: DataFrame, **values: Any) -> DataFrame:
    """Rows whose columns equal the given values exactly."""
    cond = F.lit(True)
    for col, value in values.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.filter(cond)


def range_by_category(df: DataFrame, col: str, category: str,
                      ranges: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Keep, per category value, the rows whose ``col`` lies in that value's range.

    Bounds are inclusive and compared in binary string order, so with the
    range (``A``, ``K``) a name such as ``Kedzie`` sorts above ``K`` and is left out.
    """
    cond = F.lit(False)
    for value, (lo, hi) in ranges.items():
        cond = cond | ((F.col(category) == F.lit(value)) & F.col(col).between(lo, hi))
    return df.filter(cond)


def where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is true; unknown (null) drops the row."""
    return df.filter(F.expr(predicate) if isinstance(predicate, str) else predicate)


def starts_with_ci(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix`` in any letter case."""
    return df.filter(F.lower(F.col(col)).startswith(prefix.lower()))


def drop_invalid(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep rows whose ``col`` lies within [lo, hi]; nulls are dropped."""
    return df.filter(F.col(col).between(lo, hi))


def in_values(df: DataFrame, col: str, values: Sequence[Any]) -> DataFrame:
    """Rows whose ``col`` is one of ``values``."""
    return df.filter(F.col(col).isin(list(values)))
