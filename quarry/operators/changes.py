"""Table changes.  Plain Parquet tables have no UPDATE, so each change returns a
new snapshot that the caller writes to a new location."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import with_row_index


def update_where(df: DataFrame, predicate: Column, values: Mapping[str, Any]) -> DataFrame:
    """Set columns to new values on rows where ``predicate`` is true."""
    hit = F.coalesce(predicate, F.lit(False))
    changes = {
        col: F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(col)).cast(df.schema[col].dataType)
        for col, v in values.items()
    }
    return df.withColumns(changes)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is unknown stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def append_rows(table: DataFrame, rows: DataFrame, id_col: str,
                defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Append ``rows`` to ``table``: fill null columns from ``defaults`` and give
    rows whose id is null or 0 the ids max(in use)+1, +2, ... gap-free.  Ids that new rows bring count as in use."""
    defaults = defaults or {}
    rows = rows.select(*table.columns)
    if defaults:
        rows = rows.withColumns({
            c: F.coalesce(F.col(c), F.lit(v).cast(table.schema[c].dataType)) for c, v in defaults.items()
        })
    needs_id = F.col(id_col).isNull() | (F.col(id_col) == 0)
    keep = rows.filter(~needs_id)
    fresh = rows.filter(needs_id)
    # The largest id in use, by old rows and by new rows that bring their own: one number, fetched once.
    top = table.select(id_col).unionByName(keep.select(id_col)).agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = with_row_index(fresh, "_seq")
    numbered = (numbered.withColumn(id_col, (F.lit(top) + F.col("_seq")).cast(table.schema[id_col].dataType))
                .drop("_seq"))
    return table.unionByName(keep).unionByName(numbered.select(*table.columns))
