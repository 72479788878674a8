"""Splitting groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sizes import measured


def in_blocks(rows: DataFrame, key: str, weight: str, limit: int, id_column: str = "id") -> DataFrame:
    """``rows`` with a column ``task``.  A key whose weights exceed ``limit`` is cut into
    blocks; each pair of blocks is one task, and a row goes to all tasks of its block."""
    large = rows.groupBy(key).agg(F.sum(weight).alias("_sum")).where(F.col("_sum") > limit).select(
        key, F.ceil(F.col("_sum") * 2 / limit).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(id_column), F.col("_blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                        lambda other: F.least(own, other) * F.col("_blocks") + F.greatest(own, other))
    return (rows.join(measured(large), key, "left")
            .withColumn("task", F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(0))).otherwise(tasks))).drop("_blocks"))
