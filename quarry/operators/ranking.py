"""Top-k, per-group maxima with ties, and gap-free row numbering.

None of these uses a window without ``partitionBy``: a global order is built
from a range-partitioned sort plus per-partition offsets, so no step funnels
all rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import ensure_checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, where: Column | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``.  Planned as TakeOrderedAndProject: each
    partition keeps its own k best rows, so only k rows per partition move."""
    if where is not None:
        df = df.filter(where)
    return df.orderBy(*order).limit(k)


def max_rows_per_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group; ties all kept.

    The maxima come from a partially aggregated ``groupBy`` (one row per group)
    and are joined back on (keys, value), so a hot group is spread over the
    join by its value instead of landing in one window partition.
    """
    maxima = df.groupBy(*keys).agg(F.max(value).alias(value))
    largest = maxima.select(*[F.col(c).alias(f"_max_{c}") for c in [*keys, value]])
    same = F.col(value) == F.col(f"_max_{value}")
    for key in keys:  # a null key is a group of its own
        same = same & F.col(key).eqNullSafe(F.col(f"_max_{key}"))
    return df.join(largest, same).select(*df.columns)


def largest_groups(df: DataFrame, key: str, alias: str = "n") -> DataFrame:
    """Groups with the most rows and their size; ties all kept."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    top = counts.agg(F.max(alias).alias("_top"))
    # The maximum is a single row: a proven size bound for a broadcast.
    return counts.join(F.broadcast(top), F.col(alias) == F.col("_top")).drop("_top")


def with_row_index(df: DataFrame, alias: str = "row_index", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in their current partition order, gap-free.

    Each partition's offset is the count of rows in earlier partitions; the
    offset table has one row per partition and is broadcast.  The input is
    checkpointed first so both passes see the same partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stable = df.checkpoint(eager=True)
    tagged = (stable.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(alias, F.col("_off") + F.col("_local") + F.lit(start))
            .drop("_pid", "_mid", "_local", "_off"))


def dense_order_rank(df: DataFrame, value: str, alias: str = "rank", descending: bool = True) -> DataFrame:
    """SQL ``rank()`` over the whole table by ``value`` (nulls last): equal values
    share a rank and gaps follow.

    Rows are range-partitioned and sorted by value, numbered gap-free, and each
    row takes the smallest number of its value.  Equal values land in one range
    partition, and the per-value minimum is a partially aggregated ``groupBy``.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    ordered = df.repartitionByRange(order).sortWithinPartitions(order)
    numbered = with_row_index(ordered, "_pos")
    firsts = numbered.groupBy(value).agg(F.min("_pos").alias("_first"))
    joined = numbered.join(firsts, numbered[value].eqNullSafe(firsts[value])).drop(firsts[value])
    return joined.withColumn(alias, F.col("_first").cast("int")).drop("_pos", "_first")


def values_at_ranks(df: DataFrame, groups: Sequence[str], value: str, ranks: Sequence[tuple[str, Column]],
                    partitions: int | None = None) -> DataFrame:
    """Exact order statistics per group without putting a group in one task.

    ``ranks`` pairs a label with an expression of ``_n`` (the group's row count)
    giving a 1-based rank; the result has one row (groups..., label, value) per
    group and label, holding the value at that rank in ascending order.

    Equal values are counted before anything moves, so a value that fills most of a
    group is one row.  The counts are range-partitioned on (groups, value): a group with
    many values spans many partitions.  A table of one row per (group, partition) tells
    how many rows come before each partition, and a running count within the partition
    finds the value at each rank.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, value]
    ensure_checkpoint_dir(spark)
    counted = (df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
               .repartitionByRange(n_parts, *keys).checkpoint(eager=True)
               .withColumn("_pid", F.spark_partition_id()))
    by_group = Window.partitionBy(*groups)
    cells = (counted.groupBy(*groups, "_pid").agg(F.sum("_c").alias("_cnt"))
             .withColumn("_off", F.coalesce(F.sum("_cnt").over(
                 by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_n", F.sum("_cnt").over(by_group)))
    wanted = F.array(*[F.struct(F.lit(label).alias("label"), rank.cast("bigint").alias("r")) for label, rank in ranks])
    targets = (cells.select(*groups, "_pid", "_off", "_cnt", F.explode(wanted).alias("_w"))
               .select(*groups, "_pid", "_cnt", (F.col("_w.r") - F.col("_off")).alias("_pos"), F.col("_w.label").alias("label"))
               .where(F.col("_pos").between(1, F.col("_cnt"))))
    upto = F.sum("_c").over(Window.partitionBy(*groups, "_pid").orderBy(value))
    return (counted.withColumn("_upto", upto).join(targets, [*groups, "_pid"])
            .where((F.col("_pos") <= F.col("_upto")) & (F.col("_pos") > F.col("_upto") - F.col("_c")))
            .select(*groups, "label", value))
