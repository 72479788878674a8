"""Contiguous shards of near-equal byte size, from global prefix sums.

Rows are ordered by range partitioning, so every partition holds one stretch of the
order.  The partitions' byte totals, one small row each, give every partition its
starting offset; running sums inside the partitions then place each row on one global
byte line, which is cut at equal targets.  Only ids, sizes and checksums are moved.

Defined results: a null text has no bytes; rows with equal order keys keep a fixed but
arbitrary order; a row larger than a shard's target stands alone and may leave a
neighbouring shard empty; other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import ensure_checkpoint_dir
from quarry.tables import load

ROW_OVERHEAD = 8    # bytes a row takes in a shard besides its text


def text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def assign_shards(rows: DataFrame, shards: int, order: str, size: str) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1, in order) and ``slot`` (its place in the shard, from 0).

    Columns that already have these names are replaced.
    """
    rows = rows.drop("shard", "slot")
    ensure_checkpoint_dir(rows.sparkSession)
    # The checkpoint fixes which partition holds which rows, also when an executor is lost.
    placed = (rows.repartitionByRange(order).sortWithinPartitions(order)
              .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    totals = placed.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select("_part", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
                            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                            F.sum("_bytes").over(Window.partitionBy()).alias("_all"))
    inside = Window.partitionBy("_part").orderBy("_at")
    middle = F.col("_bytes_before") + F.sum(size).over(inside) - F.col(size) / 2
    numbered = (placed.join(F.broadcast(offsets), "_part")
                .withColumn("_row", F.col("_rows_before") + F.row_number().over(inside) - 1)
                .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle / F.col("_all") * shards)).cast("int")))
    firsts = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))         # one row per shard
    return (numbered.join(F.broadcast(firsts), "shard")
            .select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` as one folder per shard under ``path``, each sorted by slot."""
    (docs.join(assigned.select(key, "shard", "slot"), key).repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, balanced by bytes in the order of ids."""
    sized = load(spark, data_dir, "documents").select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(sized, shards, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
