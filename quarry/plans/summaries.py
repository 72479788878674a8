"""Percentiles over any period from small stored summaries of the readings.

Each host's readings of a service are summarised once per ten minutes: how many there were, the
largest, and a quantile sketch.  Sketches can be merged, so a day, a month or the whole time is
answered from the summaries without reading an event again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import bucket_start
from quarry.plans.monitoring import PERCENTILE_POINTS, events
from quarry.session import work_dir
from quarry.sources import files

SUMMARY_SECONDS = 600
SKETCH_SIZE = 2000      # rank error of merged sketches stays near 0.2 % of the readings


def summarise(readings: DataFrame, seconds: int = SUMMARY_SECONDS, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per host, service and interval with a reading that is not null."""
    return (readings.where(F.col("metric").isNotNull()).groupBy("host", "service", bucket_start("time", seconds).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("metric").alias("highest"), F.kll_sketch_agg_double("metric", size).alias("sketch")))


def merging() -> list[Column]:
    """Aggregates that make the summary of a larger group from those of smaller ones."""
    return [F.sum("n").alias("n"), F.max("highest").alias("highest"), F.kll_merge_agg_double("sketch").alias("sketch")]


def points(summaries: DataFrame, wanted: Sequence[str] = PERCENTILE_POINTS) -> DataFrame:
    """The summaries' other columns with one row per point; the point 1 is the exact maximum."""
    found = F.array(*[F.struct(F.lit(p).alias("point"), F.col("highest").alias("metric") if float(p) >= 1 else
                               F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias("metric")) for p in wanted])
    return summaries.select(*[c for c in summaries.columns if c not in ("highest", "sketch")], F.inline(found))


def period_percentiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points of each service for every calendar day and for the whole time.

    The events are read once, to write the summaries; the periods come from those.
    """
    summaries = files.stored(summarise(events(spark, data_dir)), out_dir or work_dir(spark, "summaries"))
    days = summaries.groupBy("service", F.to_date("bucket_start").cast("timestamp_ntz").alias("period_start")).agg(*merging())
    whole = days.groupBy("service").agg(F.min("period_start").alias("period_start"), *merging())
    both = days.withColumn("period", F.lit("day")).unionByName(whole.withColumn("period", F.lit("all")))
    return points(both).select("period", "period_start", "service", "point", "metric", "n")
