"""The metric store and its nightly upkeep.

Points are means of a series' readings over intervals of 1 s to 10 min.  Each night adds the points of
the time since the night before, in all resolutions that the service's retention policy keeps.
They are stored in one folder per policy, precision and day, so that points past their
retention go away as whole folders, without rewriting anything.

Only folders that the same :class:`MetricStore` object wrote are deleted.  Those of earlier
processes are left out when reading; :meth:`MetricStore.expired` names them, for a storage
rule or an operator to remove.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import epoch_micros, from_epoch_micros
from quarry.operators import events as ev
from quarry.plans.monitoring import DAY, RETENTION_POLICIES, events
from quarry.session import work_dir
from quarry.sources.files import file_system

NIGHTS = [dt.datetime(2026, 3, day) for day in range(3, 10)]
TIER = ["policy", "precision_s"]
TASK_READINGS = 250_000     # about as many readings of one task that makes points
POINT_SCHEMA = ("host string, service string, bucket_start timestamp_ntz, metric double, n bigint, "
                "policy string, precision_s bigint, day date")
COUNT_SCHEMA = "policy string, precision_s bigint, day date, points bigint, readings bigint, run_at timestamp_ntz"


def taken(since: dt.datetime | None, run_at: dt.datetime) -> Column:
    """Whether a reading has a value and lies between ``since`` (null: the beginning) and midnight ``run_at``."""
    before = F.col("metric").isNotNull() & (F.col("time") < F.lit(run_at))
    return before & (F.col("time") >= F.lit(since)) if since else before


def readings_per_night(readings: DataFrame, nights: Sequence[dt.datetime]) -> list[int]:
    """How many readings each of ``nights`` (in order) takes in, from one pass over all readings."""
    periods = zip([None, *nights], nights, strict=False)
    return list(readings.agg(*[F.count_if(taken(*period)) for period in periods]).first()) if nights else []


class MetricStore:
    """Points under ``root/points`` and, for the reports, how many each night added under ``root/counts``."""

    def __init__(self, spark: SparkSession, root: str, policies: Sequence[tuple] = RETENTION_POLICIES) -> None:
        if any(seconds % DAY for _, _, tiers in policies for _, seconds in tiers):
            raise ValueError("points are deleted by day, so policies must keep them for whole days")
        self.spark, self.root, self.policies = spark, root.rstrip("/"), policies
        self.tiers = [(name, precision, dt.timedelta(seconds=seconds)) for name, _, tiers in policies for precision, seconds in tiers]
        self.path, self.files = file_system(spark, self.root)
        self.written: set[str] = set()

    def _read(self, name: str, schema: str) -> DataFrame:
        folder = f"{self.root}/{name}"
        if not self.files.exists(self.path(folder)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def _tiers(self) -> DataFrame:
        return F.broadcast(self.spark.createDataFrame([(p, s, keep.days) for p, s, keep in self.tiers], "policy string, precision_s bigint, keep_days int"))

    def points(self, as_of: dt.datetime) -> DataFrame:
        """All points that are kept at midnight ``as_of``."""
        held = F.col("day") >= F.date_sub(F.lit(as_of.date()), F.col("keep_days"))
        return self._read("points", POINT_SCHEMA).join(self._tiers(), TIER).where(held).drop("keep_days")

    def points_of(self, readings: DataFrame, since: dt.datetime | None, run_at: dt.datetime, n: int | None = None) -> DataFrame:
        """The points of all readings from ``since`` to midnight ``run_at`` that are kept at that time.

        Fine points are nearly as many as readings, so series are dealt out over tasks of bounded
        size before there are points of every resolution.  ``n`` is the number of these readings;
        without it they are read once more, to count them.
        """
        new = readings.where(taken(since, run_at)).select("host", "service", "time", "metric")
        width = F.col("precision_s") * 1_000_000
        start = from_epoch_micros(F.floor(epoch_micros("time") / width) * width)
        return (new.repartition((new.count() if n is None else n) // TASK_READINGS + 1, "host", "service")
                .select("host", "service", "time", "metric", F.inline(ev.retention_of(F.col("service"), self.policies)))
                .where(F.to_date("time") >= F.date_sub(F.lit(run_at.date()), (F.col("retention_s") / DAY).cast("int")))
                .groupBy("host", "service", *TIER, start.alias("bucket_start")).agg(F.avg("metric").alias("metric"), F.count(F.lit(1)).alias("n"))
                .withColumn("day", F.to_date("bucket_start")))

    def add(self, readings: DataFrame, since: dt.datetime | None, run_at: dt.datetime, n: int | None = None) -> None:
        """Store the points of all readings from ``since`` (null: the beginning) to midnight ``run_at``.

        The days are written anew, so adding the same readings again changes nothing.
        ``n`` is their number, where it is known (see :meth:`points_of`).
        """
        points = self.points_of(readings, since, run_at, n)
        (points.hint("rebalance", *TIER, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*TIER, "day").parquet(f"{self.root}/points"))
        # Counted from what is stored now.
        added = self._read("points", POINT_SCHEMA).where(F.col("day") < F.lit(run_at.date()))
        if since:
            added = added.where(F.col("day") >= F.lit(since.date()))
        counts = added.groupBy(*TIER, "day").agg(F.count(F.lit(1)).alias("points"), F.sum("n").alias("readings")).persist()
        self.written |= {self._folder(*row) for row in counts.select(*TIER, "day").collect()}      # one row per folder
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/counts/run_at={run_at:%Y-%m-%d}")
        counts.unpersist()

    def _folder(self, policy: str, precision: int, day: dt.date) -> str:
        return f"{self.root}/points/policy={policy}/precision_s={precision}/day={day}"

    def expired(self, as_of: dt.datetime) -> list[str]:
        """Folders whose points are all past their retention at midnight ``as_of``."""
        found = []
        for policy, precision, keep in self.tiers:
            parent = self.path(f"{self.root}/points/policy={policy}/precision_s={precision}")
            names = [s.getPath().getName() for s in self.files.listStatus(parent)] if self.files.exists(parent) else []
            days = [dt.date.fromisoformat(name[4:]) for name in names if name.startswith("day=")]
            found += [self._folder(policy, precision, day) for day in days if day < (as_of - keep).date()]
        return found

    def delete_expired(self, as_of: dt.datetime) -> None:
        for folder in self.expired(as_of):
            if folder in self.written:
                self.files.delete(self.path(folder), True)
                self.written.remove(folder)

    def report(self, nights: Sequence[dt.datetime]) -> DataFrame:
        """What each of ``nights`` (in order) added and removed, and what the store held after it, by policy and precision."""
        runs = F.broadcast(self.spark.createDataFrame(list(zip(nights, [None, *nights], strict=False)), "run_at timestamp_ntz, before timestamp_ntz"))
        counts = self._read("counts", COUNT_SCHEMA).withColumnRenamed("run_at", "added_at")
        wanted = runs.join(self._tiers(), F.lit(True))        # a few rows per night

        def held(run: str) -> Column:
            oldest = F.date_sub(F.to_date(run), F.col("keep_days"))
            return F.coalesce((F.col("added_at") <= F.col(run)) & (F.col("day") >= oldest), F.lit(False))

        def total(column: str, condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("bigint")

        return wanted.join(counts, TIER, "left").groupBy("run_at", *TIER).agg(
            total("points", held("run_at") & ~held("before")).alias("points_added"),
            total("points", held("before") & ~held("run_at")).alias("points_removed"),
            total("points", held("run_at")).alias("points_stored"), total("readings", held("run_at")).alias("readings"))


def metric_store_upkeep(spark: SparkSession, data_dir: str, nights: Sequence[dt.datetime] = NIGHTS, store_dir: str | None = None) -> DataFrame:
    """Run the upkeep for each of ``nights`` on a new store, and report what it held after each."""
    store = MetricStore(spark, store_dir or work_dir(spark, "metric_store"))
    readings = events(spark, data_dir)
    for since, run_at, n in zip([None, *nights], nights, readings_per_night(readings, nights), strict=False):
        store.add(readings, since, run_at, n)
        store.delete_expired(run_at)
    return store.report(nights)


METRIC_STORE_UPKEEP_SQL = """
WITH t(policy, p, keep) AS (VALUES ('carbon', 60, 90), ('default', 1, 1), ('default', 10, 7), ('default', 60, 30), ('default', 600, 730)),
runs AS (SELECT r AS run_at, CASE WHEN r > TIMESTAMP '2026-03-03' THEN r - INTERVAL 1 DAY END AS before
         FROM generate_series(TIMESTAMP '2026-03-03', TIMESTAMP '2026-03-09', INTERVAL 1 DAY) g(r)),
pts AS (SELECT t.policy, t.p, t.keep, make_timestamp(epoch_us(time) // (t.p * 1000000) * t.p * 1000000) AS start, count(*) AS n
        FROM metric_events JOIN t ON (service LIKE 'carbon.%') = (t.policy = 'carbon')
        WHERE metric IS NOT NULL GROUP BY host, service, t.policy, t.p, t.keep, start),
held AS (SELECT runs.run_at, pts.*, start < run_at AND start >= run_at - to_days(keep) AS now,
                coalesce(start < before AND start >= before - to_days(keep), false) AS earlier FROM runs, pts)
SELECT r.run_at, t.policy, CAST(t.p AS BIGINT) AS precision_s, count(*) FILTER (WHERE now AND NOT earlier) AS points_added,
       count(*) FILTER (WHERE earlier AND NOT now) AS points_removed, count(*) FILTER (WHERE now) AS points_stored,
       CAST(coalesce(sum(n) FILTER (WHERE now), 0) AS BIGINT) AS readings
FROM runs r CROSS JOIN t LEFT JOIN held h ON h.run_at = r.run_at AND h.policy = t.policy AND h.p = t.p
GROUP BY r.run_at, t.policy, t.p
"""
