"""The central router: events that several sites forward, taken in as live streams.

Each site is a stream of its own, and all are read side by side by one query.  A
micro-batch adds its new events to the central table, folds them into the index of latest
events, and brings the list of silent sites up to date.  Nothing waits for a watermark: an event
counts however late it arrives and however far its site lags behind.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.parsing import bucket_index
from quarry.operators import events as ev
from quarry.plans.monitoring import EVENT_SCHEMA, RIEMANN
from quarry.streaming.jobs import kept, start
from quarry.streaming.tables import PartLog, PartTable, key_part

CENTRAL_SCHEMA = f"site string, {EVENT_SCHEMA}"
ACTIVITY_SCHEMA = "site string, span bigint, first timestamp_ntz, last timestamp_ntz"
SILENCE_SCHEMA = "site string, since timestamp_ntz, noticed_at timestamp_ntz, resumed_at timestamp_ntz"
HOUR = 3600


def forwarded() -> Column:
    """What a site passes on: the router's own events and the collector's readings."""
    return ev.service_matches(RIEMANN) | ev.has_tag("collectd")


def activity(events: DataFrame, quiet_seconds: int) -> DataFrame:
    """First and last event of each site in every span of ``quiet_seconds``."""
    return events.groupBy("site", bucket_index("time", quiet_seconds).alias("span")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"))


def silences(spans: DataFrame, quiet_seconds: int) -> DataFrame:
    """When a site sent nothing for more than ``quiet_seconds``: since when, when that was noticed, and when it resumed.

    ``spans`` comes from :func:`activity`, so silences can only lie between its rows.  A site that
    has not resumed is silent once any other site's events are that much later.
    """
    follows = F.lead("first").over(Window.partitionBy("site").orderBy("span"))
    now = spans.agg(F.max("last").alias("_now"))      # one row
    due = ev.add_seconds(F.col("last"), F.lit(float(quiet_seconds)))
    return (spans.withColumn("resumed_at", follows).join(F.broadcast(now), F.lit(True))
            .where(F.coalesce("resumed_at", "_now") > due)
            .select("site", F.col("last").alias("since"), due.alias("noticed_at"), "resumed_at"))


def central_router_stream(spark: SparkSession, sites: Mapping[str, str], out_dir: str, checkpoint_dir: str,
                          quiet_seconds: int = 60, available_now: bool = True, files_per_batch: int = 1):
    """Run the router over ``sites``, a folder of arriving Parquet files per site name.

    Under ``out_dir`` it keeps ``events`` (each site's forwarded events, repeated deliveries
    once), ``index`` (the latest event per host and service), ``activity`` and ``silences``.
    Events are split by hour: a batch looks for repeats only in the hours it has events of.
    """
    streams = [spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
               .where(forwarded()).select(F.lit(site).alias("site"), "*") for site, folder in sites.items()]
    merged = streams[0]
    for stream in streams[1:]:
        merged = merged.unionByName(stream)
    log = PartLog(spark, f"{out_dir}/events", CENTRAL_SCHEMA)
    index = PartTable(spark, f"{out_dir}/index", EVENT_SCHEMA)
    spans = PartTable(spark, f"{out_dir}/activity", ACTIVITY_SCHEMA)
    silent = PartTable(spark, f"{out_dir}/silences", SILENCE_SCHEMA)

    def widest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("site", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def take_in(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as arrived:
            fresh = log.add_new(arrived, bucket_index("time", HOUR), batch_id)
        with kept(ev.latest(fresh)) as newest:
            index.update(newest, key_part("host", "service"), batch_id, ev.latest)
        with kept(activity(fresh, quiet_seconds)) as seen:
            spans.update(seen, key_part("site"), batch_id, widest)
        silent.write(silences(spans.read(below=batch_id + 1), quiet_seconds), F.lit(0), batch_id)

    return start(lambda: merged.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint_dir), available_now)


def read_central(spark: SparkSession, out_dir: str) -> DataFrame:
    """The central event table, with the default time-to-live filled in."""
    return ev.with_default_ttl(PartLog(spark, f"{out_dir}/events", CENTRAL_SCHEMA).read())


CENTRAL_EVENTS_SQL = """
SELECT s.site, e.time, e.host, e.service, e.state, e.metric, e.tags, e.description, coalesce(e.ttl, 60.0) AS ttl
FROM (SELECT DISTINCT * FROM metric_events) e JOIN (VALUES ('a', 'site-a'), ('b', 'site-b')) s(site, tag) ON list_contains(e.tags, s.tag)
WHERE e.service LIKE 'riemann%' OR list_contains(e.tags, 'collectd')
"""
