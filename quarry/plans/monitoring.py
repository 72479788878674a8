"""Monitoring jobs over the router's event log: filters, routes, latest state,
expiry, state changes, windowed checks, alert throttling, retention and
downsampling, renaming and storage paths, host context for alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.parsing import epoch_micros
from quarry.functions.services import PROCESS_COUNT, PROCESS_COUNT_PROCESSES, process_name, rewrite, series_path
from quarry.operators import events as ev
from quarry.operators.joins import asof_latest
from quarry.session import work_dir
from quarry.sources import files
from quarry.tables import load

AS_OF = dt.datetime(2026, 3, 9)
PATH_PREFIX = "productiona.hosts."
PROCESS_SERIES = r"^processes-.+/ps_count/processes"
RIEMANN = r"^riemann"

EVENT_SCHEMA = ("time timestamp_ntz, host string, service string, state string, metric double, "
                "tags array<string>, description string, ttl double")

# Readings that describe a host at alert time.
CPU_SYSTEM, CPU_USER = "cpu/percent-system", "cpu/percent-user"
MEMORY_USED = "memory/percent-used"
DISK_PERCENT = "df-root/percent_bytes-used"
DISK_USED, DISK_FREE, DISK_RESERVED = "df-root/df_complex-used", "df-root/df_complex-free", "df-root/df_complex-reserved"
GIB = 1024.0 ** 3

# Storage retention policies in order: (name, pattern, [(precision_s, retention_s), ...]).
DAY, YEAR = 86400, 365 * 86400
RETENTION_POLICIES = [
    ("carbon", r"^carbon\.", [(60, 90 * DAY)]),
    ("default", r".*", [(1, DAY), (10, 7 * DAY), (60, 30 * DAY), (600, 2 * YEAR)]),
]
DOWNSAMPLE_TIERS = [(1, DAY), (10, 7 * DAY), (60, 30 * DAY), (600, 730 * DAY)]


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_events")


_NOTIF = "coalesce(list_contains(tags, 'notification'), false)"
_COLLECTD = "coalesce(list_contains(tags, 'collectd'), false)"


# ---------------------------------------------------------------- loading

def read_events_json(spark: SparkSession, path: str, report_dir: str | None = None) -> DataFrame:
    """Events from JSON lines under the declared schema.  A line that does not
    parse gives a row of nulls; such lines are also written, as they are, to
    ``report_dir``.  Lines are read as text and parsed with ``from_json`` once, into a
    Parquet copy that gives both the report and the rows."""
    corrupt = "_corrupt_record"
    parsed = spark.read.text(path).select("value", F.from_json(
        "value", f"{EVENT_SCHEMA}, {corrupt} string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt}).alias("r"))
    # As the only element of a list, an object must be all there is on its line.
    alone = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<string>")) == 1
    bad = F.col("r").isNull() | F.col(f"r.{corrupt}").isNotNull() | (F.trim("value") == "") | ~F.coalesce(alone, F.lit(False))
    # A line that breaks off half-way gives no values at all.
    rows = parsed.select("value", F.when(~bad, F.col("r")).alias("r")).select(
        "r.*", F.when(F.col("r").isNull(), F.col("value")).alias("unparsed")).drop(corrupt)
    loaded = files.stored(rows, work_dir(spark, "loaded_events"))
    files.write(loaded.filter(F.col("unparsed").isNotNull()).select("unparsed"), report_dir or work_dir(spark, "unparsed_events"), "text")
    return loaded.drop("unparsed")


# ---------------------------------------------------------------- stateless

def metric_default_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.with_default_ttl(events(spark, data_dir))


METRIC_DEFAULT_TTL_SQL = """
SELECT time, host, service, state, metric, tags, description, coalesce(ttl, 60.0) AS ttl FROM metric_events
"""


def metric_tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.select_events(events(spark, data_dir), tag="collectd", without=ev.NOTIFICATION)


METRIC_TAG_FILTER_SQL = f"SELECT * FROM metric_events WHERE {_COLLECTD} AND NOT {_NOTIF}"


def router_routes():
    return {
        "index": ~ev.is_notification(),
        "graph": ev.has_tag("collectd") | ev.service_matches(RIEMANN),
        "notify": ev.has_tag("collectd") & ev.is_notification(),
        "expiry_watch": ev.service_matches(PROCESS_SERIES),
    }


def metric_route_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every event once per matching route; each route written to its own partition folder."""
    routed = ev.route(events(spark, data_dir), router_routes()).select(
        "route", "time", "host", "service", "state", "metric", "tags")
    return files.stored(routed, out_dir or work_dir(spark, "routes"), ["route"])


METRIC_ROUTE_EVENTS_SQL = f"""
SELECT r.route, e.time, e.host, e.service, e.state, e.metric, e.tags FROM metric_events e JOIN (VALUES
  ('index'), ('graph'), ('notify'), ('expiry_watch')) r(route) ON
  (r.route = 'index' AND NOT {_NOTIF})
  OR (r.route = 'graph' AND ({_COLLECTD} OR coalesce(regexp_matches(e.service, '^riemann'), false)))
  OR (r.route = 'notify' AND {_COLLECTD} AND {_NOTIF})
  OR (r.route = 'expiry_watch' AND coalesce(regexp_matches(e.service, '^processes-.+/ps_count/processes'), false))
"""


def metric_merge_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The central stream: each site's forwarded riemann and collectd events, with the site."""
    all_events = events(spark, data_dir)
    sites = {"a": all_events.filter(ev.has_tag("site-a")), "b": all_events.filter(ev.has_tag("site-b"))}
    forward = ev.service_matches(RIEMANN) | ev.has_tag("collectd")
    return ev.merge_sites(sites, forward).select("site", "time", "host", "service", "state", "metric")


METRIC_MERGE_SITES_SQL = f"""
SELECT s.site, e.time, e.host, e.service, e.state, e.metric FROM metric_events e
JOIN (VALUES ('a', 'site-a'), ('b', 'site-b')) s(site, tag) ON coalesce(list_contains(e.tags, s.tag), false)
WHERE coalesce(regexp_matches(e.service, '^riemann'), false) OR {_COLLECTD}
"""


def metric_classify_state(spark: SparkSession, data_dir: str, warning: float = 80, critical: float = 90) -> DataFrame:
    percent = events(spark, data_dir).filter(F.col("service").contains("percent"))
    return ev.classify(percent, warning, critical).select(*ev.EVENT_COLUMNS)


METRIC_CLASSIFY_STATE_SQL = """
SELECT time, host, service, CASE WHEN metric > 90 THEN 'critical' WHEN metric > 80 THEN 'warning'
       WHEN metric IS NOT NULL THEN 'ok' END AS state, metric, tags, description, ttl
FROM metric_events WHERE contains(service, 'percent')
"""


def process_count_check(spark: SparkSession, data_dir: str, warning: float = 2, failure: float = 1) -> DataFrame:
    counts = events(spark, data_dir).filter(ev.service_matches(r"^processes-.+/ps_count/processes$"))
    return ev.classify_min(counts, warning, failure).select(*ev.EVENT_COLUMNS)


PROCESS_COUNT_CHECK_SQL = """
SELECT time, host, service, CASE WHEN metric < 1 THEN 'failure' WHEN metric < 2 THEN 'warning'
       WHEN metric IS NOT NULL THEN 'ok' END AS state, metric, tags, description, ttl
FROM metric_events WHERE regexp_matches(service, '^processes-.+/ps_count/processes$')
"""


# ---------------------------------------------------------------- per series

def metric_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest(events(spark, data_dir).filter(~ev.is_notification()))


_LAST_ORDER = ("time DESC NULLS LAST, state DESC NULLS LAST, metric DESC NULLS LAST, "
               "description DESC NULLS LAST, tags DESC NULLS LAST, ttl DESC NULLS LAST")

METRIC_LATEST_STATE_SQL = f"""
SELECT time, host, service, state, metric, tags, description, ttl FROM (
  SELECT *, row_number() OVER (PARTITION BY host, service ORDER BY {_LAST_ORDER}) AS rn
  FROM metric_events WHERE NOT {_NOTIF}) WHERE rn = 1
"""


def metric_expirations(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return ev.expirations(events(spark, data_dir).filter(~ev.is_notification()), as_of)


def expirations_sql(where: str, as_of: str) -> str:
    return f"""
WITH c AS (
  SELECT host, service, time, struct_pack(state := state, metric := metric, description := description, tags := tags,
                                          ttl := coalesce(ttl, 60.0)) AS e
  FROM (SELECT *, row_number() OVER (PARTITION BY host, service, time ORDER BY state DESC NULLS LAST,
                  metric DESC NULLS LAST, description DESC NULLS LAST, tags DESC NULLS LAST,
                  coalesce(ttl, 60.0) DESC) AS k
        FROM metric_events WHERE {where}) WHERE k = 1),
n AS (
  SELECT *, lead(time) OVER (PARTITION BY host, service ORDER BY time) AS nxt,
         time + to_microseconds(CAST(round(e.ttl * 1000000) AS BIGINT)) AS due FROM c)
SELECT due AS time, host, service, 'expired' AS state, e.metric AS metric, e.tags AS tags,
       e.description AS description
FROM n WHERE (nxt IS NOT NULL AND nxt > due) OR (nxt IS NULL AND {as_of} > due)
"""


METRIC_EXPIRATIONS_SQL = expirations_sql(f"NOT {_NOTIF}", "TIMESTAMP '2026-03-09 00:00:00'")


def metric_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.state_changes(events(spark, data_dir))


def state_changes_sql(where: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT time, host, service, state, metric, tags, description, ttl
           FROM metric_events WHERE {where}),
o AS (SELECT *, lag(struct_pack(s := state)) OVER (
        PARTITION BY host, service ORDER BY time NULLS FIRST, state NULLS FIRST, metric NULLS FIRST,
        description NULLS FIRST, tags NULLS FIRST, ttl NULLS FIRST) AS prev FROM d)
SELECT time, host, service, state, metric, tags, description, ttl FROM o
WHERE state IS DISTINCT FROM (CASE WHEN prev IS NULL THEN 'ok' ELSE prev.s END)
"""


METRIC_STATE_CHANGES_SQL = state_changes_sql("true")


def service_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident of every service, with its start, its recovery and the seconds between them."""
    return ev.incidents(events(spark, data_dir))


SERVICE_INCIDENTS_SQL = """
WITH m AS (
  SELECT host, service, time, bool_or(lower(state) NOT IN ('ok', 'okay')) AS bad,
         list(lower(state)) FILTER (WHERE lower(state) NOT IN ('ok', 'okay')) AS names
  FROM metric_events WHERE lower(state) IN ('warning', 'critical', 'failure', 'expired', 'ok', 'okay')
  GROUP BY host, service, time),
s AS (SELECT *, (SELECT min(h.time) FROM m h WHERE h.host = f.host AND h.service = f.service AND NOT h.bad
                 AND h.time > f.time) AS ended_at
      FROM (SELECT *, lag(bad) OVER (PARTITION BY host, service ORDER BY time) AS before FROM m) f
      WHERE bad AND before IS DISTINCT FROM true)
SELECT s.host, s.service, s.time AS started_at, s.ended_at,
       (epoch_us(s.ended_at) - epoch_us(s.time)) / 1000000.0 AS duration_s, count(*) AS bad_moments,
       list_sort(list_distinct(flatten(list(b.names)))) AS states
FROM s JOIN m b ON b.host = s.host AND b.service = s.service AND b.bad AND b.time >= s.time
  AND (s.ended_at IS NULL OR b.time < s.ended_at)
GROUP BY s.host, s.service, s.time, s.ended_at
"""


# ---------------------------------------------------------------- windows and alerts

def window_threshold_alerts(spark: SparkSession, data_dir: str, service: str = CPU_USER, window_seconds: int = 3600,
                            warning: float = 40, critical: float = 60) -> DataFrame:
    cpu = events(spark, data_dir).filter(F.col("service") == F.lit(service))
    return ev.check_threshold(cpu, window_seconds, warning, critical)


WINDOW_THRESHOLD_ALERTS_SQL = """
SELECT host, time_bucket(INTERVAL 1 HOUR, time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, time) + INTERVAL 1 HOUR AS window_end, avg(metric) AS metric,
       CASE WHEN avg(metric) > 60 THEN 'critical' ELSE 'warning' END AS state
FROM metric_events WHERE service = 'cpu/percent-user' GROUP BY 1, 2, 3 HAVING avg(metric) > 40
"""

PERCENTILE_POINTS = ["0.5", "0.95", "0.99", "1"]


def window_percentiles(spark: SparkSession, data_dir: str, service: str = "load/load/shortterm",
                       window_seconds: int = 3600) -> DataFrame:
    load_events = events(spark, data_dir).filter(F.col("service") == F.lit(service))
    return ev.window_points(load_events, window_seconds, PERCENTILE_POINTS, service)


WINDOW_PERCENTILES_SQL = """
WITH v AS (SELECT time_bucket(INTERVAL 1 HOUR, time) AS ws, metric FROM metric_events
           WHERE service = 'load/load/shortterm' AND metric IS NOT NULL),
r AS (SELECT ws, metric, row_number() OVER (PARTITION BY ws ORDER BY metric) AS rn,
             count(*) OVER (PARTITION BY ws) AS n FROM v),
p AS (SELECT * FROM (VALUES ('0.5', 50, 100), ('0.95', 95, 100), ('0.99', 99, 100), ('1', 1, 1)) t(label, num, den))
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, 'load/load/shortterm ' || p.label AS service,
       r.metric AS metric
FROM r JOIN p ON r.rn = greatest(1, (r.n * p.num + p.den - 1) // p.den)
"""


def window_percentiles_approx(spark: SparkSession, data_dir: str, service: str = "load/load/shortterm",
                              window_seconds: int = 3600) -> DataFrame:
    load_events = events(spark, data_dir).filter(F.col("service") == F.lit(service))
    return ev.window_points_approx(load_events, window_seconds, PERCENTILE_POINTS, service)


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir).filter((F.col("state") == "expired") & ev.service_matches(RIEMANN))


def throttle_alerts(spark: SparkSession, data_dir: str, n: int = 1, interval_seconds: int = 600) -> DataFrame:
    return ev.throttle(_alerts(spark, data_dir), n, interval_seconds)


_ALERT_RANK = """
SELECT *, time_bucket(INTERVAL {secs} SECOND, time) AS bucket_start,
       row_number() OVER (PARTITION BY host, service, time_bucket(INTERVAL {secs} SECOND, time)
                          ORDER BY time NULLS FIRST, metric NULLS FIRST, state NULLS FIRST,
                                   description NULLS FIRST, ttl NULLS FIRST) AS rn
FROM metric_events WHERE state = 'expired' AND regexp_matches(service, '^riemann')
"""

THROTTLE_ALERTS_SQL = f"""
SELECT time, host, service, state, metric, tags, description, ttl FROM ({_ALERT_RANK.format(secs=600)}) WHERE rn <= 1
"""


def rollup_alerts(spark: SparkSession, data_dir: str, n: int = 5, interval_seconds: int = 3600) -> DataFrame:
    return ev.rollup(_alerts(spark, data_dir), n, interval_seconds)


ROLLUP_ALERTS_SQL = f"""
WITH r AS ({_ALERT_RANK.format(secs=3600)})
SELECT host, service, bucket_start, 'event' AS kind, CAST(1 AS BIGINT) AS n_events, [time] AS times FROM r WHERE rn <= 5
UNION ALL
SELECT host, service, bucket_start, 'digest', count(*), list(time ORDER BY time) FROM r WHERE rn > 5
GROUP BY host, service, bucket_start
"""


# ---------------------------------------------------------------- storage

def retention_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    series = events(spark, data_dir).select("service").distinct()
    return ev.assign_retention(series, RETENTION_POLICIES)


RETENTION_TIERS_SQL = """
WITH s AS (SELECT DISTINCT service FROM metric_events)
SELECT service AS series, 'carbon' AS policy, CAST(60 AS BIGINT) AS precision_s, CAST(7776000 AS BIGINT) AS retention_s
FROM s WHERE regexp_matches(service, '^carbon\\.')
UNION ALL
SELECT service, 'default', t.p, t.r FROM s, (VALUES (1, 86400), (10, 604800), (60, 2592000), (600, 63072000)) t(p, r)
WHERE NOT regexp_matches(service, '^carbon\\.')
"""


def downsample_tiers(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """All four tiers from raw values; written partitioned by tier and day."""
    tiers = ev.downsample(events(spark, data_dir), DOWNSAMPLE_TIERS, as_of)
    return files.stored(tiers.withColumn("day", F.to_date("bucket_start")), out_dir or work_dir(spark, "downsampled"),
                        ["precision_s", "day"]).drop("day")


DOWNSAMPLE_TIERS_SQL = """
WITH t(p, r) AS (VALUES (1, 86400), (10, 604800), (60, 2592000), (600, 63072000))
SELECT host, service, CAST(t.p AS BIGINT) AS precision_s,
       make_timestamp(CAST(floor(epoch_us(time) / (t.p * 1000000)) AS BIGINT) * t.p * 1000000) AS bucket_start,
       sum(metric) / count(*) AS metric, sum(metric) AS sum, count(*) AS n
FROM metric_events, t WHERE metric IS NOT NULL
GROUP BY host, service, t.p, t.r, 4
HAVING bucket_start >= TIMESTAMP '2026-03-09 00:00:00' - to_seconds(t.r)
"""


def rewrite_services(spark: SparkSession, data_dir: str) -> DataFrame:
    services = events(spark, data_dir).select("service").distinct()
    return services.select("service", rewrite(F.col("service")).alias("renamed"))


_RENAME = """CASE
  WHEN regexp_matches(service, '^load/load/(.*)$') THEN regexp_replace(service, '^load/load/(.*)$', 'load \\1')
  WHEN regexp_matches(service, '^swap/percent-(.*)$') THEN regexp_replace(service, '^swap/percent-(.*)$', 'swap \\1')
  WHEN regexp_matches(service, '^memory/percent-(.*)$') THEN regexp_replace(service, '^memory/percent-(.*)$', 'memory \\1')
  WHEN regexp_matches(service, '^processes/ps_state-(.*)$') THEN regexp_replace(service, '^processes/ps_state-(.*)$', 'processes \\1')
  WHEN regexp_matches(service, '^cpu/percent-(.*)$') THEN regexp_replace(service, '^cpu/percent-(.*)$', 'cpu \\1')
  WHEN regexp_matches(service, '^df-(.*)/(df_complex|percent_bytes)-(.*)$')
    THEN regexp_replace(service, '^df-(.*)/(df_complex|percent_bytes)-(.*)$', 'df \\1 \\2 \\3')
  WHEN regexp_matches(service, '^interface-(.*)/if_(errors|packets|octets)/(tx|rx)$')
    THEN regexp_replace(service, '^interface-(.*)/if_(errors|packets|octets)/(tx|rx)$', 'nic \\1 \\3 \\2')
  ELSE service END"""

REWRITE_SERVICES_SQL = f"SELECT DISTINCT service, {_RENAME} AS renamed FROM metric_events"


def extract_process_names(spark: SparkSession, data_dir: str) -> DataFrame:
    services = events(spark, data_dir).select("service").distinct()
    return services.select("service", process_name(F.col("service")).alias("process")).filter(
        F.col("process").isNotNull())


EXTRACT_PROCESS_NAMES_SQL = """
SELECT DISTINCT service,
       CASE WHEN regexp_matches(service, '^processes-(.*)/ps_count$')
            THEN regexp_extract(service, '^processes-(.*)/ps_count$', 1)
            ELSE regexp_extract(service, '^processes-(.*)/ps_count/processes$', 1) END AS process
FROM metric_events WHERE regexp_matches(service, '^processes-(.*)/ps_count$')
   OR regexp_matches(service, '^processes-(.*)/ps_count/processes$')
"""


def metric_series_paths(spark: SparkSession, data_dir: str, prefix: str = PATH_PREFIX) -> DataFrame:
    pairs = events(spark, data_dir).select("host", "service").distinct()
    return pairs.withColumn("path", series_path(prefix, F.col("host"), F.col("service")))


def _path_sql(service: str) -> str:
    return (f"'productiona.hosts.' || array_to_string(list_reverse(string_split(host, '.')), '.') || '.' || "
            f"array_to_string(string_split(regexp_replace({service}, ' 0\\.([0-9]+)$', ' \\1'), ' '), '.')")


METRIC_SERIES_PATHS_SQL = f"SELECT host, service, {_path_sql('service')} AS path FROM (SELECT DISTINCT host, service FROM metric_events)"


def graphite_storage_feed(spark: SparkSession, data_dir: str, prefix: str = PATH_PREFIX,
                          out_dir: str | None = None) -> DataFrame:
    """(path, metric, epoch_s) of collectd and riemann readings; collectd names are
    renamed first.  Written partitioned by day."""
    collectd = ev.has_tag("collectd")
    feed = (events(spark, data_dir)
            .filter((collectd | ev.service_matches(RIEMANN)) & F.col("metric").isNotNull())
            .withColumn("_name", F.when(collectd, rewrite(F.col("service"))).otherwise(F.col("service")))
            .select(series_path(prefix, F.col("host"), F.col("_name")).alias("path"), "metric",
                    F.floor(epoch_micros("time") / F.lit(1_000_000)).cast("bigint").alias("epoch_s"),
                    F.to_date("time").alias("day")))
    return files.stored(feed, out_dir or work_dir(spark, "graphite_feed"), ["day"]).drop("day")


GRAPHITE_STORAGE_FEED_SQL = f"""
SELECT {_path_sql('renamed')} AS path, metric, CAST(floor(epoch_us(time) / 1000000) AS BIGINT) AS epoch_s
FROM (SELECT *, CASE WHEN {_COLLECTD} THEN {_RENAME} ELSE service END AS renamed FROM metric_events
      WHERE ({_COLLECTD} OR coalesce(regexp_matches(service, '^riemann'), false)) AND metric IS NOT NULL)
"""


# ---------------------------------------------------------------- host context

def _latest_by_service(events_df: DataFrame, services: list[str]) -> DataFrame:
    """One row per host with the latest metric of each listed service (null when absent)."""
    aggs = [F.max(F.when(F.col("service") == s, F.struct("time", "metric"))).getField("metric").alias(s)
            for s in services]
    return events_df.groupBy("host").agg(*aggs)


def disk_usage(latest: DataFrame) -> DataFrame:
    used, free, reserved = F.col(DISK_USED), F.col(DISK_FREE), F.col(DISK_RESERVED)
    return latest.withColumns({
        "used_gb": F.round(used / F.lit(GIB), 2),
        "total_gb": F.round((used + free + reserved) / F.lit(GIB), 2),
    })


def disk_usage_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    disk = [DISK_USED, DISK_FREE, DISK_RESERVED]
    latest = _latest_by_service(events(spark, data_dir).filter(F.col("service").isin(disk)), disk)
    return disk_usage(latest).select("host", "used_gb", "total_gb")


def _latest_sql(services: list[str], where: str = "true") -> str:
    cols = ",\n  ".join(
        f"arg_max_null(metric, struct_pack(t := time, k := metric IS NOT NULL, m := metric)) FILTER (WHERE service = '{s}') AS \"{s}\""
        for s in services)
    return f"SELECT host,\n  {cols}\nFROM metric_events WHERE {where} GROUP BY host"


_DISK = ["df-root/df_complex-used", "df-root/df_complex-free", "df-root/df_complex-reserved"]

DISK_USAGE_GB_SQL = f"""
SELECT host, round("df-root/df_complex-used" / 1073741824.0, 2) AS used_gb,
       round(("df-root/df_complex-used" + "df-root/df_complex-free" + "df-root/df_complex-reserved") / 1073741824.0, 2) AS total_gb
FROM ({_latest_sql(_DISK, "service IN ('df-root/df_complex-used', 'df-root/df_complex-free', 'df-root/df_complex-reserved')")})
"""


def disk_share_of_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest used, free and reserved bytes per host as percentages of their sum;
    a host needs all three readings and a positive total."""
    disk = [DISK_USED, DISK_FREE, DISK_RESERVED]
    latest = _latest_by_service(events(spark, data_dir).filter(F.col("service").isin(disk)), disk)
    total = F.col(DISK_USED) + F.col(DISK_FREE) + F.col(DISK_RESERVED)
    complete = latest.filter(total.isNotNull() & (total > 0)).withColumn("_total", total)
    cells = F.array(*[F.struct(F.lit(s).alias("service"), F.col(s).alias("metric")) for s in disk])
    return (complete.select("host", "_total", F.explode(cells).alias("_c"))
            .select("host", "_c.service", "_c.metric", (F.col("_c.metric") / F.col("_total") * 100).alias("percent")))


DISK_SHARE_OF_HOST_SQL = f"""
WITH l AS ({_latest_sql(_DISK, "service IN ('df-root/df_complex-used', 'df-root/df_complex-free', 'df-root/df_complex-reserved')")}),
c AS (SELECT *, "df-root/df_complex-used" + "df-root/df_complex-free" + "df-root/df_complex-reserved" AS total FROM l
      WHERE total IS NOT NULL AND total > 0)
SELECT host, s.service, s.metric, s.metric / total * 100 AS percent FROM c,
  (SELECT unnest([struct_pack(service := 'df-root/df_complex-used', metric := c."df-root/df_complex-used"),
                  struct_pack(service := 'df-root/df_complex-free', metric := c."df-root/df_complex-free"),
                  struct_pack(service := 'df-root/df_complex-reserved', metric := c."df-root/df_complex-reserved")], recursive := true)) s
"""


CONTEXT = [CPU_SYSTEM, CPU_USER, MEMORY_USED, DISK_PERCENT]


def host_context_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per host: CPU, memory and disk percent and disk GiB from the latest
    readings at the end of the data, in one grouped pass over all events."""
    services = CONTEXT + [DISK_USED, DISK_FREE, DISK_RESERVED]
    latest = disk_usage(_latest_by_service(events(spark, data_dir), services))
    return latest.select("host", (F.col(CPU_SYSTEM) + F.col(CPU_USER)).alias("cpu_pct"),
                         F.col(MEMORY_USED).alias("memory_pct"), F.col(DISK_PERCENT).alias("disk_pct"),
                         "used_gb", "total_gb")


_CTX_ALL = ["cpu/percent-system", "cpu/percent-user", "memory/percent-used", "df-root/percent_bytes-used"] + _DISK

HOST_CONTEXT_REPORT_SQL = f"""
SELECT host, "cpu/percent-system" + "cpu/percent-user" AS cpu_pct, "memory/percent-used" AS memory_pct,
       "df-root/percent_bytes-used" AS disk_pct, round("df-root/df_complex-used" / 1073741824.0, 2) AS used_gb,
       round(("df-root/df_complex-used" + "df-root/df_complex-free" + "df-root/df_complex-reserved") / 1073741824.0, 2) AS total_gb
FROM ({_latest_sql(_CTX_ALL)})
"""


def critical_alerts(events_df: DataFrame) -> DataFrame:
    return events_df.filter(F.col("state") == F.lit("critical"))


def readings_at(instants: DataFrame, readings: DataFrame, services: list[str], bucket_seconds: int = 600) -> DataFrame:
    """One row per distinct (host, time) of ``instants`` with each service's latest metric at
    or before that time (an as-of lookup per service, then one pivot per instant)."""
    probes = instants.select("host", "time").distinct()
    expanded = probes.select("host", "time", F.explode(F.array(*[F.lit(s) for s in services])).alias("service"))
    found = asof_latest(expanded, readings.filter(F.col("service").isin(services)), ["host", "service"],
                        "time", "time", "metric", bucket_seconds)
    return found.groupBy("host", "time").agg(*[
        F.max(F.when(F.col("service") == s, F.struct(F.lit(1).alias("k"), F.col("metric").alias("m"))))
        .getField("m").alias(s) for s in services])


def with_host_context(alerts: DataFrame, readings: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Each alert with the host's latest CPU, memory and disk readings at or before its time."""
    return alerts.join(readings_at(alerts, readings, CONTEXT, bucket_seconds), ["host", "time"], "left").select(
        "time", "host", "service", "metric", (F.col(CPU_SYSTEM) + F.col(CPU_USER)).alias("cpu_pct"),
        F.col(MEMORY_USED).alias("memory_pct"), F.col(DISK_PERCENT).alias("disk_pct"))


def alert_host_context(spark: SparkSession, data_dir: str, bucket_seconds: int = 600) -> DataFrame:
    all_events = events(spark, data_dir)
    return with_host_context(critical_alerts(all_events), all_events, bucket_seconds)


def asof_sql(service: str, probe: str = "a") -> str:
    return (f"(SELECT arg_max_null(r.metric, struct_pack(t := r.time, k := r.metric IS NOT NULL, m := r.metric)) FROM metric_events r "
            f"WHERE r.host = {probe}.host AND r.service = '{service}' AND r.time <= {probe}.time)")


ALERT_HOST_CONTEXT_SQL = f"""
SELECT a.time, a.host, a.service, a.metric,
       {asof_sql('cpu/percent-system')} + {asof_sql('cpu/percent-user')} AS cpu_pct,
       {asof_sql('memory/percent-used')} AS memory_pct, {asof_sql('df-root/percent_bytes-used')} AS disk_pct
FROM metric_events a WHERE a.state = 'critical'
"""


def decimal_text(c):
    """A double as plain decimal text with all its digits and no exponent, empty when null."""
    text = c.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    point = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int") + 1     # digits before the decimal point
    moved = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= F.length(digits), F.rpad(digits, point, "0"))
             .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))))
    return F.coalesce(F.when(text.rlike("[0-9]E"), F.concat(sign, moved)).otherwise(F.regexp_replace(text, r"\.0$", "")), F.lit(""))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject, tag line and body of a notification for each critical event."""
    alerts = critical_alerts(events(spark, data_dir))
    tags_text = F.concat(F.lit("["), F.array_join(F.coalesce("tags", F.array().cast("array<string>")), ", "), F.lit("]"))
    subject = F.format_string("Service %s is in state %s on host %s", "service", "state", "host")
    metric_text = decimal_text(F.col("metric"))
    body = F.concat_ws(
        "\n", F.lit("Monitoring notification"), F.concat(F.lit("Time: "), F.col("time").cast("string")),
        F.concat(F.lit("Host: "), "host"), F.concat(F.lit("Service: "), "service"),
        F.concat(F.lit("State: "), F.coalesce("state", F.lit(""))), F.concat(F.lit("Metric: "), metric_text),
        F.concat(F.lit("Tags: "), tags_text), F.concat(F.lit("Description: "), F.coalesce("description", F.lit(""))),
        F.lit("-- sent by the monitoring router"))
    return alerts.select("time", "host", "service", subject.alias("subject"), tags_text.alias("tags_text"),
                         metric_text.alias("metric_text"), body.alias("body"))


# Resource groups whose readings are parts of one whole: CPU states, memory and
# swap use, and root-disk bytes.
RESOURCE_GROUP = r"^(cpu|memory|swap)/percent-|^(df-root)/df_complex-"


def host_resource_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's latest reading of every part of a resource (CPU states, memory,
    swap, root disk) as a percentage of the resource's total over its latest
    non-null parts.  A null reading, or a total that is not positive, gives a null
    percentage.  The window runs over one host's latest readings of one resource."""
    parts = events(spark, data_dir).filter(F.col("service").rlike(RESOURCE_GROUP))
    latest = ev.latest_reading(parts).withColumn(
        "resource", F.coalesce(F.nullif(F.regexp_extract("service", RESOURCE_GROUP, 1), F.lit("")),
                               F.regexp_extract("service", RESOURCE_GROUP, 2)))
    total = F.sum("metric").over(Window.partitionBy("host", "resource"))
    return latest.withColumn("_total", total).select(
        "host", "resource", "service", "metric",
        F.when(F.col("_total") > 0, F.col("metric") / F.col("_total") * 100).alias("percent"))


HOST_RESOURCE_SHARES_SQL = """
WITH l AS (
  SELECT host, service,
         arg_max_null(metric, struct_pack(t := time, k := metric IS NOT NULL, m := metric)) AS metric
  FROM metric_events WHERE regexp_matches(service, '^(cpu|memory|swap)/percent-|^(df-root)/df_complex-')
  GROUP BY host, service),
r AS (SELECT *, CASE WHEN regexp_matches(service, '^(cpu|memory|swap)/percent-')
                     THEN regexp_extract(service, '^(cpu|memory|swap)/percent-', 1) ELSE 'df-root' END AS resource FROM l)
SELECT host, resource, service, metric,
       CASE WHEN sum(metric) OVER (PARTITION BY host, resource) > 0
            THEN metric / sum(metric) OVER (PARTITION BY host, resource) * 100 END AS percent
FROM r
"""


def percent_of_total(latest: DataFrame) -> DataFrame:
    """``latest`` (one row per host and service) with each reading as a percentage of its
    resource's total on the host.  Null for the whole resource when a reading is null, the
    total is not positive, or one of the three root-disk readings is missing."""
    disk = F.col("service").isin(DISK_USED, DISK_FREE, DISK_RESERVED)
    resource = F.when(disk, "disk").otherwise(F.split_part("service", F.lit("/"), F.lit(1)))
    whole = Window.partitionBy("host", resource)
    total = F.sum("metric").over(whole)
    complete = (F.count("metric").over(whole) == F.count("*").over(whole)) & (~disk | (F.count("*").over(whole) == 3))
    return latest.withColumn("percent", F.when(complete & (total > 0), F.col("metric") / total * 100))


def is_resource_part() -> Column:
    """True for readings that are parts of one whole: CPU states, memory, swap and root-disk bytes."""
    return F.col("service").rlike(r"^(cpu|memory|swap)/percent-") | F.col("service").isin(DISK_USED, DISK_FREE, DISK_RESERVED)


PERCENT_OF_TOTAL_SQL = """
WITH l AS (
  SELECT host, service, time, metric, CASE WHEN service LIKE 'df-%' THEN 'disk' ELSE split_part(service, '/', 1) END AS resource
  FROM (SELECT *, row_number() OVER (PARTITION BY host, service ORDER BY time DESC, metric DESC NULLS LAST) AS k
        FROM metric_events WHERE regexp_matches(service, '^(cpu|memory|swap)/percent-')
           OR service IN ('df-root/df_complex-used', 'df-root/df_complex-free', 'df-root/df_complex-reserved')) WHERE k = 1),
t AS (SELECT host, resource, sum(metric) AS total FROM l GROUP BY host, resource
      HAVING count(metric) = count(*) AND sum(metric) > 0 AND (resource <> 'disk' OR count(*) = 3))
SELECT l.host, l.service, l.time, l.metric, l.metric / t.total * 100 AS percent FROM l LEFT JOIN t USING (host, resource)
"""
