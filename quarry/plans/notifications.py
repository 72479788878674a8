"""Mails and chat texts for the router's process alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.parsing import bucket_start, epoch_micros, from_epoch_micros
from quarry.plans import monitoring
from quarry.session import ensure_checkpoint_dir
from quarry.streaming.jobs import alerts_batch

ALERT_ORDER = ["time", "service", "kind", "state", "metric", "description"]
DASHBOARD = "http://graphitea.example.com:3000/dashboard/script/riemann.js?host="
READINGS = [*monitoring.CONTEXT, monitoring.DISK_USED, monitoring.DISK_FREE, monitoring.DISK_RESERVED]


def notifications(alerts: DataFrame, readings: DataFrame, singles: int = 5, interval_seconds: int = 3600) -> DataFrame:
    """One row per message: each host's first ``singles`` alerts of an interval go out one by
    one, the others together at its end.  Every message carries the host's latest CPU,
    memory and disk readings at the time it is sent."""
    order = Window.partitionBy("host", "bucket_start").orderBy(*[F.col(c).asc_nulls_first() for c in ALERT_ORDER])
    messages = (alerts.withColumn("bucket_start", bucket_start("time", interval_seconds))
                .withColumn("number", F.least(F.row_number().over(order), F.lit(singles + 1)))
                .groupBy("host", "bucket_start", "number")
                .agg(F.sort_array(F.collect_list(F.struct(*ALERT_ORDER))).alias("_alerts")))
    end = from_epoch_micros(epoch_micros("bucket_start") + F.lit(interval_seconds * 1_000_000))
    messages = messages.withColumn("time", F.when(F.col("number") <= singles, F.col("_alerts")[0]["time"]).otherwise(end))
    known = monitoring.disk_usage(monitoring.readings_at(messages, readings, READINGS)).select(
        "host", "time", (F.col(monitoring.CPU_SYSTEM) + F.col(monitoring.CPU_USER)).alias("cpu_pct"),
        F.col(monitoring.MEMORY_USED).alias("memory_pct"), F.col(monitoring.DISK_PERCENT).alias("disk_pct"),
        "used_gb", "total_gb")
    return messages.join(known, ["host", "time"], "left").select(
        "host", "bucket_start", "number", F.col("time").alias("sent_at"), F.size("_alerts").cast("bigint").alias("n_events"),
        _subject().alias("subject"), _chat_text().alias("chat_text"), _body().alias("body"),
        "cpu_pct", "memory_pct", "disk_pct", "used_gb", "total_gb")


def _text(column):
    return F.coalesce(column.cast("string"), F.lit(""))


def _subject():
    listed = {c: F.array_join(F.transform("_alerts", lambda a: _text(a[c])), ", ") for c in ("service", "state")}
    return F.concat(F.lit("Service "), listed["service"], F.lit(" is in state "), listed["state"], F.lit(" on host "), "host")


def _chat_text():
    return F.array_join(F.transform("_alerts", lambda a: F.concat(
        F.lit("Service "), _text(a["service"]), F.lit(" on host "), "host", F.lit(" is in state "), _text(a["state"]),
        F.lit(".\nSee " + DASHBOARD), "host")), "\n")


def _body():
    """One line of fields per alert, then the host's readings; unknown readings are left empty."""
    alerts = F.transform("_alerts", lambda a: F.concat_ws(
        " | ", _text(a["time"]), a["kind"], _text(a["service"]), _text(a["state"]), monitoring.decimal_text(a["metric"]),
        _text(a["description"])))
    readings = [F.concat(F.lit(f"{label}: "), monitoring.decimal_text(F.col(name))) for label, name in [
        ("CPU %", "cpu_pct"), ("Memory %", "memory_pct"), ("Root disk %", "disk_pct"),
        ("Root disk used GiB", "used_gb"), ("Root disk total GiB", "total_gb")]]
    return F.concat_ws("\n", F.concat(F.lit("Alerts on host "), "host"),
                       F.lit("time | kind | service | state | metric | description"), F.array_join(alerts, "\n"), *readings)


def alert_notifications(spark: SparkSession, data_dir: str, as_of: dt.datetime = monitoring.AS_OF) -> DataFrame:
    """Messages for every process alert in the event log up to ``as_of``."""
    events = monitoring.events(spark, data_dir)
    ensure_checkpoint_dir(spark)
    # The alerts, few beside the events, are needed twice: for the messages and for the times to look up.
    return notifications(alerts_batch(events, as_of).checkpoint(), events.select("host", "service", "time", "metric"))


_RENAME_ALERT = """CASE WHEN regexp_matches(service, '^processes-(.*)/ps_count$')
     THEN regexp_replace(service, '^processes-(.*)/ps_count$', '\\1')
     WHEN regexp_matches(service, '^processes-(.*)/ps_count/processes$')
     THEN regexp_replace(service, '^processes-(.*)/ps_count/processes$', '\\1') ELSE service END"""

PROCESS_ALERTS_SQL = f"""
WITH ch AS ({monitoring.state_changes_sql(
    "coalesce(list_contains(tags, 'collectd'), false) AND coalesce(list_contains(tags, 'notification'), false)")}),
ex AS ({monitoring.expirations_sql(
    "NOT coalesce(list_contains(tags, 'notification'), false) "
    "AND coalesce(regexp_matches(service, '^processes-.+/ps_count/processes'), false)",
    "TIMESTAMP '2026-03-09 00:00:00'")})
SELECT 'change' AS kind, time, host, {_RENAME_ALERT} AS service, state, metric, description FROM ch
UNION ALL
SELECT 'expired', time, host, {_RENAME_ALERT}, state, metric, description FROM ex
WHERE time <= (SELECT max(time) FROM metric_events)
"""

# All columns but the mail text.
ALERT_NOTIFICATIONS_SQL = f"""
WITH p AS ({PROCESS_ALERTS_SQL}),
r AS (SELECT *, time_bucket(INTERVAL 1 HOUR, time) AS bucket_start, row_number() OVER (
        PARTITION BY host, time_bucket(INTERVAL 1 HOUR, time) ORDER BY time, service NULLS FIRST, kind,
        state NULLS FIRST, metric NULLS FIRST, description NULLS FIRST) AS k FROM p),
a AS (SELECT host, bucket_start, CAST(least(k, 6) AS INTEGER) AS number,
             CASE WHEN max(k) <= 5 THEN min(time) ELSE bucket_start + INTERVAL 1 HOUR END AS time, count(*) AS n_events,
             'Service ' || string_agg(service, ', ' ORDER BY k) || ' is in state '
               || string_agg(coalesce(state, ''), ', ' ORDER BY k) || ' on host ' || host AS subject,
             string_agg('Service ' || service || ' on host ' || host || ' is in state ' || coalesce(state, '') || '.' || chr(10)
               || 'See {DASHBOARD}' || host, chr(10) ORDER BY k) AS chat_text
      FROM r GROUP BY host, bucket_start, least(k, 6)),
c AS (SELECT *, {monitoring.asof_sql('df-root/df_complex-used')} AS used, {monitoring.asof_sql('df-root/df_complex-free')} AS free,
             {monitoring.asof_sql('df-root/df_complex-reserved')} AS reserved FROM a)
SELECT host, bucket_start, number, time AS sent_at, n_events, subject, chat_text,
       {monitoring.asof_sql('cpu/percent-system', 'c')} + {monitoring.asof_sql('cpu/percent-user', 'c')} AS cpu_pct,
       {monitoring.asof_sql('memory/percent-used', 'c')} AS memory_pct,
       {monitoring.asof_sql('df-root/percent_bytes-used', 'c')} AS disk_pct,
       round(used / 1073741824.0, 2) AS used_gb, round((used + free + reserved) / 1073741824.0, 2) AS total_gb
FROM c
"""
