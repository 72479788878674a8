"""Monitoring event operators (batch form).

An event has ``time, host, service, state, metric, tags, description, ttl``; a
series is (host, service).  Stream forms of the stateful ones live in
``quarry.streaming``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.parsing import bucket_index, bucket_start, epoch_micros, from_epoch_micros
from quarry.operators.ranking import values_at_ranks
from quarry.operators.series import DEFAULT_BUCKET_SECONDS, next_time_in_series, previous_in_series

EVENT_COLUMNS = ["time", "host", "service", "state", "metric", "tags", "description", "ttl"]
SERIES = ["host", "service"]
NOTIFICATION = "notification"
DEFAULT_TTL = 60.0


def has_tag(tag: str) -> Column:
    """True when tags contain ``tag`` exactly; null tags contain nothing."""
    return F.coalesce(F.array_contains("tags", tag), F.lit(False))


def is_notification() -> Column:
    return has_tag(NOTIFICATION)


def service_matches(pattern: str) -> Column:
    return F.coalesce(F.col("service").rlike(pattern), F.lit(False))


EVENT_ORDER = ["time", "state", "metric", "description", "tags", "ttl"]


def event_order() -> list[Column]:
    """Order of events within a series: time, state, metric, description, then the
    remaining columns as tie-breakers, nulls first."""
    return [F.col(c).asc_nulls_first() for c in EVENT_ORDER]


def _event_struct() -> Column:
    # Field order follows event_order(), so the struct's maximum is the last event.
    return F.struct(*[F.col(c) for c in ("time", "state", "metric", "description", "tags", "ttl")])


def with_default_ttl(events: DataFrame, ttl: float = DEFAULT_TTL) -> DataFrame:
    """Fill a missing time-to-live with ``ttl`` seconds."""
    return events.withColumn("ttl", F.coalesce(F.col("ttl"), F.lit(float(ttl))))


def select_events(events: DataFrame, tag: str | None = None, without: str | None = None,
                  service: str | None = None) -> DataFrame:
    """Keep events carrying ``tag``, not carrying ``without``, whose service matches ``service``."""
    cond = F.lit(True)
    if tag:
        cond = cond & has_tag(tag)
    if without:
        cond = cond & ~has_tag(without)
    if service:
        cond = cond & service_matches(service)
    return events.filter(cond)


def route(events: DataFrame, routes: Mapping[str, Column], alias: str = "route") -> DataFrame:
    """One row per (event, route whose predicate holds)."""
    names = F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in routes.items()])
    return events.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias(alias), *events.columns)


def merge_sites(streams: Mapping[str, DataFrame], forward: Column, alias: str = "site") -> DataFrame:
    """Union of each site's forwarded events, tagged with the site name."""
    merged = None
    for name, df in streams.items():
        part = df.filter(F.coalesce(forward, F.lit(False))).select(F.lit(name).alias(alias), *df.columns)
        merged = part if merged is None else merged.unionByName(part)
    return merged


def latest(events: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The last event of each series in event order (a partially aggregated maximum)."""
    last = events.groupBy(*keys).agg(F.max(_event_struct()).alias("_e"))
    return last.select(*[F.col(f"_e.{c}").alias(c) if c not in keys else F.col(c) for c in EVENT_COLUMNS])


def latest_reading(events: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Latest (time, metric) per key: by time, ties to the larger metric."""
    return events.groupBy(*keys).agg(F.max(F.struct("time", "metric")).getField("metric").alias("metric"))


def classify(events: DataFrame, warning: float, critical: float) -> DataFrame:
    """state: critical above ``critical``, warning above ``warning``, else ok; null metric, null state."""
    m = F.col("metric")
    state = F.when(m > critical, "critical").when(m > warning, "warning").when(m.isNotNull(), "ok")
    return events.withColumn("state", state)


def classify_min(events: DataFrame, warning: float, failure: float) -> DataFrame:
    """state: failure below ``failure``, warning below ``warning``, else ok; null metric, null state."""
    m = F.col("metric")
    state = F.when(m < failure, "failure").when(m < warning, "warning").when(m.isNotNull(), "ok")
    return events.withColumn("state", state)


BAD_STATES = ["warning", "critical", "failure", "expired"]
HEALTHY_STATES = ["ok", "okay"]


def _joined(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join the pieces (see :func:`incidents`) that lie between two healthy moments of the same ``keys``.

    A healthy moment that directly follows another one ends nothing and is left out."""
    in_order = Window.partitionBy(*keys).orderBy("time")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.withColumn("_since", F.max("ended_at").over(earlier)).withColumn("_last", F.lag("ended_at").over(in_order))
            .filter((F.col("bad_moments") > 0) | F.col("_last").isNull()).groupBy(*keys, "_since")
            .agg(F.min("time").alias("time"), F.max("ended_at").alias("ended_at"), F.sum("bad_moments").alias("bad_moments"),
                 *[F.max(name).alias(name) for name in BAD_STATES]))


def incidents(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per incident of a series: from its first bad moment to the next healthy one.

    A moment is a time at which the series has events; it is bad when any of them is.
    A piece is a run of bad moments with the healthy moment that ends it, or only one of the two.
    Moments are joined to pieces within time buckets, from one shuffle of the events.  Only
    the first and last piece of a bucket can go on in another one, so only these are joined again
    over the series, and no window holds a whole series.

    The bad states of a piece are columns with the state's name or null.  Spark groups text
    columns by sorting, in the order that the windows need, and keeps no hash maps for them."""
    state = F.lower("state")
    moments = (events.filter(state.isin(BAD_STATES + HEALTHY_STATES)).dropna(subset=[*SERIES, "time"])
               .select(*SERIES, bucket_index("time", bucket_seconds).alias("_b"), "time", state.alias("_state"))
               .repartition(*SERIES, "_b").groupBy(*SERIES, "_b", "time")
               .agg(*[F.max(F.when(F.col("_state") == name, name)).alias(name) for name in BAD_STATES]))
    bad = F.coalesce(*BAD_STATES).isNotNull()
    pieces = _joined(moments.withColumn("ended_at", F.when(~bad, F.col("time"))).withColumn("bad_moments", bad.cast("bigint")), [*SERIES, "_b"])
    inside = F.col("_since").isNotNull() & F.col("ended_at").isNotNull()
    whole = pieces.filter(inside).drop("_b").unionByName(_joined(pieces.filter(~inside), SERIES))
    return (whole.filter(F.col("bad_moments") > 0)
            .select(*SERIES, F.col("time").alias("started_at"), "ended_at",
                    ((epoch_micros("ended_at") - epoch_micros("time")) / F.lit(1_000_000)).alias("duration_s"),
                    "bad_moments", F.array_compact(F.array(*sorted(BAD_STATES))).alias("states")))


def state_changes(events: DataFrame, initial: str = "ok",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Events whose state differs from the previous event of the series (the first
    compares with ``initial``).  Null equals only null.  Identical rows follow each other,
    so a repeat never differs from the row before it and they count as one event."""
    with_prev = previous_in_series(events.select(*EVENT_COLUMNS), SERIES, "time", EVENT_ORDER,
                                   F.struct(F.col("state").alias("s")), "_prev", bucket_seconds)
    prev_state = F.when(F.col("_prev").isNull(), F.lit(initial)).otherwise(F.col("_prev.s"))
    return with_prev.filter(~F.col("state").eqNullSafe(prev_state)).select(*EVENT_COLUMNS)


def add_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a (fractional) number of seconds, to the microsecond."""
    return from_epoch_micros(epoch_micros(ts) + F.round(seconds * F.lit(1_000_000)).cast("bigint"))


def expirations(events: DataFrame, as_of: dt.datetime, default_ttl: float = DEFAULT_TTL,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """An ``expired`` event at ``t + ttl`` for every event after which its series stays
    silent past its ttl: the next strictly later event comes after ``t + ttl``, or
    there is none and ``as_of`` is after it.  Events sharing a time collapse to the
    last in event order."""
    ev = with_default_ttl(events, default_ttl)
    collapsed = ev.groupBy(*SERIES, "time").agg(
        F.max(F.struct("state", "metric", "description", "tags", "ttl")).alias("_e"))
    nxt = next_time_in_series(collapsed, SERIES, "time", "_next", bucket_seconds)
    due = add_seconds(F.col("time"), F.col("_e.ttl"))
    fired = nxt.withColumn("_due", due).filter(
        F.when(F.col("_next").isNotNull(), F.col("_next") > F.col("_due"))
        .otherwise(F.lit(as_of).cast("timestamp_ntz") > F.col("_due")))
    return fired.select(F.col("_due").alias("time"), "host", "service", F.lit("expired").alias("state"),
                        F.col("_e.metric").alias("metric"), F.col("_e.tags").alias("tags"),
                        F.col("_e.description").alias("description"))


def check_threshold(events: DataFrame, window_seconds: int, warning: float, critical: float,
                    keys: Sequence[str] = ("host",), fold=F.avg) -> DataFrame:
    """Fold ``metric`` per key and epoch-aligned tumbling window; keep windows above
    ``warning`` labelled warning or critical (no ``ok`` rows)."""
    w = F.window("time", f"{window_seconds} seconds")
    folded = events.groupBy(*keys, w.alias("_w")).agg(fold("metric").alias("metric"))
    return (folded.filter(F.col("metric") > warning)
            .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "metric", F.when(F.col("metric") > critical, "critical").otherwise("warning").alias("state")))


def _rank_for(p: str, n: Column) -> Column:
    """Smallest integer >= p*n for decimal text p, in exact integer arithmetic."""
    whole, _, frac = p.partition(".")
    den = 10 ** len(frac)
    num = int(whole or "0") * den + int(frac or "0")
    return F.greatest(F.lit(1), ((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")).cast("bigint")


def window_points(events: DataFrame, window_seconds: int, points: Sequence[str],
                  label_prefix: str) -> DataFrame:
    """Per tumbling window, for each point p the smallest observed value v with at
    least p*n values <= v (n non-null values, repeats counted), i.e. the value at
    rank ceil(p*n).

    Exact and distributed: equal values are counted first and the ranks are found over
    those counts, so neither a busy window nor a frequent value fills one task."""
    vals = events.select(bucket_start("time", window_seconds).alias("window_start"), "metric")
    ranks = [(f"{label_prefix} {p}", _rank_for(p, F.col("_n"))) for p in points]
    picked = values_at_ranks(vals, ["window_start"], "metric", ranks)
    end = from_epoch_micros(epoch_micros("window_start") + F.lit(window_seconds * 1_000_000))
    return picked.select("window_start", end.alias("window_end"), F.col("label").alias("service"), "metric")


def window_points_approx(events: DataFrame, window_seconds: int, points: Sequence[str], label_prefix: str,
                         accuracy: int = 1000) -> DataFrame:
    """The same points from a mergeable quantile sketch (rank error <= n/accuracy);
    the point 1 is the exact maximum.  Memory per window is bounded by the sketch."""
    vals = (events.filter(F.col("metric").isNotNull())
            .withColumn("window_start", bucket_start("time", window_seconds)))
    inner = [p for p in points if float(p) < 1.0]
    aggs = [F.max("metric").alias("_max")]
    if inner:
        aggs.append(F.percentile_approx("metric", [float(p) for p in inner], accuracy).alias("_q"))
    folded = vals.groupBy("window_start").agg(*aggs)
    cells = []
    for p in points:
        v = F.col("_max") if float(p) >= 1.0 else F.col("_q")[inner.index(p)]
        cells.append(F.struct(F.lit(f"{label_prefix} {p}").alias("service"), v.alias("metric")))
    end = from_epoch_micros(epoch_micros("window_start") + F.lit(window_seconds * 1_000_000))
    return folded.select("window_start", end.alias("window_end"), F.explode(F.array(*cells)).alias("_c")).select(
        "window_start", "window_end", "_c.service", "_c.metric")


def _bucket_rank(events: DataFrame, interval_seconds: int, keys: Sequence[str]) -> DataFrame:
    order = [F.col("time").asc_nulls_first(), F.col("metric").asc_nulls_first(),
             F.col("state").asc_nulls_first(), F.col("description").asc_nulls_first(), F.col("ttl").asc_nulls_first()]
    return (events.withColumn("_bucket", bucket_index("time", interval_seconds))
            .withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))))


def throttle(events: DataFrame, n: int, interval_seconds: int, keys: Sequence[str] = SERIES) -> DataFrame:
    """Pass the first ``n`` events of each key's epoch-aligned interval; drop the rest."""
    ranked = _bucket_rank(events, interval_seconds, keys)
    return ranked.filter(F.col("_rn") <= n).select(*events.columns)


def rollup(events: DataFrame, n: int, interval_seconds: int, keys: Sequence[str] = SERIES) -> DataFrame:
    """The first ``n`` events of each interval pass one by one (kind ``event``); the rest
    of the interval become one ``digest`` row with their count and times in order."""
    ranked = _bucket_rank(events, interval_seconds, keys).withColumn(
        "bucket_start", bucket_start("time", interval_seconds))
    passed = ranked.filter(F.col("_rn") <= n).select(
        *keys, "bucket_start", F.lit("event").alias("kind"), F.lit(1).cast("bigint").alias("n_events"),
        F.array("time").alias("times"))
    digest = (ranked.filter(F.col("_rn") > n).groupBy(*keys, "bucket_start")
              .agg(F.lit("digest").alias("kind"), F.count(F.lit(1)).alias("n_events"),
                   F.sort_array(F.collect_list("time")).alias("times")))
    return passed.unionByName(digest)


def retention_of(service: Column, policies: Sequence[tuple[str, str, Sequence[tuple[int, int]]]]) -> Column:
    """The tiers of the first policy whose pattern ``service`` matches, as an array of (policy,
    precision_s, retention_s); ``policies`` are (name, pattern, tiers) in order."""
    def tiers(name, pairs):
        return F.array(*[F.struct(F.lit(name).alias("policy"), F.lit(p).cast("bigint").alias("precision_s"),
                                  F.lit(r).cast("bigint").alias("retention_s")) for p, r in pairs])

    return F.coalesce(*[F.when(service.rlike(pattern), tiers(name, pairs)) for name, pattern, pairs in policies])


def assign_retention(series: DataFrame, policies: Sequence[tuple[str, str, Sequence[tuple[int, int]]]],
                     col: str = "service") -> DataFrame:
    """One row per series and storage tier, with the policy's name (see :func:`retention_of`)."""
    return series.select(F.col(col).alias("series"), F.inline(retention_of(F.col(col), policies)))


def downsample(events: DataFrame, tiers: Sequence[tuple[int, int]], as_of: dt.datetime,
               keys: Sequence[str] = SERIES) -> DataFrame:
    """Sum, count and mean of non-null metric per (series, tier, bucket) for every
    (precision_s, retention_s) tier, keeping buckets that start within the retention.

    Each event is copied into the tiers that still keep it, and one ``groupBy`` sums
    raw values for all of them: one scan, one shuffle of partial sums, and no tier is
    a mean of means.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    oldest = max(retention + precision for precision, retention in tiers)
    kept = F.array(*[F.struct(
        F.lit(precision).cast("bigint").alias("precision_s"), bucket_start("time", precision).alias("bucket_start"),
        from_epoch_micros(epoch_micros(as_of_ts) - F.lit(retention * 1_000_000)).alias("oldest")) for precision, retention in tiers])
    return (events.filter(F.col("metric").isNotNull())
            .filter(F.col("time") >= F.lit(as_of - dt.timedelta(seconds=oldest)).cast("timestamp_ntz"))
            .select(*keys, "metric", F.explode(kept).alias("_t"))
            .filter(F.col("_t.bucket_start") >= F.col("_t.oldest"))
            .groupBy(*keys, F.col("_t.precision_s").alias("precision_s"), F.col("_t.bucket_start").alias("bucket_start"))
            .agg(F.sum("metric").alias("sum"), F.count(F.lit(1)).alias("n"))
            .select(*keys, "precision_s", "bucket_start", (F.col("sum") / F.col("n")).alias("metric"), "sum", "n"))
