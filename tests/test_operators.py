"""Operators against brute-force Python on small inputs built here, including
nulls, repeated rows and repeated keys.  Bucketed and partitioned operators must
give the same answer whatever the bucket width or partition count."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import events as ev
from quarry.operators import ranking
from quarry.operators.series import next_time_in_series

T0 = dt.datetime(2026, 3, 2)
EVENT_DDL = ("time timestamp_ntz, host string, service string, state string, metric double, "
             "tags array<string>, description string, ttl double")


def _events(seed=7, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        t = T0 + dt.timedelta(seconds=rnd.choice([0, 1, 59, 60, 61, 3599, 3600, 3601]) + rnd.randrange(0, 4) * 3600)
        rows.append((t, rnd.choice(["h1", "h2"]), rnd.choice(["s1", "s2"]), rnd.choice(["ok", "OK", "critical", None]),
                     rnd.choice([None, 1.0, 2.0, 50.0]), rnd.choice([None, [], ["collectd"], ["notification"]]),
                     rnd.choice([None, "d"]), rnd.choice([None, 30.0, 90.0, 4000.0])))
    rows += rows[:20]  # exact repeats
    return rows


def _key(v):
    return (v is not None, v if v is not None else 0) if not isinstance(v, list) else (True, v)


def _order(row):
    t, h, s, st, m, tags, d, ttl = row
    return (t, _key(st), _key(m), _key(d), _key(tags), _key(ttl))


@pytest.mark.parametrize("bucket", [1, 60, 3600, 86400])
def test_state_changes_any_bucket(spark, bucket):
    rows = _events()
    got = ev.state_changes(spark.createDataFrame(rows, EVENT_DDL), bucket_seconds=bucket).collect()
    want = []
    for key in {(r[1], r[2]) for r in rows}:
        series = sorted({r for r in map(tuple, [tuple(x if not isinstance(x, list) else tuple(x) for x in r) for r in rows])
                         if (r[1], r[2]) == key}, key=lambda r: _order(tuple(list(x) if isinstance(x, tuple) else x for x in r)))
        prev = "ok"
        for r in series:
            if r[3] != prev:
                want.append(r)
            prev = r[3]
    norm = lambda r: tuple(tuple(x) if isinstance(x, list) else x for x in r)
    assert sorted(map(norm, got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("bucket", [1, 60, 3600])
def test_next_time_any_bucket(spark, bucket):
    rows = sorted({(r[1], r[0]) for r in _events()})
    df = spark.createDataFrame(rows, "host string, time timestamp_ntz")
    got = {(r.host, r.time): r.next_time for r in next_time_in_series(df, ["host"], "time", bucket_seconds=bucket).collect()}
    for h, t in rows:
        later = [u for hh, u in rows if hh == h and u > t]
        assert got[(h, t)] == (min(later) if later else None)


@pytest.mark.parametrize("bucket", [1, 3600])
def test_expirations_any_bucket(spark, bucket):
    rows = _events(seed=3)
    as_of = T0 + dt.timedelta(hours=6)
    got = sorted((r.host, r.service, r.time) for r in
                 ev.expirations(spark.createDataFrame(rows, EVENT_DDL), as_of, bucket_seconds=bucket).collect())
    want = []
    for key in {(r[1], r[2]) for r in rows}:
        times = sorted({r[0] for r in rows if (r[1], r[2]) == key})
        for i, t in enumerate(times):
            last = max((r for r in rows if (r[1], r[2]) == key and r[0] == t), key=_order)
            due = t + dt.timedelta(seconds=last[7] if last[7] is not None else 60.0)
            nxt = times[i + 1] if i + 1 < len(times) else None
            if (nxt is not None and nxt > due) or (nxt is None and as_of > due):
                want.append((key[0], key[1], due))
    assert got == sorted(want)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_values_at_ranks(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["a", "b", "c"]), float(rnd.randrange(0, 20))) for _ in range(500)] + [("d", 1.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    ranks = [("p50", F.ceil(F.col("_n") * 0.5)), ("max", F.col("_n")), ("min", F.lit(1))]
    got = {(r.g, r.label): r.v for r in ranking.values_at_ranks(df, ["g"], "v", ranks, partitions=parts).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        assert got[(g, "p50")] == vals[math.ceil(len(vals) * 0.5) - 1]
        assert got[(g, "max")] == vals[-1] and got[(g, "min")] == vals[0]


def test_row_index_and_rank(spark):
    df = spark.createDataFrame([(i % 7 if i % 5 else None,) for i in range(100)], "v int").repartition(6)
    idx = sorted(r.row_index for r in ranking.with_row_index(df).collect())
    assert idx == list(range(1, 101))
    ranked = ranking.dense_order_rank(df, "v").collect()
    values = [r.v for r in ranked]
    for r in ranked:
        if r.v is None:
            assert r.rank == 1 + sum(1 for v in values if v is not None)
        else:
            assert r.rank == 1 + sum(1 for v in values if v is not None and v > r.v)


def test_throttle_and_rollup(spark):
    rows = [(T0 + dt.timedelta(seconds=s), "h", "riemann x", "expired", m, None, None, None)
            for s, m in [(0, 1.0), (1, None), (599, 2.0), (600, 3.0), (601, 1.0)] + [(3600 + i, 0.0) for i in range(8)]]
    df = spark.createDataFrame(rows, EVENT_DDL)
    kept = sorted(r.time for r in ev.throttle(df, 1, 600).collect())
    assert kept == [T0, T0 + dt.timedelta(seconds=600), T0 + dt.timedelta(seconds=3600)]
    out = ev.rollup(df, 5, 3600).collect()
    digests = [r for r in out if r.kind == "digest"]
    assert len([r for r in out if r.kind == "event"]) == 10
    assert len(digests) == 1 and digests[0].n_events == 3 and digests[0].times == sorted(digests[0].times)


def test_epoch_helpers_ignore_session_zone(spark):
    from quarry.functions.parsing import bucket_start, epoch_micros, from_epoch_micros

    stamps = [dt.datetime(2026, 3, 8, 2, 30, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
              dt.datetime(2026, 11, 1, 1, 30), dt.datetime(2026, 3, 2, 0, 0)]
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select("t", epoch_micros("t").alias("us"), from_epoch_micros(epoch_micros("t")).alias("back"),
                         bucket_start("t", 600).alias("b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    for r in rows:
        us = (r.t - epoch) // dt.timedelta(microseconds=1)
        assert r.us == us and r.back == r.t
        assert r.b == epoch + dt.timedelta(microseconds=us - us % 600_000_000)
