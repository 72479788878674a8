"""Dependencies found in data, payroll, stored summaries and the metric store.  All rows are made up."""

import datetime as dt
import math
import os
import random
from itertools import combinations

import pytest
from oracle import normalize
from pyspark.sql import functions as F

from quarry.operators import dependencies
from quarry.plans import metric_store, monitoring, staff, summaries

T0 = dt.datetime(2026, 3, 2)


def plain_dependencies(rows, names):
    def values(given):
        return len({tuple(r[names.index(n)] for n in given) for r in rows})

    determined, keys = {}, set()
    for size in range(len(names) + 1):
        for given in map(frozenset, combinations(names, size)):
            for name in set(names) - given:
                if values(given) == values(given | {name}) and not any(name in d and k < given for k, d in determined.items()):
                    determined.setdefault(given, set()).add(name)
            if values(given) == len(set(rows)) and not any(key < given for key in keys):
                keys.add(given)
    return determined, keys


@pytest.mark.parametrize("seed", range(4))
def test_dependencies_equal_brute_force_and_splits_join_back(spark, scratch, monkeypatch, seed):
    monkeypatch.setattr(dependencies, "FIRST_LOOK", 5)
    pick = random.Random(seed)
    rows = []
    for _ in range(40):
        emp, city = pick.choice([None, *range(9)]), pick.choice("xyz")
        rows.append((emp, f"n{emp}" if emp != 3 else None, city, city.upper(), pick.randint(0, 3), "same"))
    rows += rows[:5]
    flat = spark.createDataFrame(rows, "emp int, name string, city string, label string, score int, fixed string")
    determined, keys = dependencies.minimal_dependencies(flat)
    assert (determined, keys) == plain_dependencies(rows, flat.columns)
    found = staff.normalize_staff_table(spark, flat, f"{scratch}/staff{seed}").collect()
    assert {(r.determinant, r.is_key) for r in found} == {(",".join(sorted(s)), s in keys) for s in {*determined, *keys}}
    assert len(os.listdir(f"{scratch}/staff{seed}")) > 2 and ("", ["fixed"]) in [(r.determinant, r.dependents) for r in found]


def test_payroll_counts_people_on_each_first_of_january(spark, scratch):
    day = dt.date
    salaries = [(1, 10, day(2000, 1, 1), day(2001, 1, 1)), (1, 20, day(2001, 1, 1), day(9999, 1, 1)), (1, 20, day(2001, 1, 1), day(9999, 1, 1)),
                (2, 7, day(1999, 6, 1), day(2001, 1, 2)), (3, 99, day(2000, 2, 1), day(2000, 12, 1))]
    titles = [(1, " Boss ", day(2000, 1, 1), day(9999, 1, 1)), (1, "boss", day(2001, 1, 1), day(9999, 1, 1)), (1, "Clerk", day(2001, 1, 1), None),
              (2, "BOSS", day(1999, 1, 1), day(9999, 1, 1)), (2, "cook", day(2000, 12, 31), day(2001, 1, 2))]
    spark.createDataFrame(salaries, "emp_no long, salary long, from_date date, to_date date").write.parquet(f"{scratch}/pay/salaries.parquet")
    spark.createDataFrame(titles, "emp_no long, title string, from_date date, to_date date").write.parquet(f"{scratch}/pay/titles.parquet")
    assert {tuple(r) for r in staff.payroll_by_title(spark, f"{scratch}/pay").collect()} == {
        (2000, "boss", 2, 17, 8.5), (2001, "boss", 2, 27, 13.5), (2001, "cook", 1, 7, 7.0)}


def test_period_percentiles_keep_their_rank_bound(spark, scratch):
    pick = random.Random(5)
    rows = [(T0 + dt.timedelta(seconds=pick.randrange(0, 3 * 86400)), pick.choice("ab"), service, None, pick.choice([None, pick.gauss(0, 1), 7.0]), None, None, None)
            for service, n in (("many", 30000), ("few", 3), ("one", 1)) for _ in range(n)]
    rows.append((T0, "a", "none", None, None, None, None, None))
    spark.createDataFrame(rows, monitoring.EVENT_SCHEMA).write.parquet(f"{scratch}/periods/metric_events.parquet")
    periods = {}
    for time, _, service, _, metric, *_ in rows:
        if metric is not None:
            periods.setdefault(("day", time.replace(hour=0, minute=0, second=0), service), []).append(metric)
    for (_, start, service), values in list(periods.items()):
        first = min(s for p, s, name in periods if p == "day" and name == service)
        periods.setdefault(("all", first, service), []).extend(values)
    got = summaries.period_percentiles(spark, f"{scratch}/periods").collect()
    assert len(got) == 4 * len(periods) and {(r.period, r.period_start, r.service) for r in got} == set(periods)
    for r in got:
        values = sorted(periods[r.period, r.period_start, r.service])
        target = math.ceil(round(float(r.point) * len(values), 6))
        ranks = [i for i, value in enumerate(values, 1) if value == r.metric]
        assert r.n == len(values) and min(abs(rank - target) for rank in ranks) <= 0.01 * len(values)
        assert r.point != "1" or r.metric == values[-1]


def test_the_store_frees_space_and_reads_stay_the_same(spark, scratch):
    pick = random.Random(6)
    rows = [(T0 + dt.timedelta(seconds=pick.randrange(0, 4 * 86400)), "h", pick.choice(["carbon.x", "load"]), None, pick.choice([None, 1.0, 2.0]), None, None, None)
            for _ in range(3000)]
    events = spark.createDataFrame(rows, monitoring.EVENT_SCHEMA)
    policies = [("carbon", r"^carbon\.", [(60, 2 * 86400)]), ("default", ".*", [(1, 86400), (600, 3 * 86400)])]
    store = metric_store.MetricStore(spark, f"{scratch}/store", policies)
    nights = [T0 + dt.timedelta(days=n) for n in (1, 2, 3, 4)]

    def days(policy, precision):
        return len([name for name in os.listdir(f"{scratch}/store/points/policy={policy}/precision_s={precision}") if name.startswith("day=")])

    for since, run_at in zip([None, *nights], nights):
        for _ in range(2):                                         # a repeated run changes nothing
            store.add(events, since, run_at)
            store.delete_expired(run_at)
        assert days("default", 1) == 1 and days("carbon", 60) <= 2 and days("default", 600) <= 3
        want = {}
        for time, host, service, _, metric, *_ in rows:
            if metric is not None and time < run_at:
                for name, keep, precision in (("carbon", 2, 60), ("default", 1, 1), ("default", 3, 600)):
                    start = T0 + dt.timedelta(seconds=(time - T0).total_seconds() // precision * precision)
                    if (name == "carbon") == service.startswith("carbon") and start >= run_at - dt.timedelta(days=keep):
                        want.setdefault((host, service, start, name, precision), []).append(metric)
        got = store.points(run_at).select("host", "service", "bucket_start", "policy", "precision_s", "metric", "n").collect()
        assert normalize(got) == normalize([(*k, sum(v) / len(v), len(v)) for k, v in want.items()])
        last = store.report(nights[:nights.index(run_at) + 1]).where(F.col("run_at") == F.lit(run_at)).agg(F.sum("points_stored"), F.sum("readings")).first()
        assert tuple(last) == (len(want), sum(map(len, want.values())))
    # A later process deletes nothing that it did not write.
    later = metric_store.MetricStore(spark, f"{scratch}/store", policies)
    much_later = nights[-1] + dt.timedelta(days=30)
    later.delete_expired(much_later)
    assert len(later.expired(much_later)) == 6 and days("default", 600) == 3 and later.points(much_later).count() == 0


def test_points_are_made_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(metric_store, "TASK_READINGS", 100)
    night = dt.datetime(2026, 3, 3)
    # Readings made up for this test: 50 hosts, one reading a minute.
    readings = spark.range(800).selectExpr("concat('h', id % 50) AS host", "concat('load/', id % 3) AS service",
                                           "TIMESTAMP_NTZ'2026-03-02 10:00:00' + make_dt_interval(0, 0, id, 0) AS time", "CAST(id AS DOUBLE) AS metric")
    points = metric_store.MetricStore(spark, f"{tmp_path}/store").points_of(readings, None, night)
    assert points.rdd.getNumPartitions() == 9
    assert points.where("precision_s = 1").count() == 800


def test_one_pass_counts_the_readings_of_all_nights(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(metric_store, "TASK_READINGS", 2)
    # Readings made up for this test: some without a time or a value, one exactly at midnight, one repeated, one after the last night.
    rows = [(T0, "h", "load", 1.0), (T0, "h", "load", 1.0), (T0, None, None, 2.0), (T0, "h", "load", None), (None, "h", "load", 1.0),
            (T0 + dt.timedelta(days=1), "h", "load", 3.0), (T0 + dt.timedelta(days=3), "h", "load", 4.0)]
    readings = spark.createDataFrame(rows, "time timestamp_ntz, host string, service string, metric double")
    nights = [T0 + dt.timedelta(days=n) for n in (1, 2, 3)]
    assert metric_store.readings_per_night(readings, nights) == [3, 1, 0]
    assert metric_store.readings_per_night(readings, []) == []
    store = metric_store.MetricStore(spark, f"{tmp_path}/store")
    spark.sparkContext.setJobGroup("points", "points of a night")
    points = store.points_of(readings, None, nights[0], 3)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("points")      # nothing is read to size the tasks
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert points.rdd.getNumPartitions() == store.points_of(readings, None, nights[0]).rdd.getNumPartitions() == 2
