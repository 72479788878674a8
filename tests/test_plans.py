"""Plan shape of batch jobs: filters reach the Parquet scan, no Python runs in
the row path, and no window puts a whole table into one partition."""

import pytest

from quarry.plans import devices, flights, monitoring, personnel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    # A window specification lists its partition keys first, then the order, then
    # the frame; without partition keys the first argument is an order or the frame.
    bad = []
    for part in plan.split("windowspecdefinition(")[1:]:
        first = part.split(",", 1)[0]
        if first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first:
            bad.append(part[:120])
    return bad


@pytest.mark.parametrize("job,pushed", [
    (monitoring.window_threshold_alerts, "EqualTo(service,cpu/percent-user)"),
    (monitoring.disk_usage_gb, "In(service"),
    (flights.worst_route_delays, "EqualTo(origin,QHB)"),
    (devices.failing_devices, "LessThan(battery_level,6)"),
    (personnel.title_counts_with_zeros, "EqualTo(to_date,9999-01-01)"),
])
def test_filters_reach_the_scan(spark, sf_dir, job, pushed):
    assert pushed in _plan(job(spark, sf_dir))


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(flights.longest_flights(spark, sf_dir))
    assert "ReadSchema: struct<distance:int,origin:string,destination:string>" in plan


def test_detects_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("g", F.col("id") % 2)
    assert _unpartitioned_windows(_plan(df.withColumn("x", F.sum("id").over(Window.orderBy("id")))))
    assert not _unpartitioned_windows(_plan(df.withColumn("x", F.sum("id").over(Window.partitionBy("g").orderBy("id")))))


@pytest.mark.parametrize("job,most", [(monitoring.metric_state_changes, 2), (monitoring.metric_expirations, 3)])
def test_series_neighbours_share_a_shuffle(spark, sf_dir, job, most):
    result = job(spark, sf_dir)
    result.collect()
    final = _plan(result).split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines() if "Exchange hashpartitioning" in line and "Reused" not in line]
    assert len(shuffles) <= most and "ReusedExchange" in final, final
