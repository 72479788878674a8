"""Expected values written by hand for rows that once came out wrong.  All rows are made up."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from quarry.functions import items
from quarry.operators import changes, events, ranking
from quarry.plans import flights, monitoring, notifications
from quarry.sources import files


def test_appended_ids_are_unique(spark):
    table = spark.createDataFrame([(5, "a")], "id long, name string")
    rows = spark.createDataFrame([(6, "b"), (None, "c"), (0, "d")], "id long, name string")
    assert sorted(r.id for r in changes.append_rows(table, rows, "id").collect()) == [5, 6, 7, 8]


def test_null_keys_form_a_group(spark):
    rows = spark.createDataFrame([(None, 1), (None, 3), ("a", 2)], "k string, v int")
    assert {(r.k, r.v) for r in ranking.max_rows_per_group(rows, ["k"], "v").collect()} == {(None, 3), ("a", 2)}


def test_metric_text_has_all_digits(spark):
    values = {0.12345678901234566: "0.12345678901234566", 1e30: "1" + "0" * 30, 1e-13: "0.0000000000001", -2.5e-7: "-0.00000025",
              12345678.9: "12345678.9", 5.0: "5"}
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r.v: r.t for r in rows.select("v", monitoring.decimal_text(F.col("v")).alias("t")).collect()} == values


def test_csv_keeps_padded_text(spark, scratch):
    path = files.write(spark.createDataFrame([(" 99999 ",)], "station string"), f"{scratch}/padded", "csv", header=True)
    assert files.read_csv(spark, path).first().station == " 99999 "


def test_broken_json_lines_give_nulls_and_are_reported(spark, scratch):
    lines = ['{"host":"a","service":"s","metric":1.5}', '{"host":"b","service":"s","metric":"abc"}', ""]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/lines")
    rows = monitoring.read_events_json(spark, f"{scratch}/lines", f"{scratch}/reported").collect()
    assert sorted((r.host or "", r.metric or 0) for r in rows) == [("", 0), ("", 0), ("a", 1.5)]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/reported").collect()) == ["", lines[1]]


def test_incidents_cross_time_buckets(spark):
    day = dt.datetime(2026, 3, 2)
    states = [(0, "OK"), (5, "warning"), (900, "Critical"), (900, "ok"), (1000, "other"), (1900, "okay"), (1901, "ok"), (5000, "expired")]
    rows = [(day + dt.timedelta(seconds=s), "h", "s", state, None, None, None, None) for s, state in states * 2]
    table = spark.createDataFrame(rows, monitoring.EVENT_SCHEMA)
    for seconds in (10, 600, 86400):
        got = sorted((r.started_at, r.ended_at, r.duration_s, r.bad_moments, r.states) for r in events.incidents(table, seconds).collect())
        assert got == [(day + dt.timedelta(seconds=5), day + dt.timedelta(seconds=1900), 1895.0, 2, ["critical", "warning"]),
                       (day + dt.timedelta(seconds=5000), None, None, 1, ["expired"])]


def test_incidents_equal_a_walk_through_each_series(spark, scratch):
    pick = random.Random(4)
    day = dt.datetime(2026, 3, 2)
    # Events made up for this test: several at one time, missing keys, times and states, and every row twice.
    rows = 2 * [(pick.choice([None, *[day + dt.timedelta(seconds=pick.randrange(0, 4000)) for _ in range(20)]]), pick.choice(["a", "b", None]),
                 pick.choice(["s", "t", None]), pick.choice(["ok", "OKAY", "ok", "Warning", "critical", "EXPIRED", None, "other"])) for _ in range(900)]
    bad_states, moments, want = {"warning", "critical", "failure", "expired"}, {}, []
    for time, host, service, state in rows:
        if None not in (time, host, service, state) and state != "other":
            moments.setdefault((host, service), {}).setdefault(time, set()).update({state.lower()} & bad_states)
    for series, found in moments.items():
        current = None
        for time, bad in sorted(found.items()):
            if bad and current is None:
                current = [*series, time, None, 0, set()]
                want.append(current)
            if bad:
                current[4] += 1
                current[5] |= bad
            elif current:
                current[3], current = time, None
    spark.createDataFrame(rows, "time timestamp_ntz, host string, service string, state string").write.parquet(f"{scratch}/incident_events")
    table = spark.read.parquet(f"{scratch}/incident_events")
    for seconds in (10, 600, 86400):
        got = events.incidents(table, seconds)
        assert sorted((r.host, r.service, r.started_at, r.ended_at or dt.datetime.max, r.bad_moments, r.states) for r in got.collect()) == sorted(
            (host, service, start, end or dt.datetime.max, n, sorted(states)) for host, service, start, end, n, states in want)
        # The events are read and dealt out once; only the edges of buckets are shuffled again.
        plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan") == 1 and len(re.findall(r"[+:]- Exchange hashpartitioning", plan)) == 2
    assert events.incidents(table.filter("state = 'none'")).count() == 0


def test_many_alerts_end_in_one_message(spark):
    hour = dt.datetime(2026, 3, 2, 10)
    alerts = [("change", hour + dt.timedelta(minutes=i), "h", f"s{i}", None if i == 6 else "failure", 1.0, None) for i in range(7)]
    readings = [(hour + dt.timedelta(minutes=m), "h", "memory/percent-used", None, v, None, None, None) for m, v in [(-5, 10.0), (3, 20.0), (60, 30.0)]]
    got = notifications.notifications(
        spark.createDataFrame(alerts, "kind string, time timestamp_ntz, host string, service string, state string, metric double, description string"),
        spark.createDataFrame(readings, monitoring.EVENT_SCHEMA)).orderBy("number").collect()
    assert [(r.number, r.n_events, r.memory_pct) for r in got] == [(1, 1, 10), (2, 1, 10), (3, 1, 10), (4, 1, 20), (5, 1, 20), (6, 2, 30)]
    assert got[5].sent_at == hour + dt.timedelta(hours=1) and got[5].cpu_pct is None
    assert got[5].subject == "Service s5, s6 is in state failure,  on host h" and got[5].chat_text.count("\n") == 3
    assert "s5 | failure | 1" in got[5].body and "Memory %: 30" in got[5].body


def test_clock_times_that_a_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")     # has no 02:30 on 8 March 2015
    try:
        stamps = spark.createDataFrame([("03080230",), ("03081200",), ("02300000",), ("x",)], "date string")
        times = stamps.select(flights.departure("date", 2015).alias("at"))
        texts = times.select(F.col("at").cast("string"), flights.clock_text("at").alias("text"))
        assert [tuple(r) for r in texts.collect()] == [("2015-03-08 02:30:00", "03-08 02:30 AM"), ("2015-03-08 12:00:00", "03-08 12:00 PM"),
                                                       (None, None), (None, None)]
        packed = items.to_items(times)
        assert "2015-03-08T02:30:00.000000" in packed.first().item
        back = items.from_items(packed, times.schema).select(F.col("at").cast("string"))
        assert [r[0] for r in back.collect()] == ["2015-03-08 02:30:00", "2015-03-08 12:00:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_after_a_json_object_makes_the_line_bad(spark, scratch):
    lines = ['{"host":"b"} x', '{"host":"b"}{"host":"c"}', '{"host":"b"},{"host":"c"}', ' {"host":"a","tags":["x","y"]} ', "[]", "7"]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/trailing")
    rows = monitoring.read_events_json(spark, f"{scratch}/trailing", f"{scratch}/trailing_report").collect()
    assert sorted((r.host or "", r.tags or []) for r in rows) == [("", [])] * 5 + [("a", ["x", "y"])]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/trailing_report").collect()) == sorted(set(lines) - {lines[3]})


def test_event_lines_are_parsed_once(spark, scratch):
    # Lines made up for this test: repeated, with a null and with a missing value, and none at all.
    for name, lines in (("good", ['{"host":"a","tags":[null,"x"]}', '{"host":"a","tags":[null,"x"]}', '{"host":null}', "{}"]), ("none", [])):
        spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/{name}_lines")
        rows = monitoring.read_events_json(spark, f"{scratch}/{name}_lines", f"{scratch}/{name}_report")
        assert not any(f"{name}_lines" in file for file in rows.inputFiles())
        assert sorted((r.host or "", r.tags or []) for r in rows.collect()) == ([("", []), ("", []), ("a", [None, "x"]), ("a", [None, "x"])] if lines else [])
        assert rows.columns == events.EVENT_COLUMNS
        assert spark.read.text(f"{scratch}/{name}_report").count() == 0


def _fire_calls(spark, folder, rows):
    names = ["call_number", "unit_id", "incident_number", "call_type", "call_date", "watch_date", "received_dttm",
             "call_final_disposition", "address", "city", "zipcode", "battalion", "station_area", "priority", "als_unit",
             "call_type_group", "num_alarms", "unit_type", "neighborhood", "location", "row_id", "delay"]
    table = spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], ", ".join(f"{n} string" for n in names))
    table.write.parquet(f"{folder}/fire_calls.parquet")
    return table


def test_stored_tables_without_rows_can_be_read(spark, scratch):
    old = dt.datetime(2020, 1, 1)
    spark.createDataFrame([(old, "h", "s", None, None, None, None, None)], monitoring.EVENT_SCHEMA).write.parquet(f"{scratch}/quiet/metric_events.parquet")
    assert monitoring.graphite_storage_feed(spark, f"{scratch}/quiet").columns == ["path", "metric", "epoch_s"]
    for job in (monitoring.graphite_storage_feed, monitoring.downsample_tiers):
        assert job(spark, f"{scratch}/quiet").collect() == []
