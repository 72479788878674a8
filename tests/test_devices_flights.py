import pytest
from oracle import assert_same_rows, duckdb_rows, normalize

from quarry.plans import devices as d
from quarry.plans import flights as fl

CASES = [
    (d.failing_devices, d.FAILING_DEVICES_SQL),
    (d.offending_countries, d.OFFENDING_COUNTRIES_SQL),
    (d.device_extremes, d.DEVICE_EXTREMES_SQL),
    (d.country_device_means, d.COUNTRY_DEVICE_MEANS_SQL),
    (d.country_code_dependency, d.COUNTRY_CODE_DEPENDENCY_SQL),
    (d.normalize_country_dimension, d.NORMALIZE_COUNTRY_DIMENSION_SQL),
    (fl.flight_format_exports, fl.FLIGHT_FORMAT_EXPORTS_SQL),
    (fl.hub_departures_extract, fl.HUB_DEPARTURES_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def _sorted_multiset(rows, idx):
    return sorted((r[idx] for r in rows), reverse=True)


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_longest_flights_top_k(spark, request, data):
    path = request.getfixturevalue(data)
    got = fl.longest_flights(spark, path).collect()
    _, all_rows = duckdb_rows("SELECT distance, origin, destination FROM flight_delays WHERE distance > 1000", path)
    want = sorted(all_rows, key=lambda r: -r[0])[:10]
    assert [r.distance for r in got] == [r[0] for r in want]
    cutoff = want[-1][0] if want else None
    assert normalize([r for r in got if r.distance > cutoff]) == normalize([r for r in want if r[0] > cutoff])


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_worst_route_delays_top_k(spark, request, data):
    path = request.getfixturevalue(data)
    got = fl.worst_route_delays(spark, path).collect()
    _, rows = duckdb_rows("SELECT delay FROM flight_delays WHERE origin='QHB' AND destination='QSW' AND delay > 120", path)
    assert [r.delay for r in got] == sorted((r[0] for r in rows), reverse=True)[:10]


def test_hub_march_first_half(spark, sf_dir, scratch):
    import os

    src = os.path.join(scratch, "flights_csv")
    spark.read.parquet(f"{sf_dir}/flight_delays.parquet").write.mode("overwrite").csv(src, header=True)
    got = fl.hub_march_first_half(fl.read_flights_csv(spark, src))
    assert assert_same_rows(got, fl.HUB_MARCH_FIRST_HALF_SQL, sf_dir) > 0


def test_departure_format(spark):
    df = spark.createDataFrame([("03011205",), ("02291200",), ("13011200",), ("0301",)], "date string")
    got = [tuple(r) for r in df.select(fl.departure("date", 2015).alias("d")).selectExpr("date_format(d, 'MM-dd hh:mm a')").collect()]
    assert got == [("03-01 12:05 PM",), (None,), (None,), (None,)]
