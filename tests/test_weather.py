import datetime as dt
import os

import pytest
from oracle import assert_same_rows

from quarry.plans import weather as w

CASES = [
    (w.weather_valid_readings, w.WEATHER_VALID_READINGS_SQL),
    (w.weather_monthly_mean, w.WEATHER_MONTHLY_MEAN_SQL),
    (w.weather_monthly_mean_valid, w.WEATHER_MONTHLY_MEAN_VALID_SQL),
    (w.weather_first_year_months, w.WEATHER_FIRST_YEAR_MONTHS_SQL),
    (w.weather_monthly_stddev, w.WEATHER_MONTHLY_STDDEV_SQL),
    (w.weather_monthly_mean_spread, w.WEATHER_MONTHLY_MEAN_SPREAD_SQL),
    (w.weather_station_quality, w.WEATHER_STATION_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert assert_same_rows(job(spark, sf_dir), sql, sf_dir) > 0
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def _as_text(spark, data_dir, scratch, name):
    path = os.path.join(scratch, name)
    spark.read.parquet(f"{data_dir}/weather_lines.parquet").write.mode("overwrite").text(path)
    return path


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_ingest_from_text(spark, request, scratch, data):
    data_dir = request.getfixturevalue(data)
    path = _as_text(spark, data_dir, scratch, f"weather_text_{data}")
    got = w.weather_fixed_width_ingest(spark, path)
    assert_same_rows(got, w.WEATHER_ROWS_SQL, data_dir)


def test_exports_round_trip(spark, sf_dir, scratch):
    path = _as_text(spark, sf_dir, scratch, "weather_text_exports")
    out = os.path.join(scratch, "weather_exports")
    got = w.weather_format_exports(spark, path, out)
    assert_same_rows(got, w.WEATHER_ROWS_SQL, sf_dir)
    data_files = [f for f in os.listdir(os.path.join(out, "csv_single")) if f.startswith("part-")]
    assert len(data_files) == 1


def _record(fields):
    line = ["0"] * 105
    for start, text in fields:
        line[start - 1:start - 1 + len(text)] = list(text)
    return "".join(line)


def test_sample_record(spark):
    # A record made up for this test.
    line = _record([(5, "123456"), (11, "65432"), (16, "19540317"), (24, "0630"), (29, "+12345"),
                    (35, "-067890"), (47, "+0042"), (61, "270"), (64, "1"), (71, "01500"), (76, "5"),
                    (79, "009000"), (86, "1"), (88, "-0123"), (93, "1"), (94, "-0145"), (99, "1"),
                    (100, "10132"), (105, "1")])
    from quarry.sources.fixed_width import parse_lines

    row = parse_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert tuple(row) == ("123456", "65432", dt.date(1954, 3, 17), 630, 12.345, -67.89, 42, 270, 1, 1500, 5,
                          9000, 1, -12.3, 1, -145.0, 1, 1013.2, 1)


def test_short_and_signed_fields(spark):
    from quarry.sources.fixed_width import parse_lines

    df = spark.createDataFrame([("",), ("0000123456",), ("0000123456789AB",)], "line string")
    rows = parse_lines(df).collect()
    assert rows[0].WeatherStation is None and rows[0].ObservationDate is None
    assert rows[1].WeatherStation == "123456" and rows[1].WBAN is None
    assert rows[2].WBAN == "789AB" and rows[2].ObservationHour is None


def test_spread_of_monthly_means(spark, sf_dir):
    from oracle import assert_same_rows

    parsed = w.valid_readings(w.observations(spark, sf_dir))
    sql = f"""
    SELECT Month, stddev_samp(AverageTemperature) AS stddev, count(*) AS n FROM (
      SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month,
             avg(AirTemperature) AS AverageTemperature
      FROM ({w.WEATHER_ROWS_SQL}) WHERE AirTemperature BETWEEN -90 AND 60 AND ObservationDate IS NOT NULL GROUP BY 1, 2)
    GROUP BY Month"""
    assert_same_rows(w.monthly_spread(parsed, of="means"), sql, sf_dir)
