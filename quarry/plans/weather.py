"""Weather observation jobs over fixed-width records: ingest, exports, monthly
means and spreads, and an ingest quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import aggregates, filters
from quarry.session import work_dir
from quarry.sources import files
from quarry.sources.fixed_width import WEATHER_LAYOUT, parse_lines, read_fixed_width
from quarry.tables import load

RECORD_LENGTH = 105  # characters up to the last fixed field
MISSING_TEMPERATURE = 999.9  # +9999 tenths of a degree
VALID_RANGE = (-90.0, 60.0)  # plausible air temperatures, degrees Celsius


def weather_schema() -> StructType:
    kinds = {"text": "string", "int": "int", "double": "double"}
    ddl = ", ".join(f"{f.name} {'date' if f.kind.startswith('date') else kinds[f.kind]}" for f in WEATHER_LAYOUT)
    return StructType.fromDDL(ddl)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weather lines cut into the 19 typed columns."""
    return parse_lines(load(spark, data_dir, "weather_lines"))


def weather_fixed_width_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Plain text lines at ``path`` cut into 19 typed, scaled columns in one select."""
    return read_fixed_width(spark, path)


def _weather_select(source: str) -> str:
    parts = []
    for f in WEATHER_LAYOUT:
        raw = f"substr(line, {f.start}, {f.length})"
        complete = f"length(line) >= {f.start + f.length - 1}"
        if f.kind == "text":
            expr = f"CASE WHEN length({raw}) > 0 THEN {raw} END"
        elif f.kind.startswith("date"):
            expr = (f"CASE WHEN {complete} AND regexp_full_match({raw}, '[0-9]{{8}}') "
                    f"THEN CAST(try_strptime({raw}, '%Y%m%d') AS DATE) END")
        else:
            num = f"CASE WHEN {complete} AND regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS BIGINT) END"
            if f.kind == "double":
                expr = f"CAST({num} AS DOUBLE)" + (f" / {float(f.scale)}" if f.scale else "")
            else:
                expr = f"CAST({num} AS INTEGER)"
        parts.append(f"{expr} AS {f.name}")
    return "SELECT " + ",\n       ".join(parts) + f"\nFROM {source}"


WEATHER_ROWS_SQL = _weather_select("weather_lines")


def weather_format_exports(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Headed CSV, lz4 CSV and Parquet copies of the parsed lines, then the CSV
    rewritten as exactly one data file; returns that file read back."""
    parsed = weather_fixed_width_ingest(spark, path)
    base = out_dir or work_dir(spark, "weather_exports")
    files.convert(parsed, {
        f"{base}/csv": {"fmt": "csv", "header": True},
        f"{base}/csv_lz4": {"fmt": "csv", "header": True, "codec": "lz4"},
        f"{base}/parquet": {"fmt": "parquet"},
    })
    schema = weather_schema()
    csv_copy = files.read_csv(spark, f"{base}/csv", header=True, schema=schema)
    files.compact(csv_copy, f"{base}/csv_single", 1, "csv", header=True)
    return files.read_csv(spark, f"{base}/csv_single", header=True, schema=schema)


def valid_readings(parsed: DataFrame, lo: float = VALID_RANGE[0], hi: float = VALID_RANGE[1]) -> DataFrame:
    return filters.drop_invalid(parsed, "AirTemperature", lo, hi)


def weather_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(observations(spark, data_dir))


WEATHER_VALID_READINGS_SQL = f"SELECT * FROM ({WEATHER_ROWS_SQL}) WHERE AirTemperature BETWEEN -90 AND 60"


def monthly_mean(parsed: DataFrame) -> DataFrame:
    by_month = parsed.select(F.year("ObservationDate").alias("Year"), F.month("ObservationDate").alias("Month"),
                             "AirTemperature")
    return aggregates.mean_by(by_month, ["Year", "Month"], {"AverageTemperature": "AirTemperature"})


def weather_monthly_mean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean air temperature per (year, month) over every parsed value, missing
    codes included; written as Parquet and read back."""
    path = files.write(monthly_mean(observations(spark, data_dir)), out_dir or work_dir(spark, "weather_monthly_mean"))
    return spark.read.parquet(path)


_MONTHLY = """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month,
       avg(AirTemperature) AS AverageTemperature
FROM ({rows}) GROUP BY 1, 2
"""

WEATHER_MONTHLY_MEAN_SQL = _MONTHLY.format(rows=WEATHER_ROWS_SQL)


def weather_monthly_mean_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_readings(observations(spark, data_dir)).filter(F.col("ObservationDate").isNotNull())
    return monthly_mean(valid)


WEATHER_MONTHLY_MEAN_VALID_SQL = _MONTHLY.format(
    rows=f"SELECT * FROM ({WEATHER_ROWS_SQL}) WHERE AirTemperature BETWEEN -90 AND 60 AND ObservationDate IS NOT NULL")


def weather_first_year_months(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly means of the lowest year, by month; written as headed CSV.  The means of
    all years are stored first, since finding the year and its rows both read them."""
    means = spark.read.parquet(files.write(monthly_mean(observations(spark, data_dir)), work_dir(spark, "weather_means")))
    first = means.agg(F.min("Year").alias("Year"))  # a single row
    rows = means.join(F.broadcast(first), "Year").select("Year", "Month", "AverageTemperature").orderBy("Month")
    files.write(rows, out_dir or work_dir(spark, "weather_first_year"), "csv", header=True)
    return rows


WEATHER_FIRST_YEAR_MONTHS_SQL = f"""
WITH m AS ({WEATHER_MONTHLY_MEAN_SQL})
SELECT * FROM m WHERE Year = (SELECT min(Year) FROM m)
"""


def monthly_spread(parsed: DataFrame, of: str = "readings") -> DataFrame:
    """Sample standard deviation per calendar month across years: of the readings
    themselves (``of="readings"``), or of each year's monthly mean (``of="means"``)."""
    dated = parsed.filter(F.col("ObservationDate").isNotNull())
    if of == "means":
        dated = monthly_mean(dated).select(F.col("Month"), F.col("AverageTemperature").alias("AirTemperature"))
    else:
        dated = dated.select(F.month("ObservationDate").alias("Month"), "AirTemperature")
    return dated.groupBy("Month").agg(F.stddev_samp("AirTemperature").alias("stddev"),
                                      F.count(F.lit(1)).alias("n"))


def weather_monthly_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of valid readings per calendar month, pooling every year."""
    return monthly_spread(valid_readings(observations(spark, data_dir)))


WEATHER_MONTHLY_STDDEV_SQL = f"""
SELECT CAST(month(ObservationDate) AS INTEGER) AS Month, stddev_samp(AirTemperature) AS stddev, count(*) AS n
FROM ({WEATHER_ROWS_SQL}) WHERE AirTemperature BETWEEN -90 AND 60 AND ObservationDate IS NOT NULL GROUP BY 1
"""


def weather_monthly_mean_spread(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much each calendar month's mean temperature varies between years; stored as
    Parquet, and as headed CSV with the month and its deviation."""
    folder = out_dir or work_dir(spark, "weather_mean_spread")
    files.write(monthly_spread(valid_readings(observations(spark, data_dir)), of="means"), f"{folder}/parquet")
    rows = spark.read.parquet(f"{folder}/parquet")
    files.write(rows.select("Month", "stddev"), f"{folder}/csv", "csv", header=True)
    return rows


WEATHER_MONTHLY_MEAN_SPREAD_SQL = f"""
SELECT Month, stddev_samp(AverageTemperature) AS stddev, count(*) AS n FROM ({WEATHER_MONTHLY_MEAN_VALID_SQL}) GROUP BY Month
"""


def weather_station_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines, bad lines and missing-temperature lines per station; bad lines are
    written to a quarantine folder as the original text."""
    lines = load(spark, data_dir, "weather_lines")
    parsed = parse_lines(lines, keep=["line"])
    bad = ((F.length("line") < RECORD_LENGTH) | F.col("ObservationDate").isNull()
           | F.col("AirTemperature").isNull())
    flagged = parsed.withColumn("_bad", bad)
    files.write(flagged.filter("_bad").select("line"), out_dir or work_dir(spark, "weather_quarantine"), "text")
    report = flagged.groupBy("WeatherStation").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_bad"), 1)).alias("bad_lines"),
        F.count(F.when(F.col("AirTemperature") == F.lit(MISSING_TEMPERATURE), 1)).alias("missing_temp"))
    return report


WEATHER_STATION_QUALITY_SQL = f"""
SELECT WeatherStation, count(*) AS lines,
       count(*) FILTER (WHERE length(line) < 105 OR ObservationDate IS NULL OR AirTemperature IS NULL) AS bad_lines,
       count(*) FILTER (WHERE AirTemperature = 999.9) AS missing_temp
FROM ({WEATHER_ROWS_SQL.replace("SELECT ", "SELECT line, ", 1)}) GROUP BY WeatherStation
"""
