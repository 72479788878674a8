"""Flight delay jobs: top-k reports, day-window filters on MMddHHmm text, format exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import strict_timestamp_ntz
from quarry.operators import ranking
from quarry.session import work_dir
from quarry.sources import files
from quarry.tables import load

FLIGHT_SCHEMA = "date STRING, delay INT, distance INT, origin STRING, destination STRING"
FLIGHT_COLUMNS = ["date", "delay", "distance", "origin", "destination"]


def declared(df: DataFrame) -> DataFrame:
    """Flights under the declared schema (date stays text, keeping leading zeros)."""
    return df.selectExpr("CAST(date AS STRING) AS date", "CAST(delay AS INT) AS delay",
                         "CAST(distance AS INT) AS distance", "origin", "destination")


def read_flights_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Headed CSV of flights: under the declared schema, or with type inference
    (which reads an all-digit date as an integer and drops its leading zero)."""
    if infer:
        return files.read_csv(spark, path, infer=True)
    return files.read_csv(spark, path, schema=FLIGHT_SCHEMA)


def longest_flights(spark: SparkSession, data_dir: str, min_distance: int = 1000, k: int = 10) -> DataFrame:
    flights = load(spark, data_dir, "flight_delays")
    return ranking.top_k(flights.select("distance", "origin", "destination"),
                         [F.desc("distance"), "origin", "destination"], k, F.col("distance") > min_distance)


def worst_route_delays(spark: SparkSession, data_dir: str, origin: str = "QHB", destination: str = "QSW",
                       min_delay: int = 120, k: int = 10) -> DataFrame:
    flights = load(spark, data_dir, "flight_delays")
    route = (F.col("origin") == origin) & (F.col("destination") == destination) & (F.col("delay") > min_delay)
    return ranking.top_k(flights.select("date", "delay", "origin", "destination"),
                         [F.desc("delay"), "date"], k, route)


def in_month_days(df: DataFrame, col: str, month: str, first_day: str, last_day: str) -> DataFrame:
    """Rows whose MMddHHmm text falls in ``month`` between two days (inclusive)."""
    return df.filter((F.substring(col, 1, 2) == F.lit(month))
                     & F.substring(col, 3, 2).between(first_day, last_day))


def hub_march_first_half(flights: DataFrame, origin: str = "QHB", view: str = "flights") -> DataFrame:
    """Flights from ``origin`` on days 01-15 of March.  The flights are registered
    as a view and its columns listed, then queried through SQL."""
    flights.createOrReplaceTempView(view)
    print([c.name for c in flights.sparkSession.catalog.listColumns(view)])
    kept = flights.sparkSession.table(view).filter(F.col("origin") == F.lit(origin))
    return in_month_days(kept, "date", "03", "01", "15")


HUB_MARCH_FIRST_HALF_SQL = """
SELECT * FROM flight_delays
WHERE origin = 'QHB' AND substr(date, 1, 2) = '03' AND substr(date, 3, 2) BETWEEN '01' AND '15'
"""


def flight_format_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """JSON, lz4 JSON and Parquet copies of the flights (each replacing an earlier
    copy); returns the Parquet copy read back."""
    flights = declared(load(spark, data_dir, "flight_delays"))
    base = out_dir or work_dir(spark, "flight_exports")
    files.convert(flights, {
        f"{base}/json": {"fmt": "json"},
        f"{base}/json_lz4": {"fmt": "json", "codec": "lz4"},
        f"{base}/parquet": {"fmt": "parquet"},
    })
    return spark.read.parquet(f"{base}/parquet")


FLIGHT_FORMAT_EXPORTS_SQL = "SELECT date, delay, distance, origin, destination FROM flight_delays"


def departure(date: str, year: int):
    """Timestamp of a yearless MMddHHmm stamp in ``year``; invalid stamps give null."""
    return strict_timestamp_ntz(F.concat(F.lit(str(year)), F.col(date)), r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})$")


def clock_text(ts: str):
    """A zone-less timestamp as ``MM-dd hh:mm a``, read off its own clock."""
    parts = [F.month(ts), F.day(ts), (F.hour(ts) + 11) % 12 + 1, F.minute(ts), F.when(F.hour(ts) < 12, "AM").otherwise("PM")]
    return F.when(F.col(ts).isNotNull(), F.format_string("%02d-%02d %02d:%02d %s", *parts))


def hub_departures_extract(spark: SparkSession, data_dir: str, origin: str = "QHB", year: int = 2015,
                           out_dir: str | None = None) -> DataFrame:
    """Departures of ``origin`` with the stamp parsed in ``year`` and shown as
    ``MM-dd hh:mm a``; written as Parquet (replacing earlier output) and read back."""
    flights = load(spark, data_dir, "flight_delays").filter(F.col("origin") == F.lit(origin))
    extract = (flights.withColumn("departure", departure("date", year))
               .select("departure", clock_text("departure").alias("formatted_date"),
                       "delay", "distance", "origin", "destination"))
    path = files.write(extract, out_dir or work_dir(spark, "hub_departures"))
    return spark.read.parquet(path)


HUB_DEPARTURES_EXTRACT_SQL = """
SELECT d AS departure, strftime(d, '%m-%d %I:%M %p') AS formatted_date, delay, distance, origin, destination
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{8}')
                     THEN try_strptime('2015' || date, '%Y%m%d%H%M') END AS d
      FROM flight_delays WHERE origin = 'QHB')
"""
