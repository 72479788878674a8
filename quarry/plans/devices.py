"""Device reading jobs: thresholds, extremes, per-country means and the country
code dependency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import aggregates, filters, integrity
from quarry.session import work_dir
from quarry.sources import files
from quarry.tables import load

# Column order of a device reading as exported.
DEVICE_COLUMNS = ["device_id", "device_name", "ip", "cca2", "cca3", "cn", "latitude", "longitude", "scale",
                  "temp", "humidity", "battery_level", "c02_level", "lcd", "timestamp"]


def read_device_json(spark: SparkSession, path: str) -> DataFrame:
    """Device readings from JSON lines with the schema inferred, in export column order.

    Inference needs one extra pass over the input; whole numbers come out as
    bigint and fractions as double, and a field absent from a line is null.
    """
    df = files.read_json(spark, path)
    # Inference cannot see a field that no line has.
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(_type_of(c)).alias(c) for c in DEVICE_COLUMNS])


def _type_of(column: str) -> str:
    if column in ("latitude", "longitude"):
        return "double"
    return "bigint" if column in ("device_id", "temp", "humidity", "battery_level", "c02_level", "timestamp") else "string"


def failing_devices(spark: SparkSession, data_dir: str, limit: int = 6) -> DataFrame:
    devices = load(spark, data_dir, "device_readings")
    return filters.below(devices, "battery_level", limit).select("device_id", "device_name", "cn", "battery_level")


FAILING_DEVICES_SQL = """
SELECT device_id, device_name, cn, battery_level FROM device_readings WHERE battery_level < 6
"""


def offending_countries(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    return aggregates.groups_exceeding(load(spark, data_dir, "device_readings"), "cn", "c02_level", limit)


OFFENDING_COUNTRIES_SQL = "SELECT DISTINCT cn FROM device_readings WHERE c02_level > 1000"


def device_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of four measures in one scan and one aggregate."""
    return aggregates.extremes(load(spark, data_dir, "device_readings"),
                               ["temp", "battery_level", "c02_level", "humidity"])


DEVICE_EXTREMES_SQL = """
SELECT min(temp) AS min_temp, max(temp) AS max_temp, min(battery_level) AS min_battery_level,
       max(battery_level) AS max_battery_level, min(c02_level) AS min_c02_level, max(c02_level) AS max_c02_level,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity FROM device_readings
"""


def country_device_means(spark: SparkSession, data_dir: str) -> DataFrame:
    means = aggregates.mean_by(load(spark, data_dir, "device_readings"), ["cn"],
                               {"avg_temp": "temp", "avg_c02_level": "c02_level", "avg_humidity": "humidity"})
    return means.orderBy("avg_temp", "avg_c02_level", "avg_humidity")


COUNTRY_DEVICE_MEANS_SQL = """
SELECT cn, avg(temp) AS avg_temp, avg(c02_level) AS avg_c02_level, avg(humidity) AS avg_humidity
FROM device_readings GROUP BY cn
"""


def country_code_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """cca2 values seen with more than one (cca3, cn); empty when cca2 determines both."""
    return integrity.dependency_violations(load(spark, data_dir, "device_readings"), ["cca2"], ["cca3", "cn"])


COUNTRY_CODE_DEPENDENCY_SQL = """
SELECT cca2, count(*) AS n_distinct FROM (SELECT DISTINCT cca2, cca3, cn FROM device_readings WHERE cca2 IS NOT NULL)
GROUP BY cca2 HAVING count(*) > 1
"""


def normalize_country_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a country dimension (cca3, cca2, cn) and readings keeping only cca3;
    return the dimension as written."""
    devices = load(spark, data_dir, "device_readings")
    dimension, facts = integrity.decompose(devices, ["cca3"], ["cca2", "cn"])
    base = out_dir or work_dir(spark, "country_dimension")
    files.write(facts, f"{base}/readings")
    files.write(dimension, f"{base}/countries")
    return spark.read.parquet(f"{base}/countries")


NORMALIZE_COUNTRY_DIMENSION_SQL = "SELECT DISTINCT cca3, cca2, cn FROM device_readings"
