"""Fixed-width text records cut into typed columns in one projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import signed_int, strict_date


@dataclass(frozen=True)
class Field:
    """One field: 1-based ``start``, ``length``, ``kind`` (text, int, double,
    date:<format>) and an optional divisor for scaled numbers."""

    name: str
    start: int
    length: int
    kind: str = "int"
    scale: float | None = None


# Layout of one weather observation record: station, date and hour, position,
# then each measured value followed by its one-digit quality code.
WEATHER_LAYOUT: list[Field] = [
    Field("WeatherStation", 5, 6, "text"),
    Field("WBAN", 11, 5, "text"),
    Field("ObservationDate", 16, 8, "date:yyyyMMdd"),
    Field("ObservationHour", 24, 4),
    Field("Latitude", 29, 6, "double", 1000),
    Field("Longitude", 35, 7, "double", 1000),
    Field("Elevation", 47, 5),
    Field("WindDirection", 61, 3),
    Field("WDQualityCode", 64, 1),
    Field("SkyCeilingHeight", 71, 5),
    Field("SCQualityCode", 76, 1),
    Field("VisibilityDistance", 79, 6),
    Field("VDQualityCode", 86, 1),
    Field("AirTemperature", 88, 5, "double", 10),
    Field("ATQualityCode", 93, 1),
    Field("DewPoint", 94, 5, "double"),
    Field("DPQualityCode", 99, 1),
    Field("AtmosphericPressure", 100, 5, "double", 10),
    Field("APQualityCode", 105, 1),
]


def cut(line: Column, field: Field) -> Column:
    """The typed value of ``field`` in ``line``.

    Numbers and dates need the whole field present (a line cut short gives
    null) and digits with an optional leading sign; text keeps whatever
    characters exist and empty text is null.
    """
    raw = F.substring(line, field.start, field.length)
    complete = F.length(line) >= F.lit(field.start + field.length - 1)
    if field.kind == "text":
        return F.when(F.length(raw) > 0, raw)
    if field.kind.startswith("date:"):
        return F.when(complete, strict_date(raw, field.kind[5:]))
    if field.kind == "double":
        value = signed_int(raw, as_type="bigint").cast("double")
        if field.scale:
            value = value / F.lit(float(field.scale))
        return F.when(complete, value)
    return F.when(complete, signed_int(raw, as_type="int"))


def parse_lines(lines: DataFrame, layout: Sequence[Field] = WEATHER_LAYOUT, column: str = "line",
                keep: Sequence[str] = ()) -> DataFrame:
    """Cut every line into the layout's columns with a single ``select``."""
    line = F.col(column)
    return lines.select(*keep, *[cut(line, f).alias(f.name) for f in layout])


def read_fixed_width(spark: SparkSession, path: str, layout: Sequence[Field] = WEATHER_LAYOUT) -> DataFrame:
    """Read plain text lines and cut them by ``layout``."""
    return parse_lines(spark.read.text(path).withColumnRenamed("value", "line"), layout)
