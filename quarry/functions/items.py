"""Rows as type-tagged JSON items and back.

Each column becomes a member named as the column whose value carries one tag:
``{"S": text}`` for strings and timestamps (ISO-8601 with microseconds),
``{"N": decimal text}`` for numbers and ``{"NULL": true}`` for nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ITEM_VALUE = "struct<S:string,N:string,NULL:boolean>"
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _tagged(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, _NUMERIC):
        s, n = F.lit(None).cast("string"), c.cast("string")
    elif isinstance(dtype, T.TimestampNTZType):  # date_format would read it in the session's time zone
        text = c.cast("string")
        s = F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
        n = F.lit(None).cast("string")
    elif isinstance(dtype, T.TimestampType):
        s, n = F.date_format(c, ISO_MICROS), F.lit(None).cast("string")
    elif isinstance(dtype, T.DateType):
        s, n = c.cast("string"), F.lit(None).cast("string")
    elif isinstance(dtype, T.BooleanType):
        s, n = F.lit(None).cast("string"), c.cast("int").cast("string")
    else:
        s, n = c.cast("string"), F.lit(None).cast("string")
    return F.struct(s.alias("S"), n.alias("N"), F.when(c.isNull(), F.lit(True)).alias("NULL"))


def to_items(df: DataFrame, keep: list[str] | None = None, alias: str = "item") -> DataFrame:
    """Add a JSON item per row (null tags are omitted, so each value has one tag)."""
    item = F.to_json(F.struct(*[_tagged(f.name, f.dataType).alias(f.name) for f in df.schema.fields]))
    return df.select(*(keep or []), item.alias(alias))


def _untagged(item: Column, field: T.StructField) -> Column:
    v = item.getItem(field.name)
    dtype = field.dataType
    if isinstance(dtype, T.TimestampNTZType):
        return v["S"].try_cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(v["S"], F.lit(ISO_MICROS))
    if isinstance(dtype, T.BooleanType):
        return v["N"].cast("int").cast("boolean")
    if isinstance(dtype, _NUMERIC):
        return v["N"].cast(dtype)
    return v["S"].cast(dtype)


def from_items(df: DataFrame, schema: T.StructType, column: str = "item") -> DataFrame:
    """Rows under ``schema`` from JSON items made by :func:`to_items`."""
    parsed = F.from_json(F.col(column), f"map<string,{ITEM_VALUE}>")
    tmp = df.select(parsed.alias("_item"))
    return tmp.select(*[_untagged(F.col("_item"), f).alias(f.name) for f in schema.fields])


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Order-insensitive multiset fingerprint: (row count, sum of row hashes)."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(h), F.lit(0))).first()
    return int(row[0]), int(row[1])
