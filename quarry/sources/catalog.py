"""Databases, saved tables and table descriptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def describe(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), column_name, data_type (Spark's simple
    type name) and row_count, the table's row count, repeated on every row.

    The count is one aggregate; the column list comes from the schema and is
    exploded onto that single row, so no join is needed.
    """
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields, start=1)
    ])
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.explode(entries).alias("c"), "row_count")
            .select("c.position", "c.column_name", "c.data_type", "row_count"))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def save_tables(spark: SparkSession, database: str, tables: Mapping[str, DataFrame],
                fmt: str = "parquet") -> None:
    """Save each DataFrame as ``database.name``, replacing an earlier table."""
    for name, df in tables.items():
        df.write.mode("overwrite").format(fmt).saveAsTable(f"`{database}`.`{name}`")


def drop_table(spark: SparkSession, database: str, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def drop_database(spark: SparkSession, name: str, cascade: bool = False) -> None:
    spark.sql(f"DROP DATABASE IF EXISTS `{name}`{' CASCADE' if cascade else ''}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The catalog tables of ``database`` (temporary views left out)."""
    return (spark.sql(f"SHOW TABLES IN `{database}`")
            .filter(~F.col("isTemporary"))
            .select(F.col("namespace").alias("database"), F.col("tableName").alias("table_name")))
