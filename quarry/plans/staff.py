"""Staff jobs that look at the personnel tables as a whole: normalising a flat export, and payroll over the years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import dependencies
from quarry.session import work_dir
from quarry.sources import files
from quarry.tables import load


def normalize_staff_table(spark: SparkSession, flat: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Keys and dependencies of the ``flat`` table, found from its rows.

    The table is written under ``out_dir`` split along them, one folder per part, and
    the job fails if the stored parts do not join back to exactly the flat table.
    """
    determined, keys = dependencies.minimal_dependencies(flat)
    along = dependencies.splits(flat.columns, determined)
    base = out_dir or work_dir(spark, "staff")
    parts = [files.stored(part, f"{base}/part{number}") for number, part in enumerate(dependencies.split(flat, along))]
    back = dependencies.rejoined(parts, along).select(*flat.columns)
    if not back.exceptAll(flat.distinct()).isEmpty() or not flat.subtract(back).isEmpty():
        raise ValueError("the split tables do not join back to the flat table")
    found = [(",".join(sorted(given)), sorted(determined.get(given, ())), given in keys) for given in {*determined, *keys}]
    return spark.createDataFrame(found, "determinant string, dependents array<string>, is_key boolean")


def first_days(rows: DataFrame, first: int, last: int):
    """Each 1 January from ``first`` to ``last`` on which a row with from_date and to_date is in force."""
    start = F.greatest(F.year(F.date_sub("from_date", 1)) + 1, F.lit(first))
    end = F.least(F.year(F.date_sub("to_date", 1)), F.lit(last))
    return rows.where(F.col("to_date").isNotNull() & (start <= end)).withColumn("year", F.explode(F.sequence(start, end)))


def payroll_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of people, sum and mean of their salaries per job title on every 1 January.

    Rows are spread over the years they are in force, so people and dates meet in an
    equi-join, and no period is compared with another.
    """
    salaries = load(spark, data_dir, "salaries")
    first, last = salaries.agg(F.min("from_date"), F.max("from_date")).first()
    if first is None:
        return spark.createDataFrame([], "year int, title string, employees bigint, payroll bigint, mean_salary double")
    years = (first - dt.timedelta(days=1)).year + 1, last.year
    paid = first_days(salaries, *years).groupBy("emp_no", "year").agg(F.max_by("salary", F.struct("from_date", "salary")).alias("salary"))
    held = first_days(load(spark, data_dir, "titles"), *years).select("emp_no", "year", F.lower(F.trim("title")).alias("title")).distinct()
    return (held.join(paid, ["emp_no", "year"]).groupBy("year", "title")
            .agg(F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("payroll"))
            .withColumn("mean_salary", F.col("payroll") / F.col("employees")))


PAYROLL_BY_TITLE_SQL = """
WITH d AS (SELECT make_date(y, 1, 1) AS day, CAST(y AS INTEGER) AS year
           FROM (SELECT unnest(generate_series(1900, 2100)) AS y)
           WHERE make_date(y, 1, 1) BETWEEN (SELECT min(from_date) FROM salaries) AND (SELECT max(from_date) FROM salaries)),
s AS (SELECT emp_no, year, arg_max(salary, from_date) AS salary FROM salaries JOIN d ON from_date <= day AND day < to_date GROUP BY emp_no, year),
t AS (SELECT DISTINCT emp_no, year, lower(trim(title)) AS title FROM titles JOIN d ON from_date <= day AND day < to_date)
SELECT year, title, count(*) AS employees, CAST(sum(salary) AS BIGINT) AS payroll, sum(salary) / count(*) AS mean_salary
FROM s JOIN t USING (emp_no, year) GROUP BY year, title
"""
