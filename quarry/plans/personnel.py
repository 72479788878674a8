"""Personnel jobs over employees, salaries and titles: lookups, counts, rankings,
integrity reports and table changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import aggregates, changes, filters, integrity, ranking
from quarry.session import work_dir
from quarry.sources import catalog, files, jdbc
from quarry.tables import load

CURRENT = dt.date(9999, 1, 1)  # to_date of a row that has not ended


def _is_current(col: str = "to_date") -> Column:
    return F.col(col) == F.lit(CURRENT)


def current_titles(titles: DataFrame) -> DataFrame:
    return titles.filter(_is_current())


def tenure_status(df: DataFrame, end: str, as_of: dt.date, alias: str = "status") -> DataFrame:
    """``current`` when ``end`` is 9999-01-01, ``left`` when before ``as_of``, else null."""
    return df.withColumn(alias, F.when(F.col(end) == F.lit(CURRENT), F.lit("current"))
                         .when(F.col(end) < F.lit(as_of), F.lit("left")))


# ---------------------------------------------------------------- database reads

def _q(identifier: str) -> str:
    """A quoted SQL identifier: columns written by Spark keep their lower-case names."""
    return '"' + identifier.replace('"', '""') + '"'


def employees_table_read(spark: SparkSession, url: str, table: str = "employees",
                         partitions: int | None = None, show_schema: bool = True) -> DataFrame:
    """The whole employees table over JDBC, split into ranges of emp_no."""
    df = jdbc.read_jdbc(spark, url, table=table, partition_column="emp_no", num_partitions=partitions)
    df = df.select(F.col("emp_no").cast("bigint").alias("emp_no"), F.col("birth_date").cast("date").alias("birth_date"),
                   "first_name", "last_name", "gender", F.col("hire_date").cast("date").alias("hire_date"))
    if show_schema:
        df.printSchema()
    return df


def top_salaries(spark: SparkSession, url: str, out_dir: str, k: int = 10000,
                 source: str = "salaries", target: str = "aces") -> DataFrame:
    """The k highest salary rows: the database sorts and limits, Spark writes the
    rows back to table ``target`` (replacing it) and to snappy-compressed CSV."""
    cols = ", ".join(_q(c) for c in ("emp_no", "salary", "from_date", "to_date"))
    query = f"SELECT {cols} FROM {source} ORDER BY {_q('salary')} DESC FETCH FIRST {int(k)} ROWS ONLY"
    rows = jdbc.read_jdbc(spark, url, query=query).select(
        F.col("emp_no").cast("bigint").alias("emp_no"), F.col("salary").cast("bigint").alias("salary"),
        F.col("from_date").cast("date").alias("from_date"), F.col("to_date").cast("date").alias("to_date"))
    rows = rows.persist()
    jdbc.write_jdbc(rows, url, target, mode="overwrite")
    files.write(rows, f"{out_dir}/top_salaries_csv", "csv", codec="snappy", header=True)
    return rows


def create_table(url: str, rows: DataFrame, target: str) -> None:
    """Create ``target`` from ``rows``; fails when the table already exists."""
    jdbc.write_jdbc(rows, url, target, mode="errorifexists")


def senior_engineer_status(spark: SparkSession, url: str, as_of: dt.date = dt.date(2000, 1, 1),
                           title: str = "Senior Engineer", table: str = "titles") -> DataFrame:
    """Senior Engineer rows labelled current or left; the database applies the title filter."""
    escaped = title.replace("'", "''")
    cols = ", ".join(_q(c) for c in ("emp_no", "title", "from_date", "to_date"))
    # Spark's own filters stay in Spark (pushDownPredicate off): the exact check below
    # must not be handed back to the database.
    rows = jdbc.read_jdbc(spark, url, query=f"SELECT {cols} FROM {table} WHERE {_q('title')} = '{escaped}'",
                          properties={"pushDownPredicate": "false"})
    rows = rows.select(F.col("emp_no").cast("bigint").alias("emp_no"), "title",
                       F.col("from_date").cast("date").alias("from_date"), F.col("to_date").cast("date").alias("to_date"))
    # SQL text comparison ignores trailing spaces, so the exact text is checked again.
    return tenure_status(rows.filter(F.col("title") == F.lit(title)), "to_date", as_of)


def departed_senior_engineers(spark: SparkSession, url: str, as_of: dt.date = dt.date(2000, 1, 1),
                              title: str = "Senior Engineer", source: str = "titles", target: str = "left_table",
                              view: str = "left_tempview") -> DataFrame:
    """Save the Senior Engineers who left before ``as_of`` as database table ``target``
    (replacing it) and offer the stored rows to SQL as ``view``."""
    left = senior_engineer_status(spark, url, as_of, title, source).filter(F.col("status") == "left")
    jdbc.write_jdbc(left, url, target, mode="overwrite")
    stored = jdbc.read_jdbc(spark, url, table=target).select(*left.columns)
    stored.createOrReplaceTempView(view)
    return stored


# ---------------------------------------------------------------- metadata

def employees_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.describe(load(spark, data_dir, "employees"))


EMPLOYEES_DESCRIBE_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date' WHEN 'VARCHAR' THEN 'string'
                      ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM employees) AS row_count
FROM duckdb_columns() WHERE table_name = 'employees'
"""


# ---------------------------------------------------------------- filters and labels

def senior_engineer_status_counts(spark: SparkSession, data_dir: str,
                                  as_of: dt.date = dt.date(2000, 1, 1)) -> DataFrame:
    titles = filters.matching(load(spark, data_dir, "titles"), title="Senior Engineer")
    return aggregates.count_by(tenure_status(titles, "to_date", as_of), ["status"])


SENIOR_ENGINEER_STATUS_COUNTS_SQL = """
SELECT CASE WHEN to_date = DATE '9999-01-01' THEN 'current'
            WHEN to_date < DATE '2000-01-01' THEN 'left' END AS status, count(*) AS n
FROM titles WHERE title = 'Senior Engineer' GROUP BY 1
"""


def name_range_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = load(spark, data_dir, "employees")
    kept = filters.range_by_category(employees, "last_name", "gender", {"F": ("A", "K"), "M": ("L", "Z")})
    return aggregates.count_by(kept, ["gender", "first_name"])


NAME_RANGE_BY_GENDER_SQL = """
SELECT gender, first_name, count(*) AS n FROM employees
WHERE (gender = 'F' AND last_name BETWEEN 'A' AND 'K') OR (gender = 'M' AND last_name BETWEEN 'L' AND 'Z')
GROUP BY gender, first_name
"""


def name_prefix_match_ci(spark: SparkSession, data_dir: str, prefix: str = "ka") -> DataFrame:
    employees = filters.starts_with_ci(load(spark, data_dir, "employees"), "last_name", prefix)
    titles = current_titles(load(spark, data_dir, "titles")).select("emp_no", "title")
    return (employees.select("emp_no", "first_name", "last_name")
            .join(titles, "emp_no", "left")
            .select("emp_no", "first_name", "last_name", "title"))


NAME_PREFIX_MATCH_CI_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, t.title
FROM employees e LEFT JOIN titles t ON t.emp_no = e.emp_no AND t.to_date = DATE '9999-01-01'
WHERE starts_with(lower(e.last_name), 'ka')
"""


def title_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows for which the mixed predicate is true under three-valued logic."""
    predicate = (
        "((title IN ('Manager', 'Technique Leader') OR from_date BETWEEN DATE'1995-01-01' AND DATE'1995-12-31')"
        " AND NOT (to_date = DATE'9999-01-01') AND title <> 'Staff')"
        " OR (to_date IS NULL AND title = 'Engineer')"
    )
    return filters.where(load(spark, data_dir, "titles"), predicate)


TITLE_PREDICATES_SQL = """
SELECT * FROM titles
WHERE ((title IN ('Manager', 'Technique Leader') OR from_date BETWEEN DATE '1995-01-01' AND DATE '1995-12-31')
       AND NOT (to_date = DATE '9999-01-01') AND title <> 'Staff')
   OR (to_date IS NULL AND title = 'Engineer')
"""


# ---------------------------------------------------------------- joins and counts

def employee_current_title(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = load(spark, data_dir, "employees").select("emp_no", "first_name", "last_name")
    titles = current_titles(load(spark, data_dir, "titles")).select("emp_no", "title", "from_date")
    return employees.join(titles, "emp_no").select("emp_no", "first_name", "last_name", "title", "from_date")


EMPLOYEE_CURRENT_TITLE_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, t.title, t.from_date
FROM employees e JOIN titles t ON t.emp_no = e.emp_no WHERE t.to_date = DATE '9999-01-01'
"""


NAME_PAIRS = [("Arlo", "Kalo"), ("Wren", "Mimar"), ("Soren", "Tomi")]


def name_pair_salaries(spark: SparkSession, data_dir: str, pairs=tuple(NAME_PAIRS)) -> DataFrame:
    """Salary rows of employees whose (first_name, last_name) is a listed pair."""
    employees = load(spark, data_dir, "employees")
    wanted = F.struct("first_name", "last_name").isin([F.struct(F.lit(a), F.lit(b)) for a, b in pairs])
    ids = employees.filter(wanted).select("emp_no")
    return load(spark, data_dir, "salaries").join(ids, "emp_no", "left_semi")


NAME_PAIR_SALARIES_SQL = """
SELECT s.* FROM salaries s WHERE s.emp_no IN (
  SELECT emp_no FROM employees
  WHERE (first_name, last_name) IN (('Arlo', 'Kalo'), ('Wren', 'Mimar'), ('Soren', 'Tomi')))
"""


def salary_rows_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rows per employee; counted before the join so only one row per id moves."""
    counts = aggregates.count_by(load(spark, data_dir, "salaries"), ["emp_no"])
    employees = load(spark, data_dir, "employees").select("emp_no", "first_name", "last_name")
    return employees.join(counts, "emp_no").select("emp_no", "first_name", "last_name", "n")


SALARY_ROWS_PER_EMPLOYEE_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, c.n
FROM employees e JOIN (SELECT emp_no, count(*) AS n FROM salaries GROUP BY emp_no) c ON c.emp_no = e.emp_no
"""


def engineer_title_counts(spark: SparkSession, data_dir: str,
                          titles_wanted=("Engineer", "Senior Engineer")) -> DataFrame:
    titles = filters.in_values(load(spark, data_dir, "titles"), "title", titles_wanted)
    counts = aggregates.count_by(titles, ["emp_no"])
    employees = load(spark, data_dir, "employees").select("emp_no", "last_name")
    return employees.join(counts, "emp_no").select("emp_no", "last_name", "n")


ENGINEER_TITLE_COUNTS_SQL = """
SELECT e.emp_no, e.last_name, c.n FROM employees e JOIN (
  SELECT emp_no, count(*) AS n FROM titles WHERE title IN ('Engineer', 'Senior Engineer') GROUP BY emp_no
) c ON c.emp_no = e.emp_no
"""


LISTED_TITLES = ["Manager", "Technique Leader", "Senior Staff", "Intern"]


def title_counts_with_zeros(spark: SparkSession, data_dir: str, titles_wanted=tuple(LISTED_TITLES)) -> DataFrame:
    """Current holders per listed title; a listed title with none gets 0."""
    titles = current_titles(load(spark, data_dir, "titles")).filter(F.col("title").isin(list(titles_wanted)))
    counts = aggregates.count_by(titles, ["title"])
    listed = spark.createDataFrame([(t,) for t in titles_wanted], "title string")
    return (listed.join(counts, "title", "left")
            .select("title", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


TITLE_COUNTS_WITH_ZEROS_SQL = """
SELECT l.title, count(t.emp_no) AS n
FROM (VALUES ('Manager'), ('Technique Leader'), ('Senior Staff'), ('Intern')) l(title)
LEFT JOIN titles t ON t.title = l.title AND t.to_date = DATE '9999-01-01'
GROUP BY l.title
"""


def top_paid_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current title, the holders whose single highest salary is the title's maximum.

    Salaries are reduced to one maximum per employee before the join, and the
    per-title maxima (one row per title) are joined back on (title, salary).
    """
    best = load(spark, data_dir, "salaries").groupBy("emp_no").agg(F.max("salary").alias("salary"))
    holders = current_titles(load(spark, data_dir, "titles")).select("title", "emp_no").distinct()
    paid = holders.join(best, "emp_no")
    return ranking.max_rows_per_group(paid, ["title"], "salary").select("title", "emp_no", "salary")


TOP_PAID_PER_TITLE_SQL = """
WITH paid AS (
  SELECT DISTINCT t.title, s.emp_no, s.salary
  FROM titles t JOIN salaries s ON s.emp_no = t.emp_no WHERE t.to_date = DATE '9999-01-01')
SELECT title, emp_no, salary FROM paid p
WHERE salary = (SELECT max(salary) FROM paid q WHERE q.title = p.title)
"""


def longest_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    top = ranking.largest_groups(load(spark, data_dir, "salaries"), "emp_no")
    employees = load(spark, data_dir, "employees").select("emp_no", "last_name")
    return top.join(employees, "emp_no", "left").select("emp_no", "last_name", "n")


LONGEST_SALARY_HISTORY_SQL = """
WITH c AS (SELECT emp_no, count(*) AS n FROM salaries GROUP BY emp_no)
SELECT c.emp_no, e.last_name, c.n FROM c LEFT JOIN employees e ON e.emp_no = c.emp_no
WHERE c.n = (SELECT max(n) FROM c)
"""


def mean_titles_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.mean_group_size(load(spark, data_dir, "titles"), "emp_no", "mean_titles")


MEAN_TITLES_PER_EMPLOYEE_SQL = """
SELECT avg(n) AS mean_titles FROM (SELECT emp_no, count(*) AS n FROM titles GROUP BY emp_no)
"""


def frequent_salary_changes(spark: SparkSession, data_dir: str, min_rows: int = 15) -> DataFrame:
    counts = aggregates.count_by(load(spark, data_dir, "salaries"), ["emp_no"]).filter(F.col("n") > min_rows)
    employees = load(spark, data_dir, "employees").select("emp_no", "first_name", "last_name", "hire_date")
    return employees.join(counts, "emp_no").select("emp_no", "first_name", "last_name", "hire_date", "n")


FREQUENT_SALARY_CHANGES_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, e.hire_date, c.n FROM employees e
JOIN (SELECT emp_no, count(*) AS n FROM salaries GROUP BY emp_no HAVING count(*) > 15) c ON c.emp_no = e.emp_no
"""


# ---------------------------------------------------------------- integrity

def salary_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.duplicate_keys(load(spark, data_dir, "salaries"), ["emp_no", "from_date"])


SALARY_DUPLICATE_KEYS_SQL = """
SELECT emp_no, from_date, count(*) AS n FROM salaries GROUP BY emp_no, from_date
HAVING count(*) > 1 OR emp_no IS NULL OR from_date IS NULL
"""


def orphan_salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.orphans(load(spark, data_dir, "salaries"), load(spark, data_dir, "employees"), "emp_no")


ORPHAN_SALARY_ROWS_SQL = """
SELECT s.* FROM salaries s WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_no = s.emp_no)
"""


def employee_rules() -> dict[str, Column]:
    """Column rules of the declared employees table."""
    return {
        "gender_enum": ~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False)),
        "first_name_length": F.length("first_name") > 14,
        "last_name_length": F.length("last_name") > 16,
        "hire_before_birth": F.col("hire_date") < F.col("birth_date"),
        "null_name": F.col("first_name").isNull() | F.col("last_name").isNull(),
    }


def employee_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.violations(load(spark, data_dir, "employees"), employee_rules(), ["emp_no"])


EMPLOYEE_DOMAIN_VIOLATIONS_SQL = """
SELECT emp_no, 'gender_enum' AS rule FROM employees WHERE gender IS NULL OR gender NOT IN ('M', 'F')
UNION ALL SELECT emp_no, 'first_name_length' FROM employees WHERE length(first_name) > 14
UNION ALL SELECT emp_no, 'last_name_length' FROM employees WHERE length(last_name) > 16
UNION ALL SELECT emp_no, 'hire_before_birth' FROM employees WHERE hire_date < birth_date
UNION ALL SELECT emp_no, 'null_name' FROM employees WHERE first_name IS NULL OR last_name IS NULL
"""


# ---------------------------------------------------------------- changes

def _snapshot(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and return the snapshot read back."""
    path = files.write(df, out_dir or work_dir(spark, name))
    return spark.read.parquet(path)


def normalize_title_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spell every variant of Senior Engineer (case, surrounding spaces) canonically."""
    titles = load(spark, data_dir, "titles")
    variant = F.lower(F.trim(F.col("title"))) == F.lit("senior engineer")
    return _snapshot(spark, changes.update_where(titles, variant, {"title": "Senior Engineer"}),
                     "normalize_title_text", out_dir)


NORMALIZE_TITLE_TEXT_SQL = """
SELECT emp_no, CASE WHEN lower(trim(title)) = 'senior engineer' THEN 'Senior Engineer' ELSE title END AS title,
       from_date, to_date FROM titles
"""


def delete_ended_titles(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(1995, 1, 1),
                        out_dir: str | None = None) -> DataFrame:
    titles = load(spark, data_dir, "titles")
    return _snapshot(spark, changes.delete_where(titles, F.col("to_date") < F.lit(as_of)),
                     "delete_ended_titles", out_dir)


DELETE_ENDED_TITLES_SQL = """
SELECT * FROM titles WHERE NOT coalesce(to_date < DATE '1995-01-01', false)
"""
