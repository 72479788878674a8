"""Candy colour counts per state: the first lab job, raw counts to a ranked report."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import total_by
from quarry.tables import load


def state_color_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of ``count`` per (state, color) as written, largest total first."""
    candy = load(spark, data_dir, "candy_counts")
    return (total_by(candy, ["state", "color"], "count")
            .orderBy(F.col("total").desc_nulls_last(), "state", "color"))


STATE_COLOR_TOTALS_SQL = """
SELECT state, color, CAST(sum(count) AS BIGINT) AS total
FROM candy_counts GROUP BY state, color
"""


def one_state_totals(spark: SparkSession, data_dir: str, state: str = "KX") -> DataFrame:
    """Totals per colour for rows whose state equals ``state`` exactly."""
    candy = load(spark, data_dir, "candy_counts")
    return (total_by(candy, ["state", "color"], "count", where=F.col("state") == F.lit(state))
            .orderBy(F.col("total").desc_nulls_last(), "color"))


ONE_STATE_TOTALS_SQL = """
SELECT state, color, CAST(sum(count) AS BIGINT) AS total
FROM candy_counts WHERE state = 'KX' GROUP BY state, color
"""


def report(spark: SparkSession, data_dir: str) -> None:
    """Print every group largest first, then the number of groups."""
    totals = state_color_totals(spark, data_dir).cache()
    totals.show(totals.count(), truncate=False)
    print(f"groups: {totals.count()}")
    totals.unpersist()


if __name__ == "__main__":
    from quarry.session import build_session

    report(build_session(), sys.argv[1])
