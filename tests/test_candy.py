import pytest
from oracle import assert_same_rows

from quarry.plans import candy

CASES = [
    (candy.state_color_totals, candy.STATE_COLOR_TOTALS_SQL),
    (candy.one_state_totals, candy.ONE_STATE_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert assert_same_rows(job(spark, sf_dir), sql, sf_dir) > 0
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_sum_law(spark, sf_dir):
    from pyspark.sql import functions as F

    totals = candy.state_color_totals(spark, sf_dir).agg(F.sum("total")).first()[0]
    raw = spark.read.parquet(f"{sf_dir}/candy_counts.parquet").agg(F.sum("count")).first()[0]
    assert totals == raw


def test_largest_first(spark, sf_dir):
    rows = candy.state_color_totals(spark, sf_dir).collect()
    totals = [r.total for r in rows if r.total is not None]
    assert totals == sorted(totals, reverse=True)


def test_report_prints_every_group_and_their_number(spark, scratch, capsys):
    rows = [("KX", "red", 5), ("KX", "red", 2), ("AB", "a colour with a name longer than a column", 9)]
    spark.createDataFrame(rows, "state string, color string, count int").write.parquet(f"{scratch}/candy/candy_counts.parquet")
    candy.report(spark, f"{scratch}/candy")
    lines = [[cell.strip() for cell in line.strip("|").split("|")] for line in capsys.readouterr().out.splitlines() if line]
    assert [line for line in lines if len(line) == 3] == [["state", "color", "total"], ["AB", rows[2][1], "9"], ["KX", "red", "7"]]
    assert lines[-1] == ["groups: 2"]
