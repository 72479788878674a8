import pytest


def test_strict_dates(spark):
    from quarry.functions.parsing import strict_date

    df = spark.createDataFrame([("05/20/2019",), ("2019-05-20",), ("13/45/2018",), ("5/2/2019",), (None,), ("02/29/2019",)], "d string")
    got = [r[0] for r in df.select(strict_date("d", "MM/dd/yyyy")).collect()]
    import datetime as dt

    assert got == [dt.date(2019, 5, 20), None, None, None, None, None]


def test_week_one_at_year_end(spark):
    from pyspark.sql import functions as F

    assert spark.range(1).select(F.weekofyear(F.lit("2018-12-31").cast("date"))).first()[0] == 1
