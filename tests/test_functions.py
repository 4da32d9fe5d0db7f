import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.functions import (format_date, is_home, month_of, parse_date, parse_int,
                                delay_days, is_late)


def _one(spark, expr, values, ddl="s STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_parse_int_valid(spark):
    assert _one(spark, parse_int, ["123", "0", "-456", "+5", "007"]) == [123, 0, -456, 5, 7]


def test_parse_int_invalid(spark):
    bad = ["abc", "12.34", "", " ", "123abc", None, " 5", "5\n", "2147483648", "1e6", "١٢"]
    assert _one(spark, parse_int, bad) == [-1] * len(bad)


def test_parse_int_limits(spark):
    assert _one(spark, parse_int, ["2147483647", "-2147483648"]) == [2147483647, -2147483648]


def test_parse_date(spark):
    good = _one(spark, parse_date, ["2024-08-15", "2000-01-01"])
    assert good == [dt.date(2024, 8, 15), dt.date(2000, 1, 1)]
    bad = ["invalid-date", "2024-02-31", "", " ", None, "2023-02-29", "2024-1-5", "2024",
           "2024-01-05T10:00", "05/07/2002", "n/a"]
    assert _one(spark, parse_date, bad) == [dt.date(1970, 1, 1)] * len(bad)


def test_month_and_format(spark):
    days = [dt.date(2024, 1, 15), dt.date(2024, 5, 15), dt.date(2024, 12, 15)]
    assert _one(spark, month_of, days, "d DATE") == [1, 5, 12]
    assert _one(spark, format_date, [dt.date(1970, 1, 1), None], "d DATE") == ["1970-01-01", None]


def test_is_home(spark):
    values = ["zz", "ZZ", "Zz", " zz", None, "fr"]
    assert _one(spark, is_home, values) == [True, True, True, False, False, False]


@pytest.mark.parametrize("recorded,late,delay", [
    ("2020-01-07 23:59:59", False, 6), ("2020-01-08 00:00:00", True, 7),
    ("2020-02-01 12:00:00", True, 31)])
def test_late_and_delay(spark, recorded, late, delay):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), dt.datetime.fromisoformat(recorded))],
                               "d DATE, r TIMESTAMP")
    row = df.select(is_late("r", "d"), delay_days("r", "d")).first()
    assert (row[0], row[1]) == (late, delay)
