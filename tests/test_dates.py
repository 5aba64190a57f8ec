"""Date text layouts: what parses, to what, and what is rejected."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions import DATE_FORMS, expired_flag, is_valid_date_text, order_now, parse_date_text
from larder.operators.quality import date_validation

CASES = [
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("2024-03-05 14:45:30", dt.datetime(2024, 3, 5, 14, 45, 30)),
    ("2024-03-05T14:45:30", dt.datetime(2024, 3, 5, 14, 45, 30)),
    ("3/5/2024", dt.datetime(2024, 3, 5)),
    ("03/04/2020", dt.datetime(2020, 3, 4)),
    ("3/5/2024 14:45", dt.datetime(2024, 3, 5, 14, 45)),
    ("05-Mar-2024", dt.datetime(2024, 3, 5)),
    ("2020-06-14 23:59:59", dt.datetime(2020, 6, 14, 23, 59, 59)),
    ("13/04/2020", None), ("junk", None), ("1234", None), ("2024-02-30", None),
    ("2024-03-05 24:00:00", None), ("2024-03-05 10:00:60", None), ("05-Xyz-2024", None),
    ("2024-03-05 ", None), ("", None), (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_layouts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_date_text(F.col("t")).alias("p"),
                    is_valid_date_text(F.col("t")).alias("ok")).first()
    assert row["p"] == expected
    assert row["ok"] == (text is None or expected is not None)


def test_expiry_is_strictly_before_the_audit_day(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 6, 14, 23, 59, 59),), (dt.datetime(2020, 6, 15),),
                                (None,)], "e timestamp_ntz")
    flags = [r[0] for r in df.select(expired_flag(F.col("e"), "2020-06-15")).collect()]
    assert flags == ["Yes", "No", "No"]


def test_order_now_ignores_missing_and_nan_minimums(spark):
    df = spark.createDataFrame([(3, 3.0), (3, float("nan")), (3, None), (4, 3.0), (0, 0.0)],
                               "n bigint, m double")
    assert [r[0] for r in df.select(order_now(F.col("n"), F.col("m"))).collect()] == [
        True, False, False, False, True]


def test_each_layout_is_tried_once_per_date(spark):
    # Were the patterns nested in each other's conditions, a date would be matched hundreds of times.
    export = spark.createDataFrame([("1", "2024-03-05", "junk")], "inventoryid string, receive_date string, expire_date string")
    checked = date_validation(export)
    assert [r.value for r in checked.collect()] == ["junk"]
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("RLIKE") <= 2 * len(DATE_FORMS)
