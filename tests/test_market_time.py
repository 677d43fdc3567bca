import datetime as dt

import pytest
from pyspark.sql import functions as F

from nodal.functions.market_time import day_length_hours, market_hour_start, parse_hour, parse_market_date

CASES = [
    ("01/05/2026", "1", dt.datetime(2026, 1, 5, 5)),
    ("03/17/2026", "1", dt.datetime(2026, 3, 17, 4)),
    ("03/17/2026", "24", dt.datetime(2026, 3, 18, 3)),
    ("03/17/2026", "25", dt.datetime(2026, 3, 18, 4)),
    ("03/08/2026", "3", dt.datetime(2026, 3, 8, 7)),
    ("03/08/2026", "4", dt.datetime(2026, 3, 8, 7)),
    ("11/01/2026", "2", dt.datetime(2026, 11, 1, 5)),
    ("11/01/2026", "3", dt.datetime(2026, 11, 1, 7)),
    ("11/02/2025", "02", dt.datetime(2025, 11, 2, 5)),
    ("11/02/2025", "02X", None),
    ("3/7/2026", "7", dt.datetime(2026, 3, 7, 11)),
    ("03/17/2026", "0", dt.datetime(2026, 3, 17, 3)),
    ("13/01/2026", "1", None),
    ("03/17/20260", "1", None),
]


@pytest.mark.parametrize("date_text,hour_text,expected", CASES)
def test_market_hour_start(spark, date_text, hour_text, expected):
    df = spark.createDataFrame([(date_text, hour_text)], "d string, h string")
    got = df.select(market_hour_start(parse_market_date("d"), parse_hour("h")).alias("t")).first()["t"]
    assert got == expected


def test_day_lengths(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 8),), (dt.date(2025, 11, 2),), (dt.date(2026, 3, 17),)], "d date")
    got = [r[0] for r in df.select(day_length_hours("d")).collect()]
    assert got == [23, 25, 24]


def test_hour_labels(spark):
    df = spark.createDataFrame([("01",), ("7",), ("02X",), ("",)], "h string")
    assert [r[0] for r in df.select(parse_hour("h")).collect()] == [1, 7, None, None]
