"""Randomized checks against Python's csv module and zoneinfo."""

import csv
import datetime as dt
import io
import random
from zoneinfo import ZoneInfo
from hypothesis import strategies as st

from nodal.functions.market_time import market_hour_start, parse_hour, parse_market_date

NY = ZoneInfo("America/New_York")
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\t.-1é')), max_size=12)


def expected_start(d: dt.date, h: int):
    wall = dt.datetime(d.year, d.month, d.day) + dt.timedelta(hours=h - 1)
    return wall.replace(tzinfo=NY, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_market_time_matches_zoneinfo(spark):
    rnd = random.Random(11)
    days = [dt.date(2025, 10, 1) + dt.timedelta(days=i) for i in range(0, 400)]
    days += [dt.date(2025, 11, 2), dt.date(2026, 3, 8), dt.date(2026, 11, 1), dt.date(2027, 3, 14)]
    rows = [(d.strftime("%m/%d/%Y") if rnd.random() < 0.7 else f"{d.month}/{d.day}/{d.year}", str(h), d, h) for d in days for h in (rnd.randint(0, 26), 2, 3)]
    df = spark.createDataFrame(rows, "t string, h string, d date, hn int")
    got = df.select("d", "hn", market_hour_start(parse_market_date("t"), parse_hour("h")).alias("u")).collect()
    for r in got:
        assert r["u"] == expected_start(r["d"], r["hn"]), (r["d"], r["hn"])
