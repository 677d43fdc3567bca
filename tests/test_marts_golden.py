"""The small hand-computed case: ties, weights, negative and missing prices, a day boundary."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from nodal.operators import marts, serving, staging
from tests.helpers import landed

D = Decimal


def golden(spark):
    rows = [
        {"location_name": "HUB", "hour_ending": "01", "locational_marginal_price": "30.00"},
        {"location_name": "HUB", "hour_ending": "02", "locational_marginal_price": "50.00"},
        {"location_name": "HUB", "hour_ending": "24", "locational_marginal_price": "50.00"},
        {"location_name": "NODE_A", "hour_ending": "01", "locational_marginal_price": "10.00"},
        {"location_name": "NODE_A", "hour_ending": "01", "locational_marginal_price": "20.00"},
        {"location_name": "NODE_A", "hour_ending": "02", "locational_marginal_price": "-6.00"},
        {"location_name": "NODE_B", "hour_ending": "01", "locational_marginal_price": "12.00"},
        {"location_name": "NODE_B", "hour_ending": "01", "locational_marginal_price": ""},
        {"location_name": "NODE_B", "hour_ending": "02", "locational_marginal_price": "n/a"},
        {"location_name": "HUB", "market_date": "03/18/2026", "hour_ending": "01", "locational_marginal_price": "25.50"},
    ]
    return staging.stage_prices(landed(spark, rows))


def test_hourly_rows(spark):
    hourly = marts.hourly_by_location(golden(spark))
    assert hourly.count() == 8
    a = hourly.where("location_name = 'NODE_A' and row_count = 2").first()
    assert a["avg_lmp_total"] == D("15.000000000") and a["max_lmp_total"] == D("20.000000000")
    b = hourly.where("location_name = 'NODE_B'").orderBy("window_start").collect()
    assert [r["row_count"] for r in b] == [2, 1]
    assert b[1]["avg_lmp_total"] is None and b[1]["max_lmp_total"] is None
    assert hourly.agg(F.sum("row_count")).first()[0] == 10


def test_daily_rows(spark):
    daily = marts.daily_summary(marts.hourly_by_location(golden(spark)))
    got = {(r["market_date"], r["location_name"]): r for r in daily.collect()}
    hub = got[(dt.date(2026, 3, 17), "HUB")]
    assert hub["avg_lmp_total_day"] == D("43.333333333")
    assert hub["peak_hourly_lmp_total"] == D("50.000000000")
    assert hub["peak_window_start"] == dt.datetime(2026, 3, 17, 5)
    assert hub["peak_window_end"] == dt.datetime(2026, 3, 17, 6)
    assert (hub["hours_included"], hub["source_rows_included"]) == (3, 3)
    a = got[(dt.date(2026, 3, 17), "NODE_A")]
    assert (a["avg_lmp_total_day"], a["peak_hourly_lmp_total"], a["peak_window_start"]) == (D("8.000000000"), D("20.000000000"), dt.datetime(2026, 3, 17, 4))
    b = got[(dt.date(2026, 3, 17), "NODE_B")]
    # An hour without any price still weighs in the day's average: 12 * 2 / 3.
    assert (b["avg_lmp_total_day"], b["peak_hourly_lmp_total"], b["hours_included"], b["source_rows_included"]) == (D("8.000000000"), D("12.000000000"), 2, 3)
    nxt = got[(dt.date(2026, 3, 18), "HUB")]
    assert (nxt["avg_lmp_total_day"], nxt["peak_window_start"], nxt["hours_included"]) == (D("25.500000000"), dt.datetime(2026, 3, 18, 4), 1)
    assert len(got) == 4


def test_peak_hour_ranks_are_distinct(spark):
    ranks = marts.peak_hour(marts.hourly_by_location(golden(spark))).where("location_name = 'HUB'").orderBy("window_start")
    assert [r["peak_hour_rank"] for r in ranks.collect()] == [3, 1, 2, 1]


def test_rounding_half_away_from_zero(spark):
    rows = [
        {"location_name": "X", "locational_marginal_price": "0.000000001"},
        {"location_name": "X", "locational_marginal_price": "0.000000000"},
        {"location_name": "Y", "locational_marginal_price": "-0.000000001"},
        {"location_name": "Y", "locational_marginal_price": "0.000000000"},
    ]
    hourly = marts.hourly_by_location(staging.stage_prices(landed(spark, rows)))
    got = {r["location_name"]: r["avg_lmp_total"] for r in hourly.collect()}
    assert got == {"X": D("0.000000001"), "Y": D("-0.000000001")}


def test_serving_on_golden(spark):
    daily = marts.daily_summary(marts.hourly_by_location(golden(spark)))
    kpi = serving.daily_kpis(daily, "2026-03-17").first()
    assert kpi["locations"] == 3 and kpi["top_peak_location"] == "HUB"
    ranking = serving.daily_ranking(daily, "2026-03-17").orderBy("position").collect()
    assert [r["location_name"] for r in ranking] == ["HUB", "NODE_A", "NODE_B"]
    assert serving.market_dates(daily).orderBy("position").first()["market_date"] == dt.date(2026, 3, 18)
    opts = {r["location_name"]: r["is_default"] for r in serving.location_options(daily, "2026-03-17").collect()}
    assert opts == {"HUB": True, "NODE_A": False, "NODE_B": False}


def test_hourly_series_for_a_chosen_location_and_date(spark):
    hourly = marts.hourly_by_location(golden(spark))
    daily = marts.daily_summary(hourly)
    rows = serving.hourly_series(hourly, daily, "2026-03-17", "NODE_A").orderBy("position").collect()
    assert [(r["window_start"], r["row_count"], r["position"]) for r in rows] == [
        (dt.datetime(2026, 3, 17, 4), 2, 1),
        (dt.datetime(2026, 3, 17, 5), 1, 2),
    ]
    # Hour 24 of the 17th starts on the 18th in UTC but belongs to the 17th in New York.
    hub = serving.hourly_series(hourly, daily, "2026-03-17", "HUB").collect()
    assert len(hub) == 3
    assert serving.top_locations_by_peak(daily, "2026-03-18", 10).count() == 1
