"""Price findings on rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

from nodal.operators import quality, serving

HOURLY = "location_name string, window_start timestamp, avg_lmp_total decimal(38,9), max_lmp_total decimal(38,9)"
START = dt.datetime(2025, 10, 1, 4)


def hourly(spark, rows):
    made = [(name, START + dt.timedelta(hours=h), *(None if v is None else Decimal(v) for v in (avg, top))) for name, h, avg, top in rows]
    return spark.createDataFrame(made, HOURLY)


def test_spread_names_the_first_of_equal_locations_and_skips_unpriced_hours(spark):
    rows = [("B", 0, 30, 30), ("A", 0, 30, 30), ("C", 0, -5, 1), ("D", 0, None, None), ("A", 1, None, None)]
    (found,) = serving.hourly_price_spread(hourly(spark, rows)).collect()
    assert (found["locations"], found["spread"], found["highest_location"], found["lowest_location"]) == (3, 35, "A", "C")


def test_spike_needs_twice_the_level_of_at_least_twelve_priced_hours(spark):
    calm = [("A", h, 10, 10) for h in range(12)] + [("B", h, 10, 10) for h in range(11)]
    rows = [*calm, ("A", 12, 10, 20), ("A", 13, 10, Decimal("19.99")), ("B", 11, 10, 90)]
    found = serving.price_spikes(hourly(spark, rows)).collect()
    assert [(r["location_name"], r["window_start"], r["spike_ratio"]) for r in found] == [("A", START + dt.timedelta(hours=12), 2.0)]


def test_component_mismatch_ignores_rounding_and_missing_parts(spark):
    columns = ["lmp_total", "energy_component", "congestion_component", "marginal_loss_component"]
    prices = [("10.00", "8", "1", "1"), ("10.01", "8", "1", "1"), ("10.02", "8", "1", "1"), ("50", "8", None, "1")]
    text = ["source_file", "source_row_number", "location_id", "location_name", "location_type", "market_date", "hour_ending", "load_id", "row_id"]
    rows = [tuple(None if p is None else Decimal(p) for p in row) for row in prices]
    staged = spark.createDataFrame(rows, ", ".join(f"{c} decimal(38,9)" for c in columns))
    for name in text:
        staged = staged.selectExpr("*", f"'x' AS {name}")
    staged = staged.selectExpr("*", "timestamp'2025-10-01 04:00:00' AS market_timestamp_utc")
    assert [r["lmp_total"] for r in quality.component_mismatches(staged).collect()] == [Decimal("10.02")]
