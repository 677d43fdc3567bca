"""Each data test passes on clean rows and fails on a seeded defect."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from nodal.operators import marts, quality, staging
from nodal.schemas import DAILY_COLUMNS, HOURLY_COLUMNS
from tests.helpers import landed


def models(spark, rows):
    stg = staging.stage_prices(landed(spark, rows))
    hourly = marts.hourly_by_location(stg)
    return stg, hourly, marts.daily_summary(hourly)


def test_clean_rows_pass(spark):
    stg, hourly, daily = models(spark, [{"hour_ending": "01"}, {"hour_ending": "02", "location_name": "B"}])
    report = quality.quality_report(stg, hourly, daily)
    assert report.count() == 32
    assert report.where("status != 'pass'").count() == 0
    assert quality.check_not_null(stg, hourly, daily).where("not passed").count() == 0


def test_defects_fail(spark):
    stg, hourly, daily = models(
        spark,
        [
            {"hour_ending": "25"},
            {"hour_ending": "02X"},
            {"locational_marginal_price": "n/a", "location_name": "B"},
        ],
    )
    stg = stg.withColumn("market_type", F.when(F.col("hour_ending") == 25, "real-time").otherwise(F.col("market_type")))
    results = {r["test_name"]: r["failing_rows"] for r in quality.quality_report(stg, hourly, daily).collect()}
    assert results["range_staging_hour_ending"] == 1
    assert results["not_null_staging_hour_ending"] == 1
    assert results["not_null_staging_market_timestamp_utc"] == 1
    assert results["not_null_staging_lmp_total"] == 1
    assert results["accepted_values_staging_market_type"] == 1
    assert results["not_null_hourly_window_start"] == 1
    assert quality.check_accepted_values(stg).collect()[0]["market_type"] == "real-time"
    ranges = {(r["model"], r["value"]): r["failing_rows"] for r in quality.check_range(stg, daily).collect()}
    assert ranges == {("staging", 25): 1}


def test_grain_and_positive(spark):
    _, hourly, daily = models(spark, [{}])
    doubled = hourly.unionByName(hourly)
    bad = hourly.withColumn("row_count", F.lit(0).cast("bigint"))
    grains = quality.check_unique_grain(doubled, daily.unionByName(daily)).collect()
    assert sorted(r["model"] for r in grains) == ["daily", "hourly"] and all(r["record_count"] == 2 for r in grains)
    assert quality.check_positive(bad).count() == 1
    report = {r["test_name"]: r["status"] for r in quality.quality_report(staging.stage_prices(landed(spark, [{}])), doubled.unionByName(bad), daily).collect()}
    assert report["unique_grain_hourly"] == "fail" and report["positive_hourly_row_count"] == "fail"


def test_stream_sink_tests(spark):
    rows = [("HUB", dt.datetime(2026, 3, 17, 4), dt.datetime(2026, 3, 17, 5), 1.0, 1.0, 1), ("HUB", dt.datetime(2026, 3, 17, 4), dt.datetime(2026, 3, 17, 5), 1.0, 1.0, 0), (None, None, None, None, None, 2)]
    stream = spark.createDataFrame(rows, "location_name string, window_start timestamp, window_end timestamp, avg_lmp_total double, max_lmp_total double, row_count bigint")
    got = {r["test_name"]: (r["failing_rows"], r["status"]) for r in quality.check_stream_sink(stream).collect()}
    assert got == {
        "not_null_location_name": (1, "fail"),
        "not_null_window_start": (1, "fail"),
        "not_null_window_end": (1, "fail"),
        "not_null_row_count": (0, "pass"),
        "unique_grain": (1, "fail"),
        "positive_row_count": (1, "fail"),
    }
    profile = quality.window_profile(stream).orderBy("position").collect()
    assert [(r["row_count"], r["position"]) for r in profile] == [(2, 1), (1, 2)]


def test_layer_counts(spark):
    stg, hourly, daily = models(spark, [{}, {}, {"location_name": "B"}])
    got = {r["layer"]: r["row_count"] for r in quality.layer_row_counts({"raw": landed(spark, [{}, {}, {"location_name": "B"}]), "staging": stg, "hourly": hourly, "daily": daily}).collect()}
    assert got == {"raw": 3, "staging": 3, "hourly": 2, "daily": 2}
