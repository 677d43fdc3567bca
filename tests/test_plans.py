"""Plan shapes: pruning, partial aggregation, grouped limits and no Python on the warehouse path."""

from nodal.operators import marts, serving, staging
from nodal.plans import warehouse
from nodal.sources.tables import landed_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_mart_scans_four_columns_and_aggregates_before_the_shuffle(spark, data_dir):
    hourly = marts.hourly_by_location(staging.stage_prices(landed_rows(spark, f"{data_dir}/sf0.01")))
    text = plan(hourly)
    assert "ReadSchema: struct<market_date:string,hour_ending:string,location_name:string,locational_marginal_price:string>" in text
    assert "partial_sum" in text and "partial_max" in text
    assert "Python" not in text


def test_daily_table_date_filter_prunes_folders(spark, data_dir):
    _, daily = warehouse.stored_tables(spark, f"{data_dir}/sf0.01")
    text = plan(serving.day_rows(daily, "2026-03-08"))
    assert "PartitionFilters: [isnotnull(market_date" in text and "2026-03-08" in text


def test_top_per_day_limits_before_the_shuffle(spark, data_dir):
    _, daily = warehouse.stored_tables(spark, f"{data_dir}/sf0.01")
    text = plan(serving.top_locations_per_day(daily))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_daily_table_has_no_join_and_no_python(spark, data_dir):
    daily = warehouse.daily_table(spark, f"{data_dir}/sf0.01")
    text = plan(daily)
    assert "Join" not in text and "Python" not in text


def test_hourly_series_prunes_utc_day_folders(spark, data_dir):
    from nodal.plans import serving as jobs

    text = plan(jobs.hourly_series(spark, f"{data_dir}/sf0.01", "2026-03-08", "HUB.MERIDIAN"))
    assert "PartitionFilters: [isnotnull(day" in text
    assert "Python" not in text
