"""Serving jobs: dashboard queries over the stored daily and hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nodal.operators import serving
from nodal.plans.warehouse import current_tables, read_daily, read_hourly, stored_tables


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_tables(spark, tables_dir)[1]


def market_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.market_dates(_daily(spark, tables_dir))


def daily_kpis(spark: SparkSession, tables_dir: str, market_date=None) -> DataFrame:
    return serving.daily_kpis(_daily(spark, tables_dir), market_date)


def daily_ranking(spark: SparkSession, tables_dir: str, market_date=None) -> DataFrame:
    return serving.daily_ranking(_daily(spark, tables_dir), market_date)


def top_locations_by_average(spark: SparkSession, tables_dir: str, market_date=None, n: int = serving.DEFAULT_TOP_N) -> DataFrame:
    return serving.top_locations_by_average(_daily(spark, tables_dir), market_date, n)


def top_locations_by_peak(spark: SparkSession, tables_dir: str, market_date=None, n: int = serving.DEFAULT_TOP_N) -> DataFrame:
    return serving.top_locations_by_peak(_daily(spark, tables_dir), market_date, n)


def top_locations_per_day(spark: SparkSession, tables_dir: str, n: int = serving.DEFAULT_TOP_N) -> DataFrame:
    return serving.top_locations_per_day(_daily(spark, tables_dir), n)


def location_options(spark: SparkSession, tables_dir: str, market_date=None) -> DataFrame:
    return serving.location_options(_daily(spark, tables_dir), market_date)


def hourly_series(spark: SparkSession, tables_dir: str, market_date=None, location_name: str | None = None) -> DataFrame:
    hourly_path, daily_path = current_tables(spark, tables_dir)
    return serving.hourly_series(read_hourly(spark, hourly_path, with_day=True), read_daily(spark, daily_path), market_date, location_name)


def hourly_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.hourly_price_spread(stored_tables(spark, tables_dir)[0])


def price_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.price_spikes(stored_tables(spark, tables_dir)[0])
