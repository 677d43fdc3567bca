"""Price analysis jobs over the stored hourly table and the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nodal.operators import history, landing, prices, staging, zones
from nodal.plans.warehouse import stored_tables
from nodal.session import run_folder, use_utc
from nodal.sources.tables import landed_rows


def price_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_by_hour_of_day(stored_tables(spark, tables_dir)[0])


def price_zones(spark: SparkSession, tables_dir: str, number: int = zones.ZONES) -> DataFrame:
    use_utc(spark)
    return zones.price_zones(price_by_hour_of_day(spark, tables_dir), number)


def hub_basis(spark: SparkSession, tables_dir: str, hub: str = prices.DEFAULT_HUB) -> DataFrame:
    return prices.hub_basis(stored_tables(spark, tables_dir)[0], hub)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged prices without repeated and superseded landings."""
    return staging.stage_prices(landing.landing_latest_rows(landed_rows(spark, tables_dir)))


def monthly_price_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated and superseded landings do not count."""
    return prices.monthly_price_components(_current(spark, tables_dir))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated and superseded landings do not count."""
    return prices.congestion_episodes(_current(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of each report record as a table, and return it; see ``history.known_at`` for reading it."""
    use_utc(spark)
    path = run_folder(spark, "price_history")
    history.price_history(landed_rows(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.correction_impact(landed_rows(spark, tables_dir))
