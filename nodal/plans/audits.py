"""Audit and data-test jobs over the landing table and the tables built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.functions.values import load_number
from nodal.operators import landing, quality, staging
from nodal.plans.warehouse import newest_load_before_merge, stored_tables
from nodal.schemas import LANDED_COLUMNS
from nodal.session import path_exists, run_folder, use_utc
from nodal.sinks.tables import write_partitioned
from nodal.sources.tables import landed_rows

#: Folders of the current table; a merge rewrites those of the reports it carries.
REPORT_GROUPS = 64


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_prices(landed_rows(spark, tables_dir))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.duplicate_landings(landed_rows(spark, tables_dir))


def landing_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_revisions(landed_rows(spark, tables_dir))


def location_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.location_name_collisions(landed_rows(spark, tables_dir))


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.load_row_counts(landed_rows(spark, tables_dir))


def _current_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(", ".join([*(f"{c} string" for c in LANDED_COLUMNS), "report_group int"])).parquet(path)


def merge_into_current(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Merge landed rows into the current table at ``path``, newer loads replacing older rows.

    Reports are spread over ``REPORT_GROUPS`` folders by name. Only the
    folders of the reports that ``new_rows`` carries are read and rewritten;
    merging the same rows again changes nothing.
    """
    group = F.pmod(F.hash("source_file"), F.lit(REPORT_GROUPS))
    newest = landing.landing_latest_rows(new_rows).checkpoint(eager=True)
    rows = newest
    if path_exists(spark, path):
        touched = newest.select(group.alias("report_group")).distinct()
        rows = _current_rows(spark, path).join(touched, "report_group", "left_semi").select(*LANDED_COLUMNS).unionByName(newest)
    # Materialize before rewriting the folders it was read from.
    merged = landing.landing_latest_rows(rows).withColumn("report_group", group).checkpoint(eager=True)
    write_partitioned(merged, path, "report_group", "source_row_number", only_present_days=True)


def landing_latest_rows(spark: SparkSession, tables_dir: str, load_bound=None) -> DataFrame:
    """Build the current table (one row per file record, newest load) up to load ``L``, then merge the later loads into it."""
    use_utc(spark)
    landed = landed_rows(spark, tables_dir)
    later = F.coalesce(load_number("load_id") > newest_load_before_merge(landed, load_bound), F.lit(True))
    path = run_folder(spark, "landing_current")
    merge_into_current(spark, path, landed.where(~later))
    merge_into_current(spark, path, landed.where(later))
    return _current_rows(spark, path).select(*LANDED_COLUMNS)


def dst_hour_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.dst_hour_collisions(_staged(spark, tables_dir))


def incomplete_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.incomplete_days(stored_tables(spark, tables_dir)[1])


def approx_locations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.approx_locations_per_day(_staged(spark, tables_dir))


def _models(spark: SparkSession, tables_dir: str):
    hourly, daily = stored_tables(spark, tables_dir)
    return _staged(spark, tables_dir), hourly, daily


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(*_models(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_staged(spark, tables_dir))


def check_unique_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, hourly, daily = _models(spark, tables_dir)
    return quality.check_unique_grain(hourly, daily)


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg, _, daily = _models(spark, tables_dir)
    return quality.check_range(stg, daily)


def check_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_positive(stored_tables(spark, tables_dir)[0])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data tests; results are stored with the run time and returned."""
    import datetime as dt

    use_utc(spark)
    path = run_folder(spark, "data_tests")
    report = quality.quality_report(*_models(spark, tables_dir))
    report.withColumn("run_at", F.lit(dt.datetime.now(dt.timezone.utc))).write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("run_at")


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nodal.plans.replay import stored_stream

    stg, hourly, daily = _models(spark, tables_dir)
    layers = {
        "raw": landed_rows(spark, tables_dir),
        "staging": stg,
        "hourly": hourly,
        "daily": daily,
        "stream": stored_stream(spark, tables_dir),
    }
    return quality.layer_row_counts(layers)


def component_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.component_mismatches(_staged(spark, tables_dir))
