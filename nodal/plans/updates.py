"""Carrying newly landed report files through all stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.functions.market_time import local_date
from nodal.operators import quality, staging
from nodal.plans.reports import land_reports
from nodal.plans.warehouse import read_daily, read_hourly, refresh_daily, refresh_hourly
from nodal.schemas import DAILY_COLUMNS, LANDED
from nodal.session import run_folder, use_utc
from nodal.sinks.stored import StoredTable
from nodal.sources.reports import records_from_lines
from nodal.sources.tables import landed_rows, report_lines
from nodal.streaming.hourly_job import StreamLayout, read_results, refresh_stream

_GRAIN = ["market_date", "location_name"]


def _landing_copy(spark: SparkSession, tables_dir: str, root: str) -> str:
    """A landing table of this run's own, since the given one is only read."""
    landing = f"{root}/landed_rows"
    landed_rows(spark, tables_dir).write.parquet(landing)
    return landing


def update_from_reports(spark: SparkSession, landing: str, records: DataFrame, root: str) -> DataFrame:
    """Land report files into the table at ``landing`` and bring its hourly and daily tables up to date.

    Rejected files go to ``root``/quarantine with their reasons, and the data
    tests' results to ``root``/data_tests. Only the days that new records
    touch are rewritten. Returns the daily rows to which a new record
    contributes, as they are now, and whether each is new or updated.
    """
    before = refresh_daily(spark, landing, refresh_hourly(spark, landing).folder)
    load = land_reports(records, landing, f"{root}/quarantine", "append")
    landed = staging.stage_prices(spark.read.schema(LANDED).parquet(landing))
    new = landed.where((F.col("load_id") == load.load_id) & F.col("market_timestamp_utc").isNotNull())
    touched = new.select(local_date("market_timestamp_utc").alias("market_date"), "location_name").distinct()
    known = read_daily(spark, before.folder).select(*_GRAIN, F.lit(True).alias("known"))
    # Fixed before the daily table is rewritten.
    touched = touched.join(known, _GRAIN, "left").checkpoint(eager=True)
    hourly = refresh_hourly(spark, landing)
    daily = refresh_daily(spark, landing, hourly.folder)
    tests = quality.quality_report(landed, read_hourly(spark, hourly.folder), read_daily(spark, daily.folder))
    tests.withColumn("run_at", F.lit(datetime.now(timezone.utc))).write.mode("append").parquet(f"{root}/data_tests")
    change = F.when(F.col("known"), "updated").otherwise("new").alias("change")
    return read_daily(spark, daily.folder).join(touched, _GRAIN).select(*DAILY_COLUMNS, change)


def daily_report_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the report files of ``report_lines`` and return the daily rows that they changed."""
    use_utc(spark)
    root = run_folder(spark, "report_update")
    landing = _landing_copy(spark, tables_dir, root)
    return update_from_reports(spark, landing, records_from_lines(report_lines(spark, tables_dir)), root)


def refresh_all(spark: SparkSession, landing: str, log: str, home: str) -> list[tuple[str, StoredTable, int]]:
    """Bring the hourly, daily and stream tables kept at ``home`` up to date; gives each one's name, state and rows."""
    hourly = refresh_hourly(spark, landing, f"{home}/hourly")
    daily = refresh_daily(spark, landing, hourly.folder, f"{home}/daily")
    stream = refresh_stream(spark, log, home=f"{home}/stream")
    tables = {
        "hourly": (hourly, read_hourly(spark, hourly.folder)),
        "daily": (daily, read_daily(spark, daily.folder)),
        "stream": (stream, read_results(spark, StreamLayout(stream.folder))),
    }
    return [(name, stored, rows.count()) for name, (stored, rows) in tables.items()]


def refresh_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored tables three times: at first, with nothing new, and after landing new report files.

    Reports what each run did to each table and how many rows it then has.
    """
    use_utc(spark)
    root = run_folder(spark, "refresh")
    landing, log = _landing_copy(spark, tables_dir, root), f"{tables_dir.rstrip('/')}/price_messages.parquet"
    done = []
    for run in (1, 2, 3):
        if run == 3:
            land_reports(records_from_lines(report_lines(spark, tables_dir)), landing, f"{root}/quarantine", "append")
        done += [(run, name, table.action, rows) for name, table, rows in refresh_all(spark, landing, log, f"{root}/tables")]
    return spark.createDataFrame(done, "run int, table_name string, action string, row_count bigint")
