"""Sending new report files through both paths, event stream and warehouse, and comparing the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.functions.market_time import local_date
from nodal.operators import landing, marts, reports, staging
from nodal.operators.prices import current_prices_sql
from nodal.operators.reconcile import TOLERANCE, close, reconcile_paths, same_price_sql
from nodal.plans.replay import publish_events
from nodal.plans.reports import new_load_id
from nodal.plans.warehouse import STORED_DAILY
from nodal.session import run_folder, use_utc
from nodal.sources.messages import decode_messages
from nodal.sources.reports import records_from_lines
from nodal.sinks.tables import write_partitioned
from nodal.sources.tables import landed_rows, price_messages, report_lines
from nodal.streaming.event_time import stream_result_per_log
from nodal.streaming.repair import REPAIRED_WINDOWS_SQL, repaired_windows

_GRAIN = ["source_file", "location_name", "window_start"]


def warehouse_hours(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """The hourly table of each accepted file by itself."""
    landed = reports.stamp_loads(reports.data_records(records, accepted), new_load_id())
    parts = marts.hourly_partials(staging.stage_prices(landed), ["source_file"])
    return marts.finish_hourly(parts, by=["source_file"])


def stream_hours(log: DataFrame) -> DataFrame:
    """The stream result of each file's messages by themselves, read in sequence."""
    messages = log.select(
        F.lit(0).alias("msg_partition"),
        F.col("seq").alias("msg_offset"),
        F.lit(None).cast("timestamp").alias("published_at"),
        "payload",
        "source_file",
    )
    return stream_result_per_log(decode_messages(messages, keep=["source_file"]), "source_file")


def certify_files(files: DataFrame, log: DataFrame, warehouse: DataFrame, stream: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per file: the sizes of both results, the hours on which they agree, and a verdict.

    ``files`` has ``accepted`` and ``data_records``; ``log``, ``warehouse`` and
    ``stream`` hold rows of accepted files only.
    """
    batch = warehouse.select(*_GRAIN, *(F.col(c).alias(f"batch_{c}") for c in ("row_count", "avg_lmp_total", "max_lmp_total")))
    agree = F.col("row_count") == F.col("batch_row_count")
    for price in ("avg_lmp_total", "max_lmp_total"):
        agree &= close(price, f"batch_{price}", tolerance)
    count = lambda rows, name: rows.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))
    counts = [
        count(log, "delivered_messages"),
        count(warehouse, "warehouse_hours"),
        count(stream, "stream_hours"),
        count(stream.join(batch, _GRAIN).where(agree), "matching_hours"),
    ]
    out = files.select("source_file", "accepted", F.col("data_records").alias("landed_records"))
    for counted in counts:
        out = out.join(counted, "source_file", "left")
    published = F.col("accepted") & F.col("delivered_messages").isNotNull()
    names = ["landed_records", "delivered_messages", "warehouse_hours", "stream_hours", "matching_hours"]
    out = out.withColumns({c: F.when(published, F.coalesce(c, F.lit(0).cast("bigint"))) for c in names[:1] + names[2:]})
    same = (F.col("warehouse_hours") == F.col("stream_hours")) & (F.col("stream_hours") == F.col("matching_hours"))
    status = F.when(~F.col("accepted"), "rejected").when(F.col("delivered_messages").isNull(), "no_events").when(same, "match").otherwise("mismatch")
    return out.select("source_file", *names, status.alias("status"))


def two_path_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each accepted report to the log, compute its hours on both paths, write them and compare.

    Fails when the log read back lacks a message.
    """
    use_utc(spark)
    root = run_folder(spark, "two_paths")
    records = records_from_lines(report_lines(spark, tables_dir))
    files = reports.file_structure(records).checkpoint(eager=True)
    accepted = files.where("accepted").select("source_file")
    events = reports.normalize_events(records.join(accepted, "source_file", "left_semi"), root, keep_position=True).checkpoint(eager=True)
    timed = events.where(F.col("market_timestamp_utc").isNotNull()).select("source_file").distinct()
    log = publish_events(events.join(timed, "source_file", "left_semi"), f"{root}/event_log")
    warehouse_hours(records, accepted).write.parquet(f"{root}/warehouse_hours")
    stream_hours(log).write.parquet(f"{root}/stream_hours")
    return certify_files(files, log, spark.read.parquet(f"{root}/warehouse_hours"), spark.read.parquet(f"{root}/stream_hours"))


PUBLISHED, HELD = "published", "held"
_CERTIFIED = f"{STORED_DAILY}, hours_agreeing bigint, stream_only_hours bigint, status string"


def certify_days(hourly: DataFrame, stream: DataFrame) -> DataFrame:
    """The daily table of the warehouse hours, each day with how far the stream agrees and whether it may be published."""
    compared = reconcile_paths(stream, hourly.where(F.col("window_start").isNotNull()))
    agreement = compared.groupBy(local_date("window_start").alias("market_date"), "location_name").agg(
        F.count_if(F.col("status") == "match").alias("hours_agreeing"), F.count_if(F.col("status") == "stream_only").alias("stream_only_hours")
    )
    whole = (F.col("hours_agreeing") == F.col("hours_included")) & (F.col("stream_only_hours") == 0)
    days = marts.daily_summary(hourly).join(agreement, ["market_date", "location_name"], "left").fillna(0, ["hours_agreeing", "stream_only_hours"])
    return days.withColumn("status", F.when(whole, PUBLISHED).otherwise(HELD))


def publish_certified_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the days on which stream and warehouse agree in every hour, hold back the others, and return both.

    Repeated landings and late or repeated messages hold nothing back: both
    sides count each report record once, with its latest values. Published
    days form a daily table of their own, which the serving queries can read.
    """
    use_utc(spark)
    root = run_folder(spark, "certified_days")
    current = landing.landing_latest_rows(landed_rows(spark, tables_dir))
    marts.hourly_by_location(staging.stage_prices(current)).write.parquet(f"{root}/warehouse_hours")
    days = certify_days(spark.read.parquet(f"{root}/warehouse_hours"), repaired_windows(price_messages(spark, tables_dir))).checkpoint(eager=True)
    tables = []
    for status in (PUBLISHED, HELD):
        write_partitioned(days.where(F.col("status") == status), f"{root}/{status}", "market_date", "location_name")
        tables.append(spark.read.schema(_CERTIFIED).parquet(f"{root}/{status}").select(*days.columns))
    return tables[0].unionByName(tables[1])


# DuckDB statement of the certified days over ``landed_rows`` and ``price_messages`` views.
CERTIFIED_DAYS_SQL = REPAIRED_WINDOWS_SQL + current_prices_sql().replace("WITH ", ", ", 1) + marts._HOURLY_CTE + f"""
, compared AS (
  SELECT CAST(timezone('America/New_York', timezone('UTC', coalesce(s.window_start, b.window_start))) AS DATE) AS market_date,
         coalesce(s.location_name, b.location_name) AS location_name, b.row_count IS NULL AS stream_only,
         coalesce(s.row_count = b.row_count, false) AND {same_price_sql("s.avg_lmp_total", "CAST(b.avg_lmp_total AS DOUBLE)")}
           AND {same_price_sql("s.max_lmp_total", "CAST(b.max_lmp_total AS DOUBLE)")} AS agrees
  FROM repaired s FULL OUTER JOIN (SELECT * FROM hourly_out WHERE window_start IS NOT NULL) b
    ON s.location_name = b.location_name AND s.window_start = b.window_start
), agreement AS (
  SELECT market_date, location_name, count(*) FILTER (WHERE agrees) AS hours_agreeing, count(*) FILTER (WHERE stream_only) AS stream_only_hours
  FROM compared GROUP BY ALL
)
SELECT d.*, hours_agreeing, stream_only_hours, CASE WHEN hours_agreeing = hours_included AND stream_only_hours = 0 THEN 'published' ELSE 'held' END AS status
FROM rolled_out d JOIN agreement a ON d.market_date = a.market_date AND d.location_name = a.location_name
"""
