"""Event-log jobs: decoding, delivery checks, replay publishing and the hourly stream."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.operators import event_log, quality, reconcile, staging
from nodal.plans.warehouse import stored_tables
from nodal.session import run_folder, use_utc
from nodal.sources import messages as msg
from nodal.sources.tables import landed_rows, price_messages, replay_runs
from nodal.streaming import event_time as et
from nodal.streaming import repair
from nodal.streaming.hourly_job import StreamLayout, read_results, refresh_stream, stream_log_folder


log = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Raised when the event log does not hold exactly what was published."""


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return msg.decode_messages(price_messages(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.decoded_view(_decoded(spark, tables_dir))


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable messages to a table and return it."""
    use_utc(spark)
    path = run_folder(spark, "quarantine_messages")
    msg.malformed_messages(price_messages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def message_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return event_log.message_duplicates(price_messages(spark, tables_dir))


def verify_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the delivery report and return it."""
    use_utc(spark)
    path = run_folder(spark, "delivery_report")
    event_log.verify_delivery(replay_runs(spark, tables_dir), price_messages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def verify_delivery_or_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``verify_delivery``, then fail when any run is not ok."""
    report = verify_delivery(spark, tables_dir)
    bad = report.where(~F.col("ok")).count()
    if bad:
        raise DeliveryError(f"{bad} replay runs were not delivered exactly")
    return report


def undelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report events that a replay run failed to deliver; exactly those are published again, as new files of the log."""
    use_utc(spark)
    root, log_messages = run_folder(spark, "republished"), price_messages(spark, tables_dir)
    event_log.undelivered_events(replay_runs(spark, tables_dir), landed_rows(spark, tables_dir), log_messages).write.parquet(f"{root}/events")
    missing = spark.read.parquet(f"{root}/events")
    event_log.messages_to_append(missing, log_messages, datetime.now(timezone.utc)).write.parquet(f"{root}/price_messages")
    return missing.select("replay_id", "row_id", "source_file", "market_timestamp_utc", "location_id", "location_name", "lmp_total")


def repair_stream_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair a copy of the stored stream result and return its rows, each with what the repair did to it."""
    root = run_folder(spark, "repaired_stream")
    repair.store_result(stored_stream(spark, tables_dir), f"{root}/results")
    return repair.repair_result(spark, f"{root}/results", price_messages(spark, tables_dir), f"{root}/changes")


def replay_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return event_log.replay_order(landed_rows(spark, tables_dir))


def flush_sentinels(spark: SparkSession, tables_dir: str, offset_seconds: int = event_log.DEFAULT_SENTINEL_OFFSET_SECONDS) -> DataFrame:
    """Sentinels per file; files without any event time are reported in the log."""
    use_utc(spark)
    staged = staging.stage_prices(landed_rows(spark, tables_dir))
    missing = event_log.files_without_events(staged).count()
    if missing:
        log.error("%d report files have no event time; no flush sentinel can close their windows", missing)
    return event_log.flush_sentinels(staged, offset_seconds)


def batch_hourly_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return et.hourly_from_log(_decoded(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return et.late_messages(_decoded(spark, tables_dir))


def replay_lateness_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return et.lateness_by_run(replay_runs(spark, tables_dir), _decoded(spark, tables_dir))


def stream_hourly_lmp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly stream over the whole log and return its result table."""
    return stream_log_folder(spark, f"{tables_dir.rstrip('/')}/price_messages.parquet", et.WINDOW_MINUTES)


def stream_window_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same stream with 15-minute windows."""
    return stream_log_folder(spark, f"{tables_dir.rstrip('/')}/price_messages.parquet", 15)


def stored_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored result of the hourly stream over the log as it is now; the stream runs only when the log has changed."""
    stored = refresh_stream(spark, f"{tables_dir.rstrip('/')}/price_messages.parquet")
    return read_results(spark, StreamLayout(stored.folder))


def check_stream_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_stream_sink(stored_stream(spark, tables_dir))


def window_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.window_profile(stored_stream(spark, tables_dir))


def reconcile_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare stream and hourly table; write the comparison and its status counts."""
    hourly, _ = stored_tables(spark, tables_dir)
    path = run_folder(spark, "reconcile_hourly")
    cmp = reconcile.reconcile_paths(stored_stream(spark, tables_dir), hourly)
    cmp.write.mode("overwrite").parquet(f"{path}/comparison")
    stored = spark.read.parquet(f"{path}/comparison")
    reconcile.status_summary(stored).write.mode("overwrite").parquet(f"{path}/summary")
    return stored


def reconcile_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, daily = stored_tables(spark, tables_dir)
    return reconcile.reconcile_daily(stored_stream(spark, tables_dir), daily)


def publish_events(events: DataFrame, folder: str, sentinel: bool = True, offset_seconds: int = event_log.DEFAULT_SENTINEL_OFFSET_SECONDS) -> DataFrame:
    """Write each report's normalized events and its sentinel to the log at ``folder`` and return the log read back.

    Raises ``DeliveryError`` when the log does not hold what was published.
    """
    spark = events.sparkSession
    messages = event_log.replay_messages(events, sentinel, offset_seconds, file_order="record_number").checkpoint(eager=True)
    # Range-partitioned on (file, seq): each file's messages are written in
    # sequence, and a very large file is split over several tasks.
    (
        messages.repartitionByRange("source_file", "seq")
        .sortWithinPartitions("source_file", "seq")
        .withColumn("msg_offset", F.col("seq") - 1)
        .write.mode("overwrite")
        .partitionBy("source_file")
        .parquet(folder)
    )
    log = spark.read.parquet(folder)
    sent = messages.groupBy("source_file").agg(F.count(F.lit(1)).alias("sent"))
    got = log.groupBy("source_file").agg(F.count(F.lit(1)).alias("got"), F.count_distinct("seq").alias("seqs"))
    missing = sent.join(got, "source_file", "full_outer").where(
        F.col("got").isNull() | F.col("sent").isNull() | (F.col("got") != F.col("sent")) | (F.col("seqs") != F.col("sent"))
    )
    if missing.count():
        raise DeliveryError("the event log does not hold every published message")
    return log.select("source_file", "seq", "is_sentinel", "market_timestamp_utc", "location_id", "location_name", "payload")


def publish_replay_log(
    spark: SparkSession,
    tables_dir: str,
    sentinel: bool = True,
    offset_seconds: int = event_log.DEFAULT_SENTINEL_OFFSET_SECONDS,
) -> DataFrame:
    """Publish each report's events in replay order, then read the log back and check it.

    The log is written with one topic partition (folder) per report file,
    each file's messages in sequence. Raises ``DeliveryError`` when the log
    read back differs from what was published.
    """
    from nodal.operators import reports
    from nodal.sources.reports import records_from_lines
    from nodal.sources.tables import report_lines

    use_utc(spark)
    folder = run_folder(spark, "event_log")
    records = records_from_lines(report_lines(spark, tables_dir))
    events = reports.normalize_events(records, folder, keep_position=True).checkpoint(eager=True)
    if sentinel:
        no_time = events.groupBy("source_file").agg(F.count("market_timestamp_utc").alias("n")).where("n = 0").count()
        if no_time:
            raise ValueError(f"{no_time} report files have no event time, so no flush sentinel can be built")
    return publish_events(events, folder, sentinel, offset_seconds)
