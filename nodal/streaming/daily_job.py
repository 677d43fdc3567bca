"""Market-day summaries straight from the event stream, each appended once its day is over.

The job runs the hourly stream and keeps the hours of days that are not over
in its state. A day is over when the watermark reaches the New York midnight
that ends it: all its hours are closed then, and no later message can change
them. As in the hourly job, everything that batch ``b`` writes goes to folders
named for ``b``, so a batch that runs again after a failure replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.functions.market_time import MARKET_ZONE, local_date, local_midnight_utc
from nodal.schemas import DAILY_COLUMNS, STREAM_RESULT
from nodal.session import use_utc
from nodal.streaming import event_time as et
from nodal.streaming.hourly_job import HourlyStream, StreamLayout, message_stream_from_files, new_stream_layout

_DAYS = (
    "market_date date, location_name string, avg_lmp_total_day double, peak_hourly_lmp_total double, "
    "peak_window_start timestamp, peak_window_end timestamp, hours_included bigint, source_rows_included bigint"
)


def summarise_days(hours: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Stream hours rolled up to market days: average weighted by messages, and the peak hour, earliest on ties."""
    weighted = F.col("avg_lmp_total") * F.col("row_count")
    peak = F.struct(F.col("max_lmp_total").isNull(), F.negative("max_lmp_total"), F.col("window_start"))
    days = hours.groupBy(local_date("window_start", zone).alias("market_date"), "location_name").agg(
        (F.sum(weighted) / F.sum("row_count")).alias("avg_lmp_total_day"),
        F.max("max_lmp_total").alias("peak_hourly_lmp_total"),
        F.min_by(F.struct("window_start", "window_end"), peak).alias("peak"),
        F.count(F.lit(1)).alias("hours_included"),
        F.sum("row_count").alias("source_rows_included"),
    )
    return days.withColumns({"peak_window_start": F.col("peak.window_start"), "peak_window_end": F.col("peak.window_end")}).select(*DAILY_COLUMNS)


class DailyStream:
    """Applies one micro-batch to the hourly stream, then appends the days that it ended."""

    def __init__(self, layout: StreamLayout, delay_seconds: int = et.WATERMARK_DELAY_SECONDS, zone: str = MARKET_ZONE):
        self.layout, self.delay_seconds, self.zone = layout, delay_seconds, zone
        self.hourly = HourlyStream(layout, delay_seconds=delay_seconds)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.hourly(batch, batch_id)
        spark, layout = batch.sparkSession, self.layout
        hours = spark.read.schema(STREAM_RESULT).parquet(layout.batch(layout.results, batch_id))
        if batch_id:
            waiting = spark.read.schema(STREAM_RESULT).parquet(layout.batch(f"{layout.state}_days", batch_id - 1))
            hours = hours.unionByName(waiting)
        greatest = spark.read.parquet(f"{layout.batch(layout.state, batch_id)}/clock").first()["max_event_micros"]
        over = F.lit(False)
        if greatest is not None:
            watermark = F.timestamp_micros(F.lit(greatest - self.delay_seconds * 1_000_000))
            over = local_midnight_utc(F.date_add(local_date("window_start", self.zone), 1), self.zone) <= watermark
        summarise_days(hours.where(over), self.zone).write.mode("overwrite").parquet(layout.batch(f"{layout.root}/days", batch_id))
        hours.where(~over).write.mode("overwrite").parquet(layout.batch(f"{layout.state}_days", batch_id))


def run_daily_stream(messages: DataFrame, layout: StreamLayout, available_now: bool = True):
    """Start the stream on a new layout or where it stopped; with ``available_now`` it consumes what is there and stops."""
    writer = messages.writeStream.foreachBatch(DailyStream(layout)).option("checkpointLocation", layout.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_days(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Every day appended so far."""
    return spark.read.schema(_DAYS).parquet(f"{layout.root}/days/batch_id=*")


def stream_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the whole log and return the summaries of the days that are over."""
    use_utc(spark)
    layout = new_stream_layout(spark, "stream_days")
    query = run_daily_stream(message_stream_from_files(spark, f"{tables_dir.rstrip('/')}/price_messages.parquet"), layout)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_days(spark, layout)


# DuckDB statement of the finished days over a ``price_messages`` view.
STREAM_DAYS_SQL = et.stream_sql(60) + """
, dated AS (SELECT *, CAST(timezone('America/New_York', timezone('UTC', window_start)) AS DATE) AS market_date FROM stream)
SELECT market_date, location_name,
       sum(avg_lmp_total * row_count) / sum(row_count) AS avg_lmp_total_day, max(max_lmp_total) AS peak_hourly_lmp_total,
       first(window_start ORDER BY max_lmp_total DESC NULLS LAST, window_start) AS peak_window_start,
       first(window_start ORDER BY max_lmp_total DESC NULLS LAST, window_start) + INTERVAL 1 HOUR AS peak_window_end,
       count(*) AS hours_included, CAST(sum(row_count) AS BIGINT) AS source_rows_included
FROM dated
WHERE timezone('UTC', timezone('America/New_York', (market_date + 1)::TIMESTAMP)) <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM usable)
GROUP BY ALL
"""
