"""The hourly event-time stream over the price event log.

``readStream`` consumes the log (Parquet files arriving in a folder, or a
Kafka topic from the earliest offset) and ``foreachBatch`` applies the
per-message watermark of ``nodal.streaming.event_time`` to each
micro-batch. Between batches the job keeps, under its state folder, the
greatest event time seen and the partial aggregates of windows still open.
Every write of batch ``b`` goes to a folder named for ``b`` and replaces it,
so a batch replayed after a failure rewrites the same files: each closed
window is appended to the result table exactly once, and late messages are
recorded per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.schemas import PRICE_MESSAGES, STREAM_RESULT
from nodal.session import path_exists, run_folder, use_utc
from nodal.sinks.stored import StoredTable, home_folder, keep_current
from nodal.sources.messages import decode_messages
from nodal.streaming import event_time as et

_PARTIAL_SCHEMA = (
    "location_name string, window_start timestamp, window_end timestamp, "
    "price_sum double, price_count bigint, price_max double, row_count bigint"
)


_CLOCK_SCHEMA = "max_event_micros bigint, last struct<published: bigint, msg_partition: int, msg_offset: bigint>"


class LogOrderError(RuntimeError):
    """Raised when a micro-batch reaches back before the messages of earlier ones, whose windows may be closed."""


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one stream deployment: offsets checkpoint, state, results and late messages."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    def batch(self, base: str, batch_id: int) -> str:
        return f"{base}/batch_id={batch_id}"


def message_stream_from_files(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read log files (Parquet, the message-log schema) as a stream.

    By default a micro-batch takes all files that are there, so their order
    and number do not matter. Limit ``files_per_trigger`` only for a log whose
    files follow its publish order.
    """
    reader = spark.readStream.schema(PRICE_MESSAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(_as_glob(path))


def _as_glob(path: str) -> str:
    """A file stream source needs a folder or a glob; a single file becomes a glob matching itself."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def message_stream_from_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read the topic from the earliest offset; needs the Kafka connector on the classpath."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("payload"),
    )


class HourlyStream:
    """Applies one micro-batch of the log to the stream state."""

    def __init__(
        self,
        layout: StreamLayout,
        window_minutes: int = et.WINDOW_MINUTES,
        delay_seconds: int = et.WATERMARK_DELAY_SECONDS,
        emit=None,
    ):
        """``emit(windows, batch_id)``, when given, also delivers each batch's closed windows to another sink."""
        self.layout = layout
        self.window_minutes = et.check_window(window_minutes)
        self.delay_seconds = delay_seconds
        self.emit = emit

    def _previous_state(self, spark: SparkSession, batch_id: int):
        """Greatest event time, last log position and open windows written by the batch before this one, if any."""
        for b in range(batch_id - 1, -1, -1):
            folder = self.layout.batch(self.layout.state, b)
            if path_exists(spark, f"{folder}/clock/_SUCCESS"):
                clock = spark.read.parquet(f"{folder}/clock").first()
                opened = spark.read.schema(_PARTIAL_SCHEMA).parquet(f"{folder}/open")
                return clock["max_event_micros"], clock["last"], opened
        return None, None, spark.createDataFrame([], _PARTIAL_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        use_utc(spark)
        prior_max, prior_last, opened = self._previous_state(spark, batch_id)
        decoded = decode_messages(batch)
        marked = et.with_watermark(decoded, self.delay_seconds, self.window_minutes, prior_max).persist()
        try:
            place = F.struct(F.unix_micros("published_at").alias("published"), "msg_partition", "msg_offset")
            batch_max, first, last = marked.agg(F.max(F.unix_micros("event_time")), F.min(place), F.max(place)).first()
            if first and prior_last and tuple(first) < tuple(prior_last):
                raise LogOrderError(f"batch {batch_id} holds messages published before the last one counted, {tuple(prior_last)}")
            seen = [v for v in (prior_max, batch_max) if v is not None]
            new_max = max(seen) if seen else None
            counted = marked.where(~F.col("is_control") & ~F.col("is_late"))
            merged = et.merge_partials(opened.unionByName(et.partial_windows(counted))).persist()
            if new_max is None:
                closes = F.lit(False)
            else:
                closes = F.col("window_end") <= F.timestamp_micros(F.lit(new_max - self.delay_seconds * 1_000_000))
            result_path = self.layout.batch(self.layout.results, batch_id)
            et.finish_windows(merged.where(closes)).write.mode("overwrite").parquet(result_path)
            if self.emit is not None:
                self.emit(spark.read.schema(STREAM_RESULT).parquet(result_path), batch_id)
            marked.where(F.col("is_late")).select(
                "msg_partition", "msg_offset", "location_name", "event_time", "window_start", "watermark", "ingest_run_id"
            ).write.mode("overwrite").parquet(self.layout.batch(self.layout.late, batch_id))
            folder = self.layout.batch(self.layout.state, batch_id)
            merged.where(~closes).write.mode("overwrite").parquet(f"{folder}/open")
            spark.createDataFrame([(new_max, last or prior_last)], _CLOCK_SCHEMA).write.mode("overwrite").parquet(f"{folder}/clock")
            merged.unpersist()
        finally:
            marked.unpersist()


def run_hourly_stream(
    messages: DataFrame,
    layout: StreamLayout,
    window_minutes: int = et.WINDOW_MINUTES,
    delay_seconds: int = et.WATERMARK_DELAY_SECONDS,
    available_now: bool = True,
    emit=None,
):
    """Start the stream; with ``available_now`` it consumes what is there and stops.

    ``emit`` is an extra sink for each batch's closed windows, such as
    ``nodal.sinks.jdbc.WindowUpsert`` for a database table.
    """
    writer = messages.writeStream.foreachBatch(HourlyStream(layout, window_minutes, delay_seconds, emit)).option(
        "checkpointLocation", layout.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_results(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The result table: every window appended by the stream so far."""
    if not path_exists(spark, layout.results):
        return spark.createDataFrame([], STREAM_RESULT)
    return spark.read.schema(STREAM_RESULT).parquet(layout.results).select(*STREAM_RESULT.fieldNames())


def read_late(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return spark.read.parquet(layout.late).drop("batch_id")


def new_stream_layout(spark: SparkSession, name: str) -> StreamLayout:
    """Start a result table from scratch: a new folder with an empty typed table and no checkpoint.

    A stream restarted on an existing layout resumes where it stopped; a new
    layout replays the log from its start into an empty table.
    """
    return empty_stream_layout(spark, run_folder(spark, name))


def empty_stream_layout(spark: SparkSession, root: str) -> StreamLayout:
    """The layout at a new folder ``root``, with an empty typed result table."""
    layout = StreamLayout(root)
    spark.createDataFrame([], STREAM_RESULT).write.mode("overwrite").parquet(layout.batch(layout.results, -1))
    return layout


def stream_log_folder(spark: SparkSession, log_path: str, window_minutes: int = et.WINDOW_MINUTES, root: str | None = None) -> DataFrame:
    """Run the stream over a log folder or file to the end and return the result table."""
    use_utc(spark)
    layout = StreamLayout(root) if root else new_stream_layout(spark, f"stream_{window_minutes}min")
    query = run_hourly_stream(message_stream_from_files(spark, log_path), layout, window_minutes)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_results(spark, layout)


def refresh_stream(spark: SparkSession, log_path: str, window_minutes: int = et.WINDOW_MINUTES, home: str | None = None) -> StoredTable:
    """Bring the stored stream result over a log folder or file up to date.

    When log files were added, the stream resumes from its checkpoint, unless
    they hold messages from before the last one it counted: then it starts over.
    """
    use_utc(spark)

    def build(folder: str) -> None:
        stream_log_folder(spark, log_path, window_minutes, empty_stream_layout(spark, folder).root)

    def resume(folder: str, new: list[str]) -> bool:
        counted = spark.read.parquet(f"{StreamLayout(folder).state}/batch_id=*/clock").agg(F.max("last")).first()[0]
        place = F.struct(F.unix_micros("published_at"), "msg_partition", "msg_offset")
        first = spark.read.schema(PRICE_MESSAGES).parquet(*new).agg(F.min(place)).first()[0]
        if counted and first and tuple(first) < tuple(counted):
            return False
        stream_log_folder(spark, log_path, window_minutes, folder)
        return True

    home = home or home_folder(spark, log_path, f"stream_{window_minutes}min")
    return keep_current(spark, home, log_path, build, resume, "event-time windows")


def builtin_watermark_windows(
    messages: DataFrame, window_minutes: int = et.WINDOW_MINUTES, delay_seconds: int = et.WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """The hourly aggregate on Spark's own event-time watermark, for append-mode streams.

    Spark advances this watermark once per micro-batch, so which rows are
    late depends on batch boundaries; ``run_hourly_stream`` applies the
    per-message rule instead. Control rows stay in the aggregation (a filter
    would be pushed below the watermark and they would stop moving time):
    prices and counts only take data rows, and groups without any are dropped.
    """
    et.check_window(window_minutes)
    d = decode_messages(messages).where(F.col("valid") & F.col("event_time").isNotNull())
    real = ~F.col("is_control")
    w = F.window("event_time", f"{window_minutes} minutes")
    agg = (
        d.withWatermark("event_time", f"{delay_seconds} seconds")
        .groupBy(w.alias("w"), "location_name")
        .agg(
            F.avg(F.when(real, F.col("lmp_value"))).alias("avg_lmp_total"),
            F.max(F.when(real, F.col("lmp_value"))).alias("max_lmp_total"),
            F.count_if(real).alias("row_count"),
        )
    )
    return agg.where(F.col("row_count") > 0).select(
        "location_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_lmp_total", "max_lmp_total", "row_count"
    )


def run_builtin_watermark_stream(messages: DataFrame, results_path: str, checkpoint: str, window_minutes: int = et.WINDOW_MINUTES):
    """Append closed windows to a Parquet table; Spark's checkpoint makes the sink exactly-once."""
    return (
        builtin_watermark_windows(messages, window_minutes)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", results_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def rows_dropped_as_late(query) -> int:
    """Rows the built-in watermark dropped, summed over the query's recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []):
            total += op.get("numRowsDroppedByWatermark", 0)
    return total
