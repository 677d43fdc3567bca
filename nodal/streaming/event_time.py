"""Event-time windows with a per-message watermark, computed exactly.

The watermark before a message is the greatest event time of all earlier
messages of the log, minus the delay. A data message whose window ends at
or before that watermark is late and dropped; a window is emitted once the
watermark reaches its end. Because the watermark is defined per message,
the result does not depend on how the log is cut into micro-batches. The
running maximum is a distributed scan (``running_max_before``), so no step
holds the log in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.functions.ordering import running_max_before, running_max_in_groups
from nodal.sources.messages import LOG_ORDER, data_messages, usable

WATERMARK_DELAY_SECONDS = 5
WINDOW_MINUTES = 60


def check_window(minutes: int) -> int:
    if minutes <= 0:
        raise ValueError("window size must be above 0 minutes")
    return minutes


def with_watermark(
    decoded: DataFrame,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    window_minutes: int = WINDOW_MINUTES,
    initial_max_micros: int | None = None,
) -> DataFrame:
    """Usable messages with their window, the watermark before them and a late flag."""
    check_window(window_minutes)
    # Only the columns later steps use go through the sort and the scan.
    keep = ["msg_partition", "msg_offset", "published_at", "location_name", "lmp_value", "is_control", "event_time", "ingest_run_id"]
    msgs = usable(decoded).select(*keep).withColumn("_et", F.unix_micros("event_time"))
    order = [F.col(c).asc() for c in LOG_ORDER]
    scanned = running_max_before(msgs, order, "_et", "_max_before", initial=initial_max_micros)
    w = F.window("event_time", f"{window_minutes} minutes")
    watermark = F.timestamp_micros(F.col("_max_before") - delay_seconds * 1_000_000)
    out = scanned.select("*", w.start.alias("window_start"), w.end.alias("window_end"), watermark.alias("watermark"))
    late = ~F.col("is_control") & F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
    return out.withColumn("is_late", late).drop("_et", "_max_before")


def final_watermark(decoded: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS):
    """Watermark after the whole log, as a scalar subquery."""
    return usable(decoded).select(F.max("event_time") - F.make_interval(secs=F.lit(delay_seconds))).scalar()


def partial_windows(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable window aggregates of counted data messages; ``by`` names further columns that keep groups apart."""
    return counted.groupBy(*by, "location_name", "window_start", "window_end").agg(
        F.sum("lmp_value").alias("price_sum"),
        F.count("lmp_value").alias("price_count"),
        F.max("lmp_value").alias("price_max"),
        F.count(F.lit(1)).alias("row_count"),
    )


def merge_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("location_name", "window_start", "window_end").agg(
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
        F.max("price_max").alias("price_max"),
        F.sum("row_count").alias("row_count"),
    )


def finish_windows(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Result rows from merged partials."""
    return parts.select(
        *by,
        "location_name",
        "window_start",
        "window_end",
        F.when(F.col("price_count") > 0, F.col("price_sum") / F.col("price_count")).alias("avg_lmp_total"),
        F.col("price_max").alias("max_lmp_total"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def hourly_from_log(decoded: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Window aggregate over every data message, ignoring lateness."""
    check_window(window_minutes)
    w = F.window("event_time", f"{window_minutes} minutes")
    msgs = data_messages(decoded).select("location_name", "lmp_value", w.start.alias("window_start"), w.end.alias("window_end"))
    return finish_windows(partial_windows(msgs))


def stream_result(
    decoded: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """What the event-time stream emits over the whole log, computed in one batch."""
    marked = with_watermark(decoded, delay_seconds, window_minutes)
    counted = marked.where(~F.col("is_control") & ~F.col("is_late"))
    closed = counted.where(F.col("window_end") <= final_watermark(decoded, delay_seconds))
    return finish_windows(partial_windows(closed))


def stream_result_per_log(
    decoded: DataFrame, log: str, delay_seconds: int = WATERMARK_DELAY_SECONDS, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """What the stream would emit for each of many separate logs, read in ``msg_offset`` order.

    The column ``log`` names the log of a message. Each log has its own
    watermark, so they neither delay nor close each other's windows.
    """
    check_window(window_minutes)
    delay, micros = delay_seconds * 1_000_000, F.unix_micros("event_time")
    msgs = usable(decoded).select(log, "msg_offset", "location_name", "lmp_value", "is_control", "event_time", micros.alias("_et"))
    scanned = running_max_in_groups(msgs, log, [F.col("msg_offset").asc()], "_et", "_before")
    w = F.window("event_time", f"{window_minutes} minutes")
    placed = scanned.select("*", w.start.alias("window_start"), w.end.alias("window_end")).withColumn("_end", F.unix_micros("window_end"))
    in_time = ~F.col("is_control") & F.coalesce(F.col("_end") > F.col("_before") - delay, F.lit(True))
    final = msgs.groupBy(F.col(log).alias("_log")).agg((F.max("_et") - delay).alias("_final"))
    windows = partial_windows(placed.where(in_time), [log])
    closed = windows.join(final, F.col(log).eqNullSafe(F.col("_log"))).where(F.unix_micros("window_end") <= F.col("_final"))
    return finish_windows(closed, [log])


def late_messages(decoded: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Data messages dropped as late, with the watermark in force before them."""
    marked = with_watermark(decoded, delay_seconds, window_minutes)
    return marked.where(F.col("is_late")).select(
        "msg_partition", "msg_offset", "location_name", "event_time", "window_start", "watermark"
    )


def lateness_by_run(runs: DataFrame, decoded: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per replay run: data messages, how many were counted and how many were late."""
    marked = with_watermark(decoded, delay_seconds, window_minutes).where(~F.col("is_control"))
    per_run = marked.groupBy("msg_partition", "ingest_run_id").agg(
        F.count(F.lit(1)).alias("data_messages"), F.count_if(F.col("is_late")).alias("late")
    )
    joined = runs.join(per_run, ["msg_partition", "ingest_run_id"], "left")
    data = F.coalesce(F.col("data_messages"), F.lit(0))
    late = F.coalesce(F.col("late"), F.lit(0))
    return joined.select(
        "replay_id",
        "source_file",
        data.alias("data_messages"),
        (data - late).alias("counted"),
        late.alias("late"),
        F.when(data > 0, late / data).alias("late_share"),
    )


# DuckDB statements over a ``price_messages`` view, used as a brute-force
# check: the watermark is a running maximum over the whole log in order.
DECODED_LOG_SQL = r"""
WITH decoded AS (
  SELECT msg_partition, msg_offset, timezone('UTC', published_at) AS published_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS valid
  FROM price_messages
), fields AS (
  SELECT *,
    CASE WHEN valid THEN payload->>'market_timestamp_utc' END AS market_timestamp_utc,
    CASE WHEN valid THEN payload->>'location_name' END AS location_name,
    CASE WHEN valid THEN payload->>'lmp_total' END AS lmp_total,
    CASE WHEN valid THEN payload->>'replay_control' END AS replay_control,
    CASE WHEN valid THEN payload->>'ingest_run_id' END AS ingest_run_id
  FROM decoded
), msgs AS (
  SELECT *,
    coalesce(replay_control = 'watermark_flush', false) AS is_control,
    try_strptime(substring(market_timestamp_utc, 1, 19), '%Y-%m-%d %H:%M:%S') AS event_time,
    CASE WHEN isnan(TRY_CAST(trim(lmp_total) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(lmp_total) AS DOUBLE) END AS lmp_value
  FROM fields
)
"""

def _marked(minutes: int = WINDOW_MINUTES) -> str:
    return DECODED_LOG_SQL + f"""
, usable AS (SELECT * FROM msgs WHERE valid AND event_time IS NOT NULL)
, marked AS (
  SELECT *, time_bucket(INTERVAL {minutes} MINUTE, event_time) AS window_start,
         max(event_time) OVER (ORDER BY published_at, msg_partition, msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM usable
), flagged AS (
  SELECT *, window_start + INTERVAL {minutes} MINUTE AS window_end,
         NOT is_control AND coalesce(window_start + INTERVAL {minutes} MINUTE <= watermark, false) AS is_late
  FROM marked
)
"""


def stream_sql(minutes: int = WINDOW_MINUTES) -> str:
    """DuckDB statement of the stream result for a window size."""
    return _marked(minutes) + _STREAM_SELECT


_STREAM_SELECT = """
, stream AS (
  SELECT location_name, window_start, window_end, avg(lmp_value) AS avg_lmp_total,
         max(lmp_value) AS max_lmp_total, count(*) AS row_count
  FROM flagged
  WHERE NOT is_control AND NOT is_late
    AND window_end <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM usable)
  GROUP BY ALL
)
"""

DECODE_MESSAGES_SQL = DECODED_LOG_SQL + """
SELECT msg_partition, msg_offset, published_at, valid, market_timestamp_utc, location_name, lmp_total,
       replay_control, is_control, event_time, lmp_value FROM msgs
"""

MALFORMED_MESSAGES_SQL = DECODED_LOG_SQL + """
SELECT msg_partition, msg_offset, published_at, payload,
       CASE WHEN NOT valid THEN 'not_json' ELSE 'no_event_time' END AS reason
FROM msgs WHERE NOT valid OR event_time IS NULL
"""

MESSAGE_DUPLICATES_SQL = DECODED_LOG_SQL + """
SELECT arg_min(msg_partition, (published_at, msg_partition, msg_offset)) AS msg_partition,
       arg_min(msg_offset, (published_at, msg_partition, msg_offset)) AS msg_offset,
       count(*) AS occurrences,
       arg_max(published_at, (published_at, msg_partition, msg_offset)) AS last_published_at
FROM msgs WHERE valid AND event_time IS NOT NULL AND NOT is_control
GROUP BY payload HAVING count(*) > 1
"""

BATCH_HOURLY_FROM_LOG_SQL = DECODED_LOG_SQL + """
SELECT location_name, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       avg(lmp_value) AS avg_lmp_total, max(lmp_value) AS max_lmp_total, count(*) AS row_count
FROM msgs WHERE valid AND event_time IS NOT NULL AND NOT is_control GROUP BY ALL
"""

STREAM_HOURLY_SQL = stream_sql(60) + "SELECT * FROM stream"
STREAM_15MIN_SQL = stream_sql(15) + "SELECT * FROM stream"
WINDOW_PROFILE_SQL = stream_sql(60) + """
SELECT window_start, count(*) AS row_count, row_number() OVER (ORDER BY window_start) AS position FROM stream GROUP BY window_start
"""
CHECK_STREAM_SINK_SQL = stream_sql(60) + """
, tests AS (
  SELECT 'not_null_location_name' AS test_name, count(*) FILTER (WHERE location_name IS NULL) AS failing_rows FROM stream
  UNION ALL SELECT 'not_null_window_start', count(*) FILTER (WHERE window_start IS NULL) FROM stream
  UNION ALL SELECT 'not_null_window_end', count(*) FILTER (WHERE window_end IS NULL) FROM stream
  UNION ALL SELECT 'not_null_row_count', count(*) FILTER (WHERE row_count IS NULL) FROM stream
  UNION ALL SELECT 'unique_grain', count(*) FROM (SELECT 1 FROM stream GROUP BY location_name, window_start HAVING count(*) > 1)
  UNION ALL SELECT 'positive_row_count', count(*) FILTER (WHERE row_count <= 0) FROM stream
)
SELECT test_name, failing_rows, CASE WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS status FROM tests
"""
REPLAY_LATENESS_BY_RUN_SQL = _marked(60) + """
, per_run AS (
  SELECT msg_partition, ingest_run_id, count(*) AS data_messages, count(*) FILTER (WHERE is_late) AS late
  FROM flagged WHERE NOT is_control GROUP BY ALL
)
SELECT r.replay_id, r.source_file, coalesce(p.data_messages, 0) AS data_messages,
       coalesce(p.data_messages, 0) - coalesce(p.late, 0) AS counted, coalesce(p.late, 0) AS late,
       CASE WHEN coalesce(p.data_messages, 0) > 0 THEN p.late / p.data_messages END AS late_share
FROM replay_runs r LEFT JOIN per_run p ON r.msg_partition = p.msg_partition AND r.ingest_run_id = p.ingest_run_id
"""

LATE_MESSAGES_SQL = _marked(60) + """
SELECT msg_partition, msg_offset, location_name, event_time, window_start, watermark FROM flagged WHERE is_late
"""
