"""Repairing a stored stream result after late, repeated and corrected replays.

The stream drops what comes late and counts what comes twice. The log still
holds every message, so the right hours can be computed from the last message
of each report event and compared with what the stream has stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.operators.reconcile import TOLERANCE, close
from nodal.schemas import STREAM_RESULT
from nodal.sinks.tables import replace_days, write_partitioned
from nodal.sources.messages import LOG_ORDER, data_messages, decode_messages
from nodal.streaming import event_time as et

EVENT_KEYS = ("source_file", "market_date", "hour_ending", "location_id")
ADDED, CHANGED, KEPT, DELETED = "added", "changed", "kept", "deleted"
_STORED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in STREAM_RESULT.fields)}, day date"


def latest_events(messages: DataFrame) -> DataFrame:
    """The last usable message of every report event: its location, event time and price.

    An event is told by its report file, market date, hour and location id;
    a key that is missing equals another missing one.
    """
    decoded = data_messages(decode_messages(messages, keys=EVENT_KEYS))
    event = F.struct("location_name", "event_time", "lmp_value")
    return decoded.groupBy(*EVENT_KEYS).agg(F.max_by(event, F.struct(*LOG_ORDER)).alias("event")).select("event.*")


def repaired_windows(messages: DataFrame, window_minutes: int = et.WINDOW_MINUTES) -> DataFrame:
    """Hourly rows in which each report event counts once, with its latest price."""
    w = F.window("event_time", f"{et.check_window(window_minutes)} minutes")
    placed = latest_events(messages).select("location_name", "lmp_value", w.start.alias("window_start"), w.end.alias("window_end"))
    return et.finish_windows(et.partial_windows(placed))


def compare_windows(stored: DataFrame, right: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The ``right`` rows with what must happen to the stored ones, and stored rows that have to go, as ``deleted``."""
    columns = STREAM_RESULT.fieldNames()
    old = stored.select(*(F.col(c).alias(f"old_{c}") for c in columns))
    same_key = F.col("location_name").eqNullSafe(F.col("old_location_name")) & (F.col("window_start") == F.col("old_window_start"))
    both = right.join(old, same_key, "full_outer")
    equal = F.col("row_count") == F.col("old_row_count")
    for price in ("avg_lmp_total", "max_lmp_total"):
        equal &= close(price, f"old_{price}", tolerance)
    change = F.when(F.col("window_start").isNull(), DELETED).when(F.col("old_window_start").isNull(), ADDED).when(equal, KEPT).otherwise(CHANGED)
    gone = F.col("window_start").isNull()
    return both.select(*(F.when(gone, F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in columns), change.alias("change"))


def store_result(windows: DataFrame, path: str) -> None:
    """Write a stream result as a table with one folder per UTC day, which can be repaired by day."""
    write_partitioned(windows.withColumn("day", F.to_date("window_start")), path, "day", "location_name")


def read_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(path)


def repair_result(spark: SparkSession, path: str, messages: DataFrame, changes_path: str) -> DataFrame:
    """Bring the result table at ``path`` to what the log says, and return its rows with their ``change``.

    The comparison is written to ``changes_path`` first. Then only the days
    with a row to add, change or delete are rewritten; repairing again finds
    every row in place and writes none.
    """
    compare_windows(read_result(spark, path), repaired_windows(messages)).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path).withColumn("day", F.to_date("window_start"))
    touched = changes.where(F.col("change") != KEPT).select("day").distinct()
    if touched.take(1):
        rows = changes.where(F.col("change") != DELETED).join(touched, "day", "left_semi").drop("change")
        replace_days(rows, path, "day", "location_name", touched)
    return changes.where(F.col("change") != DELETED).drop("day")


# DuckDB statements over a ``price_messages`` view: the right windows (``repaired``), and those with what the repair did.
REPAIRED_WINDOWS_SQL = et.stream_sql(60) + """
, latest AS (
  SELECT * FROM usable WHERE NOT is_control
  QUALIFY row_number() OVER (PARTITION BY payload->>'source_file', payload->>'market_date', payload->>'hour_ending', payload->>'location_id'
                             ORDER BY published_at DESC, msg_partition DESC, msg_offset DESC) = 1
), repaired AS (
  SELECT location_name, date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
         avg(lmp_value) AS avg_lmp_total, max(lmp_value) AS max_lmp_total, count(*) AS row_count
  FROM latest GROUP BY ALL
)
"""
REPAIRED_STREAM_SQL = REPAIRED_WINDOWS_SQL + """
SELECT r.*, CASE WHEN s.window_start IS NULL THEN 'added'
                 WHEN r.row_count = s.row_count
                  AND (coalesce(abs(r.avg_lmp_total - s.avg_lmp_total) <= 1e-6, false) OR (r.avg_lmp_total IS NULL AND s.avg_lmp_total IS NULL))
                  AND (coalesce(abs(r.max_lmp_total - s.max_lmp_total) <= 1e-6, false) OR (r.max_lmp_total IS NULL AND s.max_lmp_total IS NULL)) THEN 'kept'
                 ELSE 'changed' END AS change
FROM repaired r LEFT JOIN stream s ON r.location_name IS NOT DISTINCT FROM s.location_name AND r.window_start = s.window_start
"""
