"""Parity between the stream result and the warehouse tables.

Both comparisons are full outer joins on the grain of the smaller table
(location-hour or market day), after each side is aggregated to that grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.functions.market_time import MARKET_ZONE, local_date

TOLERANCE = 1e-6


def close(a: str, b: str, tol: float) -> F.Column:
    """Whether two columns are both null or differ by at most the tolerance."""
    return (F.col(a).isNull() & F.col(b).isNull()) | F.coalesce(F.abs(F.col(a) - F.col(b)) <= tol, F.lit(False))


def reconcile_paths(stream: DataFrame, hourly: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Label each location-hour as match, mismatch, stream_only or batch_only."""
    s = stream.select(
        "location_name",
        "window_start",
        F.lit(True).alias("_s"),
        F.col("row_count").alias("stream_row_count"),
        F.col("avg_lmp_total").cast("double").alias("stream_avg_lmp_total"),
        F.col("max_lmp_total").cast("double").alias("stream_max_lmp_total"),
    )
    b = hourly.select(
        F.col("location_name").alias("_bl"),
        F.col("window_start").alias("_bw"),
        F.lit(True).alias("_b"),
        F.col("row_count").alias("batch_row_count"),
        F.col("avg_lmp_total").cast("double").alias("batch_avg_lmp_total"),
        F.col("max_lmp_total").cast("double").alias("batch_max_lmp_total"),
    )
    j = s.join(b, (F.col("location_name") == F.col("_bl")) & (F.col("window_start") == F.col("_bw")), "full_outer")
    status = (
        F.when(F.col("_b").isNull(), "stream_only")
        .when(F.col("_s").isNull(), "batch_only")
        .when(
            (F.col("stream_row_count") == F.col("batch_row_count"))
            & close("stream_avg_lmp_total", "batch_avg_lmp_total", tolerance)
            & close("stream_max_lmp_total", "batch_max_lmp_total", tolerance),
            "match",
        )
        .otherwise("mismatch")
    )
    return j.select(
        F.when(F.col("_s").isNotNull(), F.col("location_name")).otherwise(F.col("_bl")).alias("location_name"),
        F.when(F.col("_s").isNotNull(), F.col("window_start")).otherwise(F.col("_bw")).alias("window_start"),
        "stream_row_count",
        "batch_row_count",
        "stream_avg_lmp_total",
        "batch_avg_lmp_total",
        "stream_max_lmp_total",
        "batch_max_lmp_total",
        status.alias("status"),
    )


def stream_daily(stream: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Stream result rolled up to market days, weighted by row count."""
    weighted = F.when(F.col("avg_lmp_total").isNotNull(), F.col("avg_lmp_total") * F.col("row_count"))
    return stream.groupBy(local_date("window_start", zone).alias("market_date"), "location_name").agg(
        (F.sum(weighted) / F.sum("row_count")).alias("stream_avg_lmp_total_day"),
        F.sum("row_count").alias("stream_source_rows"),
    )


def reconcile_daily(stream: DataFrame, daily: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Compare market-day summaries of the stream with the daily table."""
    s = stream_daily(stream).withColumn("_s", F.lit(True))
    b = daily.select(
        F.col("market_date").alias("_bd"),
        F.col("location_name").alias("_bl"),
        F.lit(True).alias("_b"),
        F.col("avg_lmp_total_day").cast("double").alias("batch_avg_lmp_total_day"),
        F.col("source_rows_included").alias("batch_source_rows"),
    )
    j = s.join(b, (F.col("market_date") == F.col("_bd")) & (F.col("location_name") == F.col("_bl")), "full_outer")
    status = (
        F.when(F.col("_b").isNull(), "stream_only")
        .when(F.col("_s").isNull(), "batch_only")
        .when(
            (F.col("stream_source_rows") == F.col("batch_source_rows"))
            & close("stream_avg_lmp_total_day", "batch_avg_lmp_total_day", tolerance),
            "match",
        )
        .otherwise("mismatch")
    )
    return j.select(
        F.when(F.col("_s").isNotNull(), F.col("market_date")).otherwise(F.col("_bd")).alias("market_date"),
        F.when(F.col("_s").isNotNull(), F.col("location_name")).otherwise(F.col("_bl")).alias("location_name"),
        "stream_avg_lmp_total_day",
        "batch_avg_lmp_total_day",
        "stream_source_rows",
        "batch_source_rows",
        status.alias("status"),
    )


def status_summary(comparison: DataFrame) -> DataFrame:
    return comparison.groupBy("status").agg(F.count(F.lit(1)).alias("keys"))


def _both_paths(select: str) -> str:
    """DuckDB CTEs of the stream result (``stream``) and of the warehouse tables."""
    from nodal.operators.marts import _HOURLY_CTE
    from nodal.operators.staging import STAGED_PRICES_SQL
    from nodal.streaming.event_time import stream_sql

    warehouse = STAGED_PRICES_SQL.replace("WITH typed AS", ", typed AS", 1) + _HOURLY_CTE
    return stream_sql(60) + warehouse + ", daily AS (SELECT * FROM rolled_out WHERE market_date IS NOT NULL)\n" + select


_CLOSE = "(({a} IS NULL AND {b} IS NULL) OR coalesce(abs({a} - {b}) <= 1e-6, false))"


def same_price_sql(a: str, b: str) -> str:
    """``close`` as a DuckDB condition."""
    return _CLOSE.format(a=a, b=b)


# DuckDB statements of the two reconciliations over the message log and the landing table.
RECONCILE_PATHS_SQL = _both_paths(
    f"""SELECT CASE WHEN s.row_count IS NOT NULL THEN s.location_name ELSE b.location_name END AS location_name,
              CASE WHEN s.row_count IS NOT NULL THEN s.window_start ELSE b.window_start END AS window_start,
              s.row_count AS stream_row_count, b.row_count AS batch_row_count,
              s.avg_lmp_total AS stream_avg_lmp_total, CAST(b.avg_lmp_total AS DOUBLE) AS batch_avg_lmp_total,
              s.max_lmp_total AS stream_max_lmp_total, CAST(b.max_lmp_total AS DOUBLE) AS batch_max_lmp_total,
              CASE WHEN b.row_count IS NULL THEN 'stream_only' WHEN s.row_count IS NULL THEN 'batch_only'
                   WHEN s.row_count = b.row_count
                        AND {_CLOSE.format(a="s.avg_lmp_total", b="CAST(b.avg_lmp_total AS DOUBLE)")}
                        AND {_CLOSE.format(a="s.max_lmp_total", b="CAST(b.max_lmp_total AS DOUBLE)")} THEN 'match'
                   ELSE 'mismatch' END AS status
       FROM stream s FULL OUTER JOIN hourly_out b ON s.location_name = b.location_name AND s.window_start = b.window_start"""
)
RECONCILE_DAILY_SQL = _both_paths(
    f"""SELECT * FROM (WITH sd AS (
         SELECT CAST(timezone('America/New_York', timezone('UTC', window_start)) AS DATE) AS market_date, location_name,
                sum(CASE WHEN avg_lmp_total IS NOT NULL THEN avg_lmp_total * row_count END) / sum(row_count) AS a,
                sum(row_count) AS n
         FROM stream GROUP BY ALL)
       SELECT CASE WHEN s.n IS NOT NULL THEN s.market_date ELSE b.market_date END AS market_date,
              CASE WHEN s.n IS NOT NULL THEN s.location_name ELSE b.location_name END AS location_name,
              s.a AS stream_avg_lmp_total_day, CAST(b.avg_lmp_total_day AS DOUBLE) AS batch_avg_lmp_total_day,
              CAST(s.n AS BIGINT) AS stream_source_rows, b.source_rows_included AS batch_source_rows,
              CASE WHEN b.source_rows_included IS NULL THEN 'stream_only' WHEN s.n IS NULL THEN 'batch_only'
                   WHEN s.n = b.source_rows_included AND {_CLOSE.format(a="s.a", b="CAST(b.avg_lmp_total_day AS DOUBLE)")} THEN 'match'
                   ELSE 'mismatch' END AS status
       FROM sd s FULL OUTER JOIN daily b ON s.market_date = b.market_date AND s.location_name = b.location_name)"""
)
LAYER_ROW_COUNTS_SQL = _both_paths(
    """SELECT 'raw' AS layer, (SELECT count(*) FROM landed_rows) AS row_count
       UNION ALL SELECT 'staging', (SELECT count(*) FROM staged)
       UNION ALL SELECT 'hourly', (SELECT count(*) FROM hourly_out)
       UNION ALL SELECT 'daily', (SELECT count(*) FROM daily)
       UNION ALL SELECT 'stream', (SELECT count(*) FROM stream)"""
)
