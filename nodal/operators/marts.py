"""Hourly and daily price tables.

The hourly table groups staged prices by location name and UTC hour. The
daily table rolls hourly rows up to New York market days. Both aggregate
with partial (map-side) aggregation, so a location that carries a large
share of the rows is reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.functions.market_time import MARKET_ZONE, local_date
from nodal.schemas import DAILY_COLUMNS, HOURLY_COLUMNS, PRICE



def _one_hour():
    return F.make_interval(hours=F.lit(1))


def _round_price(c):
    return F.round(c, 9).cast(PRICE)


def hourly_partials(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable hourly aggregates: exact price sum, price count, maximum and rows.

    ``by`` names further columns that keep groups apart, here and below.
    """
    return staged.groupBy(
        *by, "location_name", F.date_trunc("hour", "market_timestamp_utc").alias("window_start")
    ).agg(
        F.sum("lmp_total").alias("price_sum"),
        F.count("lmp_total").alias("price_count"),
        F.max("lmp_total").alias("max_lmp_total"),
        F.count(F.lit(1)).alias("row_count"),
    )


def merge_hourly_partials(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine partial hourly aggregates of the same location and hour."""
    return parts.groupBy(*by, "location_name", "window_start").agg(
        F.sum("price_sum").cast(PRICE).alias("price_sum"),
        F.sum("price_count").alias("price_count"),
        F.max("max_lmp_total").alias("max_lmp_total"),
        F.sum("row_count").alias("row_count"),
    )


def finish_hourly(parts: DataFrame, keep_sums: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Hourly rows from partials: average rounded half away from zero to 9 decimals."""
    return parts.select(
        *by,
        "location_name",
        "window_start",
        (F.col("window_start") + _one_hour()).alias("window_end"),
        F.when(F.col("price_count") > 0, _round_price(F.col("price_sum") / F.col("price_count"))).alias("avg_lmp_total"),
        F.col("max_lmp_total").cast(PRICE).alias("max_lmp_total"),
        F.col("row_count").cast("bigint").alias("row_count"),
        *([F.col("price_sum").cast(PRICE).alias("price_sum"), F.col("price_count").cast("bigint").alias("price_count")] if keep_sums else []),
    )


def hourly_by_location(staged: DataFrame, keep_sums: bool = False) -> DataFrame:
    """Per location name and UTC hour: average, maximum and count of rows.

    Null prices are left out of the average and maximum but counted in
    ``row_count``. Rows without a timestamp form one group per name with a
    null window.
    """
    return finish_hourly(hourly_partials(staged), keep_sums)


def _weighted_day_average():
    # avg * row_count at 9 decimals: the product of decimal(24,9) and
    # decimal(13,0) is exact in decimal(38,9); dividing by the row total keeps
    # 9 decimals and rounds half away from zero.
    weighted = F.col("avg_lmp_total").cast("decimal(24,9)") * F.col("row_count").cast("decimal(13,0)")
    return _round_price(F.sum(weighted) / F.sum("row_count"))


def with_market_date(hourly: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    return hourly.withColumn("market_date", local_date("window_start", zone))


def daily_rollup(hourly: DataFrame, zone: str = MARKET_ZONE, by: Sequence[str] = ()) -> DataFrame:
    """Per New York date and location: weighted average, peak, hours and rows.

    The weight of an hour is its row count, so an hour without any price
    lowers the day's average. Hourly rows without a window give a null date.
    """
    return (
        with_market_date(hourly, zone)
        .groupBy(*by, "market_date", "location_name")
        .agg(
            _weighted_day_average().alias("avg_lmp_total_day"),
            F.max("max_lmp_total").alias("peak_hourly_lmp_total"),
            F.count(F.lit(1)).alias("hours_included"),
            F.sum("row_count").alias("source_rows_included"),
        )
    )


def peak_hour(hourly: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Rank each location's hours within its market day, highest maximum first.

    Nulls come after all values and the earliest hour wins ties.
    """
    from pyspark.sql import Window

    spec = Window.partitionBy("market_date", "location_name").orderBy(
        F.col("max_lmp_total").desc_nulls_last(), F.col("window_start").asc_nulls_last()
    )
    return with_market_date(hourly, zone).select(
        "market_date", "location_name", "window_start", "max_lmp_total", F.row_number().over(spec).cast("bigint").alias("peak_hour_rank")
    )


def daily_summary(hourly: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """The daily table: rollup plus the peak hour, for hours with a window.

    The peak hour is found in the same aggregation as the rollup (the hour
    with the greatest maximum, earliest on ties, null maxima last), so the
    hourly rows are scanned and shuffled once.
    """
    peak_key = F.struct(
        F.col("max_lmp_total").isNull(), F.negative(F.col("max_lmp_total")), F.col("window_start")
    )
    days = (
        with_market_date(hourly.where(F.col("window_start").isNotNull()), zone)
        .groupBy("market_date", "location_name")
        .agg(
            _weighted_day_average().alias("avg_lmp_total_day"),
            F.max("max_lmp_total").alias("peak_hourly_lmp_total"),
            F.min_by("window_start", peak_key).alias("peak_window_start"),
            F.count(F.lit(1)).alias("hours_included"),
            F.sum("row_count").alias("source_rows_included"),
        )
    )
    return days.withColumn("peak_window_end", F.col("peak_window_start") + _one_hour()).select(*DAILY_COLUMNS)


def hourly_columns(df: DataFrame) -> DataFrame:
    return df.select(*HOURLY_COLUMNS)


# DuckDB statements of the hourly and daily tables over a ``landed_rows``
# view. DuckDB divides decimals in floating point, so averages are computed
# on integer prices in units of 1e-9 and rounded half away from zero:
# sign(s) * ((2 * |s| + n) // (2 * n)).
_HOURLY_CTE = """
, hourly_units AS (
  SELECT location_name, date_trunc('hour', market_timestamp_utc) AS window_start,
         sum(CAST(lmp_total * 1000000000 AS HUGEINT)) AS s, count(lmp_total) AS n,
         max(lmp_total) AS max_lmp_total, count(*) AS row_count
  FROM staged GROUP BY ALL
), hourly AS (
  SELECT location_name, window_start, window_start + INTERVAL 1 HOUR AS window_end,
         CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS avg_units,
         max_lmp_total, row_count
  FROM hourly_units
), hourly_out AS (
  SELECT location_name, window_start, window_end,
         CAST(CAST(avg_units AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(38,9)) AS avg_lmp_total,
         CAST(max_lmp_total AS DECIMAL(38,9)) AS max_lmp_total, row_count, avg_units
  FROM hourly
), dated AS (
  SELECT *, CAST(timezone('America/New_York', timezone('UTC', window_start)) AS DATE) AS market_date FROM hourly_out
), rolled AS (
  SELECT market_date, location_name,
         sum(CASE WHEN avg_units IS NOT NULL THEN avg_units * row_count END) AS w, sum(row_count) AS rows_total,
         max(max_lmp_total) AS peak_hourly_lmp_total, count(*) AS hours_included,
         first(window_start ORDER BY max_lmp_total DESC NULLS LAST, window_start) AS peak_window_start
  FROM dated GROUP BY ALL
), rolled_out AS (
  SELECT market_date, location_name,
         CAST(CAST(sign(w) * ((2 * abs(w) + rows_total) // (2 * rows_total)) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(38,9)) AS avg_lmp_total_day,
         peak_hourly_lmp_total, peak_window_start, peak_window_start + INTERVAL 1 HOUR AS peak_window_end,
         hours_included, CAST(rows_total AS BIGINT) AS source_rows_included
  FROM rolled
)
"""


def _with_marts(select: str) -> str:
    from nodal.operators.staging import STAGED_PRICES_SQL

    return STAGED_PRICES_SQL + _HOURLY_CTE + select


HOURLY_TABLE_SQL = _with_marts(
    "SELECT location_name, window_start, window_end, avg_lmp_total, max_lmp_total, row_count FROM hourly_out"
)
DAILY_ROLLUP_SQL = _with_marts(
    "SELECT market_date, location_name, avg_lmp_total_day, peak_hourly_lmp_total, hours_included, source_rows_included FROM rolled_out"
)
DAILY_TABLE_SQL = _with_marts(
    """SELECT market_date, location_name, avg_lmp_total_day, peak_hourly_lmp_total, peak_window_start,
              peak_window_end, hours_included, source_rows_included
       FROM rolled_out WHERE market_date IS NOT NULL"""
)
PEAK_HOUR_SQL = _with_marts(
    """SELECT market_date, location_name, window_start, max_lmp_total,
              row_number() OVER (PARTITION BY market_date, location_name
                                 ORDER BY max_lmp_total DESC NULLS LAST, window_start NULLS LAST) AS peak_hour_rank
       FROM dated"""
)
