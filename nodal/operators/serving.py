"""Serving queries over the daily and hourly tables.

Each query selects one market date (default: the newest in the daily
table). The default is looked up first as a single value (an aggregate over
the partition column), so the date filter prunes the daily table's
market-date folders statically.
Rankings over a whole day are numbered with the distributed helpers in
``nodal.functions.ordering``; top-N queries use a grouped limit, which keeps
only N rows per task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodal.functions.market_time import local_date, local_midnight_utc
from nodal.functions.ordering import number_rows
from nodal.schemas import DAILY_COLUMNS

DEFAULT_TOP_N = 25
TOP_N_RANGE = (10, 100)


def _peak_order() -> list[Column]:
    # Highest peak first, nulls last, then location name by code point.
    return [F.col("peak_hourly_lmp_total").desc_nulls_last(), F.col("location_name").asc_nulls_last()]


def _check_top_n(n: int) -> int:
    lo, hi = TOP_N_RANGE
    if not lo <= n <= hi:
        raise ValueError(f"top N must be from {lo} to {hi}, got {n}")
    return n


def selected_date(daily: DataFrame, market_date: dt.date | str | None = None) -> Column:
    """The chosen market date, or the newest date of the daily table."""
    if market_date is None:
        market_date = daily.agg(F.max("market_date")).first()[0]
    return F.lit(market_date).cast("date")


def day_rows(daily: DataFrame, market_date=None) -> DataFrame:
    return daily.where(F.col("market_date") == selected_date(daily, market_date))


def market_dates(daily: DataFrame) -> DataFrame:
    """Distinct market dates, newest first, numbered from 1."""
    dates = daily.where(F.col("market_date").isNotNull()).select("market_date").distinct()
    return number_rows(dates, [F.col("market_date").desc()]).select("market_date", "position")


def daily_kpis(daily: DataFrame, market_date=None) -> DataFrame:
    """Locations, plain mean of daily averages and the top peak with its location, for one date."""
    day = day_rows(daily, market_date)
    top_key = F.struct(
        F.col("peak_hourly_lmp_total").isNull(), F.negative(F.col("peak_hourly_lmp_total")), F.col("location_name")
    )
    return day.groupBy("market_date").agg(
        F.count_distinct("location_name").alias("locations"),
        F.avg(F.col("avg_lmp_total_day").cast("double")).alias("mean_avg_lmp_total_day"),
        F.max("peak_hourly_lmp_total").alias("top_peak_hourly_lmp_total"),
        F.min_by("location_name", top_key).alias("top_peak_location"),
    )


def daily_ranking(daily: DataFrame, market_date=None) -> DataFrame:
    """All daily rows of one date with their position by peak, then name."""
    return number_rows(day_rows(daily, market_date), _peak_order()).select(*DAILY_COLUMNS, "position")


def _top(day: DataFrame, order: list[Column], n: int, group: list[str] = ()) -> DataFrame:
    spec = (Window.partitionBy(*group) if group else Window).orderBy(*order)
    ranked = day.withColumn("position", F.row_number().over(spec).cast("bigint"))
    return ranked.where(F.col("position") <= n)


def top_locations_by_average(daily: DataFrame, market_date=None, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The N locations with the highest daily average on one date."""
    order = [F.col("avg_lmp_total_day").desc_nulls_last(), F.col("location_name").asc_nulls_last()]
    top = _top(day_rows(daily, market_date), order, _check_top_n(n))
    return top.select("location_name", "avg_lmp_total_day", "source_rows_included", "hours_included", "position")


def top_locations_by_peak(daily: DataFrame, market_date=None, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The first N rows of the daily ranking of one date."""
    top = _top(day_rows(daily, market_date), _peak_order(), _check_top_n(n))
    return top.select(
        "location_name", "peak_hourly_lmp_total", "peak_window_start", "peak_window_end", "hours_included", "position"
    )


def top_locations_per_day(daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """For every market date, its first N rows by peak, then name."""
    if n < 1:
        raise ValueError("top N must be positive")
    top = _top(daily, _peak_order(), n, ["market_date"])
    return top.select(
        "market_date", "position", "location_name", "peak_hourly_lmp_total", "peak_window_start", "avg_lmp_total_day"
    )


def default_location(day: DataFrame) -> Column:
    """Location of the first row of a day's ranking, looked up as one value."""
    key = F.struct(F.col("peak_hourly_lmp_total").isNull(), F.negative(F.col("peak_hourly_lmp_total")), F.col("location_name"))
    return F.lit(day.agg(F.min_by("location_name", key)).first()[0]).cast("string")


def location_options(daily: DataFrame, market_date=None) -> DataFrame:
    """The date's locations in name order, flagging the default choice."""
    day = day_rows(daily, market_date)
    names = day.select("location_name").distinct()
    numbered = number_rows(names, [F.col("location_name").asc_nulls_last()])
    return numbered.select(
        "location_name", "position", F.coalesce(F.col("location_name") == default_location(day), F.lit(False)).alias("is_default")
    )


def hourly_series(hourly: DataFrame, daily: DataFrame, market_date=None, location_name: str | None = None) -> DataFrame:
    """One location's hourly rows for one New York date, numbered in time order.

    The New York day is turned into a UTC range, so the filter on
    ``window_start`` prunes the hourly table's UTC-day partitions.
    """
    d = selected_date(daily, market_date)
    loc = F.lit(location_name) if location_name is not None else default_location(day_rows(daily, market_date))
    start, end = local_midnight_utc(d), local_midnight_utc(F.date_add(d, 1))
    if "day" in hourly.columns:
        # The stored table is partitioned by the UTC day of window_start.
        hourly = hourly.where(F.col("day").between(F.to_date(start), F.to_date(end)))
    rows = hourly.where(
        (F.col("location_name") == loc)
        & (F.col("window_start") >= start)
        & (F.col("window_start") < end)
        & (local_date("window_start") == d)
    )
    # One location-day holds at most 25 hours, so a single ordered window is small.
    spec = Window.orderBy("window_start")
    return rows.select(
        "window_start", "window_end", "avg_lmp_total", "max_lmp_total", "row_count", F.row_number().over(spec).cast("bigint").alias("position")
    )


def _over_daily(select: str) -> str:
    from nodal.operators.marts import _with_marts

    return _with_marts(", daily AS (SELECT * FROM rolled_out WHERE market_date IS NOT NULL), d AS (SELECT * FROM daily WHERE market_date = (SELECT max(market_date) FROM daily))\n" + select)


# DuckDB statements of the serving queries for the newest market date.
MARKET_DATES_SQL = _over_daily(
    "SELECT market_date, row_number() OVER (ORDER BY market_date DESC) AS position FROM (SELECT DISTINCT market_date FROM daily)"
)
DAILY_KPIS_SQL = _over_daily(
    """SELECT market_date, count(DISTINCT location_name) AS locations,
              avg(CAST(avg_lmp_total_day AS DOUBLE)) AS mean_avg_lmp_total_day,
              max(peak_hourly_lmp_total) AS top_peak_hourly_lmp_total,
              first(location_name ORDER BY peak_hourly_lmp_total DESC NULLS LAST, location_name COLLATE "C") AS top_peak_location
       FROM d GROUP BY market_date"""
)
DAILY_RANKING_SQL = _over_daily(
    """SELECT *, row_number() OVER (ORDER BY peak_hourly_lmp_total DESC NULLS LAST, location_name COLLATE "C") AS position FROM d"""
)
TOP_LOCATIONS_BY_PEAK_SQL = _over_daily(
    """SELECT location_name, peak_hourly_lmp_total, peak_window_start, peak_window_end, hours_included, position FROM (
         SELECT *, row_number() OVER (ORDER BY peak_hourly_lmp_total DESC NULLS LAST, location_name COLLATE "C") AS position FROM d)
       WHERE position <= 25"""
)
TOP_LOCATIONS_PER_DAY_SQL = _over_daily(
    """SELECT market_date, position, location_name, peak_hourly_lmp_total, peak_window_start, avg_lmp_total_day FROM (
         SELECT *, row_number() OVER (PARTITION BY market_date ORDER BY peak_hourly_lmp_total DESC NULLS LAST, location_name COLLATE "C") AS position FROM daily)
       WHERE position <= 25"""
)
LOCATION_OPTIONS_SQL = _over_daily(
    """SELECT location_name, row_number() OVER (ORDER BY location_name COLLATE "C") AS position,
              location_name = (SELECT first(location_name ORDER BY peak_hourly_lmp_total DESC NULLS LAST, location_name COLLATE "C") FROM d) AS is_default
       FROM (SELECT DISTINCT location_name FROM d)"""
)

HOURLY_SERIES_SQL = _over_daily(
    """SELECT * FROM (WITH pick AS (SELECT first(location_name ORDER BY peak_hourly_lmp_total DESC NULLS LAST, location_name COLLATE "C") AS loc,
                          max(market_date) AS md FROM d)
       SELECT window_start, window_end, avg_lmp_total, max_lmp_total, row_count,
              row_number() OVER (ORDER BY window_start) AS position
       FROM dated, pick WHERE location_name = pick.loc AND market_date = pick.md)"""
)


def hourly_price_spread(hourly: DataFrame) -> DataFrame:
    """Per UTC hour: how far apart the locations' average prices are.

    A wide spread between the highest and lowest location in an hour marks
    congestion or losses separating the network. The highest and lowest
    locations break ties by name. Hours without any average are left out.
    """
    rows = hourly.where(F.col("window_start").isNotNull() & F.col("avg_lmp_total").isNotNull())
    high = F.struct(F.negative(F.col("avg_lmp_total")), F.col("location_name"))
    low = F.struct(F.col("avg_lmp_total"), F.col("location_name"))
    return rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("locations"),
        F.min("avg_lmp_total").alias("min_avg_lmp_total"),
        F.max("avg_lmp_total").alias("max_avg_lmp_total"),
        (F.max("avg_lmp_total") - F.min("avg_lmp_total")).cast("decimal(38,9)").alias("spread"),
        F.min_by("location_name", high).alias("highest_location"),
        F.min_by("location_name", low).alias("lowest_location"),
    )


def _over_hourly(select: str) -> str:
    from nodal.operators.marts import _with_marts

    return _with_marts(select)


HOURLY_PRICE_SPREAD_SQL = _over_hourly(
    """SELECT window_start, count(*) AS locations, min(avg_lmp_total) AS min_avg_lmp_total, max(avg_lmp_total) AS max_avg_lmp_total,
              CAST(max(avg_lmp_total) - min(avg_lmp_total) AS DECIMAL(38,9)) AS spread,
              first(location_name ORDER BY avg_lmp_total DESC, location_name COLLATE "C") AS highest_location,
              first(location_name ORDER BY avg_lmp_total, location_name COLLATE "C") AS lowest_location
       FROM hourly_out WHERE window_start IS NOT NULL AND avg_lmp_total IS NOT NULL GROUP BY window_start"""
)


SPIKE_LOOKBACK_HOURS = 24
SPIKE_RATIO = 2.0
SPIKE_MIN_HISTORY = 12


def price_spikes(
    hourly: DataFrame, lookback_hours: int = SPIKE_LOOKBACK_HOURS, ratio: float = SPIKE_RATIO, min_history: int = SPIKE_MIN_HISTORY
) -> DataFrame:
    """Location-hours whose maximum price jumps far above the location's own recent level.

    The recent level is the mean of the location's hourly averages over the
    ``lookback_hours`` preceding hourly rows (at least ``min_history`` of them
    with a price); an hour is a spike when its maximum is at least ``ratio``
    times that level and the level is positive. The window runs over the
    hourly table, one row per location and hour, so a location's series is
    bounded by the time span rather than by its number of source rows.
    """
    rows = hourly.where(F.col("window_start").isNotNull())
    spec = Window.partitionBy("location_name").orderBy("window_start").rowsBetween(-lookback_hours, -1)
    history = rows.select(
        "location_name",
        "window_start",
        "max_lmp_total",
        F.avg(F.col("avg_lmp_total").cast("double")).over(spec).alias("recent_avg_lmp_total"),
        F.count("avg_lmp_total").over(spec).alias("history_hours"),
    )
    return history.where(
        (F.col("history_hours") >= min_history)
        & (F.col("recent_avg_lmp_total") > 0)
        & (F.col("max_lmp_total").cast("double") >= F.col("recent_avg_lmp_total") * ratio)
    ).select(
        "location_name",
        "window_start",
        "max_lmp_total",
        "recent_avg_lmp_total",
        (F.col("max_lmp_total").cast("double") / F.col("recent_avg_lmp_total")).alias("spike_ratio"),
    )


PRICE_SPIKES_SQL = _over_hourly(
    """SELECT location_name, window_start, max_lmp_total, recent_avg_lmp_total,
              CAST(max_lmp_total AS DOUBLE) / recent_avg_lmp_total AS spike_ratio
       FROM (
         SELECT location_name, window_start, max_lmp_total,
                avg(CAST(avg_lmp_total AS DOUBLE)) OVER w AS recent_avg_lmp_total,
                count(avg_lmp_total) OVER w AS history_hours
         FROM hourly_out WHERE window_start IS NOT NULL
         WINDOW w AS (PARTITION BY location_name ORDER BY window_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
       WHERE history_hours >= 12 AND recent_avg_lmp_total > 0 AND CAST(max_lmp_total AS DOUBLE) >= recent_avg_lmp_total * 2.0"""
)
