"""Staging: typed prices from the raw landing table, and parse diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.functions.market_time import market_hour_start, parse_hour, parse_market_date
from nodal.functions.values import parse_price

MARKET_TYPE = "day-ahead"
STAGING_VIEW = "staging_day_ahead_prices"

_PRICE_SOURCES = [
    ("lmp_total", "locational_marginal_price"),
    ("energy_component", "energy_component"),
    ("congestion_component", "congestion_component"),
    ("marginal_loss_component", "marginal_loss_component"),
]


def stage_prices(landed: DataFrame, market_type: str = MARKET_TYPE, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per landed row; repeated rows stay.

    Dates, hours and row numbers that do not parse become null, as do prices
    that are empty, ``n/a``, carry a currency sign or a thousands separator.
    Columns named in ``keep`` are passed on.
    """
    d = parse_market_date("market_date")
    h = parse_hour("hour_ending")
    return landed.select(
        d.alias("market_date"),
        h.alias("hour_ending"),
        market_hour_start(d, h).alias("market_timestamp_utc"),
        F.lit(market_type).alias("market_type"),
        "location_id",
        "location_name",
        "location_type",
        *[parse_price(src).alias(dst) for dst, src in _PRICE_SOURCES],
        "source_file",
        F.col("source_row_number").try_cast("bigint").alias("source_row_number"),
        "load_id",
        "row_id",
        *keep,
    )


def publish_staging(staged: DataFrame, view: str = STAGING_VIEW) -> DataFrame:
    """Publish staging as a view, the way the warehouse exposes it."""
    staged.createOrReplaceTempView(view)
    return staged.sparkSession.table(view)


def market_timestamps(landed: DataFrame) -> DataFrame:
    """Each distinct (market_date, hour_ending) text pair and the UTC start of its hour."""
    pairs = landed.select("market_date", "hour_ending").distinct()
    d = parse_market_date("market_date")
    h = parse_hour("hour_ending")
    return pairs.select(
        "market_date",
        "hour_ending",
        d.alias("market_date_parsed"),
        h.alias("hour_number"),
        market_hour_start(d, h).alias("market_timestamp_utc"),
    )


def unparseable_values(landed: DataFrame) -> DataFrame:
    """Raw texts that are present but give null in staging, per column."""
    checks = [
        ("market_date", parse_market_date("market_date")),
        ("hour_ending", parse_hour("hour_ending")),
    ] + [(src, parse_price(src)) for _, src in _PRICE_SOURCES]
    failures = F.array(
        *[
            F.when(F.col(c).isNotNull() & parsed.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c, parsed in checks
        ]
    )
    exploded = landed.select(F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
    return exploded.groupBy(F.col("f.column_name").alias("column_name"), F.col("f.raw_value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("failing_rows")
    )


# DuckDB statement of staging over a ``landed_rows`` view, used as an
# independent check of ``stage_prices``. DuckDB resolves an ambiguous autumn
# local time to the later instant, so the earlier one is chosen explicitly.
STAGED_PRICES_SQL = r"""
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(market_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(market_date, '%m/%d/%Y')::DATE END AS d,
    CASE WHEN regexp_full_match(trim(hour_ending), '[+-]?[0-9]{1,9}')
         THEN TRY_CAST(trim(hour_ending) AS BIGINT) END AS h
  FROM landed_rows
), walled AS (
  SELECT *, d + to_hours(h - 1) AS wall FROM typed
), staged AS (
  SELECT
    d AS market_date,
    h AS hour_ending,
    CASE WHEN wall IS NOT NULL THEN
      CASE WHEN timezone('America/New_York', timezone('America/New_York', wall) - INTERVAL 1 HOUR) = wall
           THEN timezone('UTC', timezone('America/New_York', wall)) - INTERVAL 1 HOUR
           ELSE timezone('UTC', timezone('America/New_York', wall)) END
    END AS market_timestamp_utc,
    'day-ahead' AS market_type,
    location_id, location_name, location_type,
    TRY_CAST(regexp_replace(locational_marginal_price, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)) AS lmp_total,
    TRY_CAST(regexp_replace(energy_component, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)) AS energy_component,
    TRY_CAST(regexp_replace(congestion_component, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)) AS congestion_component,
    TRY_CAST(regexp_replace(marginal_loss_component, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9)) AS marginal_loss_component,
    source_file,
    CASE WHEN regexp_full_match(trim(source_row_number), '[+-]?[0-9]{1,18}')
         THEN TRY_CAST(trim(source_row_number) AS BIGINT) END AS source_row_number,
    load_id, row_id,
    market_date AS raw_market_date, hour_ending AS raw_hour_ending,
    locational_marginal_price AS raw_lmp, energy_component AS raw_energy,
    congestion_component AS raw_congestion, marginal_loss_component AS raw_loss
  FROM walled
)
"""

STAGE_PRICES_SQL = STAGED_PRICES_SQL + """
SELECT market_date, hour_ending, market_timestamp_utc, market_type, location_id, location_name,
       location_type, lmp_total, energy_component, congestion_component, marginal_loss_component,
       source_file, source_row_number, load_id, row_id
FROM staged
"""

MARKET_TIMESTAMPS_SQL = STAGED_PRICES_SQL + """
SELECT DISTINCT raw_market_date AS market_date, raw_hour_ending AS hour_ending,
       market_date AS market_date_parsed, hour_ending AS hour_number, market_timestamp_utc
FROM staged
"""

UNPARSEABLE_VALUES_SQL = STAGED_PRICES_SQL + """
SELECT column_name, raw_value, count(*) AS failing_rows FROM (
  SELECT 'market_date' AS column_name, raw_market_date AS raw_value FROM staged WHERE raw_market_date IS NOT NULL AND market_date IS NULL
  UNION ALL SELECT 'hour_ending', raw_hour_ending FROM staged WHERE raw_hour_ending IS NOT NULL AND hour_ending IS NULL
  UNION ALL SELECT 'locational_marginal_price', raw_lmp FROM staged WHERE raw_lmp IS NOT NULL AND lmp_total IS NULL
  UNION ALL SELECT 'energy_component', raw_energy FROM staged WHERE raw_energy IS NOT NULL AND energy_component IS NULL
  UNION ALL SELECT 'congestion_component', raw_congestion FROM staged WHERE raw_congestion IS NOT NULL AND congestion_component IS NULL
  UNION ALL SELECT 'marginal_loss_component', raw_loss FROM staged WHERE raw_loss IS NOT NULL AND marginal_loss_component IS NULL
) GROUP BY ALL
"""
