"""Analyses of price levels: over the day, against a hub, by component, by spell of congestion, and before and after corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodal.functions.market_time import MARKET_ZONE
from nodal.functions.values import load_number
from nodal.operators import marts, staging
from nodal.schemas import PRICE, VENDOR_COLUMNS

DEFAULT_HUB = "HUB.MERIDIAN"
QUANTILES = {"p05": 0.05, "median": 0.5, "p95": 0.95}
COMPONENTS = ("energy_component", "congestion_component", "marginal_loss_component")


def _mean(price: Column) -> Column:
    """Exact mean of decimal prices, rounded half away from zero to 9 decimals."""
    return F.round(F.sum(price) / F.count(price), 9).cast(PRICE)


def _less(a: str, b: str) -> Column:
    """Exact difference of two prices; one digit less in front keeps all 9 decimals of the result."""
    return F.col(a).cast("decimal(37,9)") - F.col(b).cast("decimal(37,9)")


def _month(ts: str, zone: str = MARKET_ZONE) -> Column:
    """First day of the local calendar month of an instant."""
    return F.trunc(F.to_date(F.from_utc_timestamp(F.col(ts), zone)), "month")


def price_by_hour_of_day(hourly: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """How each location's price runs over the day: mean and interpolated quantiles per local clock hour.

    Every hourly average counts once. A group holds one value per market day,
    so exact quantiles need little memory even for a location with many rows.
    """
    priced = hourly.where(F.col("window_start").isNotNull() & F.col("avg_lmp_total").isNotNull())
    value = F.col("avg_lmp_total").cast("double")
    hour = F.hour(F.from_utc_timestamp("window_start", zone))
    found = priced.groupBy("location_name", hour.alias("local_hour")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg(value).alias("avg_price"), F.percentile(value, list(QUANTILES.values())).alias("q")
    )
    return found.select("location_name", "local_hour", "hours", "avg_price", *(F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)))


def hub_basis(hourly: DataFrame, hub: str = DEFAULT_HUB, zone: str = MARKET_ZONE) -> DataFrame:
    """Each location's hourly price less the hub's, summarised per local month.

    The hub gives one row per hour, so that side of the join is small; hours
    in which either has no price are left out.
    """
    priced = hourly.where(F.col("avg_lmp_total").isNotNull()).select("location_name", "window_start", "avg_lmp_total")
    at_hub = priced.where(F.col("location_name") == hub).select("window_start", F.col("avg_lmp_total").alias("hub_price"))
    compared = priced.where(~F.col("location_name").eqNullSafe(F.lit(hub))).join(at_hub, "window_start")
    basis = compared.select(_month("window_start", zone).alias("month"), "location_name", _less("avg_lmp_total", "hub_price").alias("basis"))
    return basis.groupBy("month", "location_name").agg(
        F.count(F.lit(1)).alias("hours_compared"),
        _mean(F.col("basis")).alias("avg_basis"),
        _mean(F.abs("basis")).alias("avg_abs_basis"),
        F.count_if(F.col("basis") > 0).alias("hours_above_hub"),
    )


def monthly_price_components(staged: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Mean price and mean parts per local month and location, over rows that have all of them."""
    prices = ("lmp_total", *COMPONENTS)
    whole = staged.dropna(subset=["market_timestamp_utc", *prices])
    return whole.groupBy(_month("market_timestamp_utc", zone).alias("month"), "location_name").agg(
        F.count(F.lit(1)).alias("records"),
        *(_mean(F.col(c)).alias(f"avg_{c}") for c in prices),
        F.count_if(F.col("congestion_component") != 0).alias("congested_records"),
    )


def congestion_episodes(staged: DataFrame) -> DataFrame:
    """Unbroken runs of UTC hours in which congestion moved a location's price, with their mean and strongest congestion.

    Rows are reduced to hours before a location's hours are put in order, so
    that step depends on the length of its history, not on its rows.
    """
    part = F.col("congestion_component")
    farthest = lambda c: F.struct(F.abs(c), c)
    hours = (
        staged.dropna(subset=["market_timestamp_utc", "congestion_component"])
        .groupBy("location_name", F.date_trunc("hour", "market_timestamp_utc").alias("hour"))
        .agg(F.sum(part).alias("total"), F.count(part).alias("rows"), F.max_by(part, farthest(part)).alias("peak"))
        .where(F.col("peak") != 0)
    )
    place = F.row_number().over(Window.partitionBy("location_name").orderBy("hour"))
    # Within a run, the hour number and the place among congested hours grow alike.
    runs = hours.withColumn("run", F.expr("unix_seconds(hour) div 3600") - place)
    return runs.groupBy("location_name", "run").agg(
        F.min("hour").alias("episode_start"),
        (F.max("hour") + F.make_interval(hours=F.lit(1))).alias("episode_end"),
        F.count(F.lit(1)).alias("hours"),
        F.round(F.sum("total").cast(PRICE) / F.sum("rows"), 9).cast(PRICE).alias("avg_congestion"),
        F.max_by("peak", farthest(F.col("peak"))).cast(PRICE).alias("peak_congestion"),
    ).drop("run")


def first_and_current(landed: DataFrame) -> DataFrame:
    """First and current version of each report record, in one pass over the landing table.

    ``side`` is ``first``, ``current``, or ``both`` where a record was never
    changed in the values that prices are made of.
    """
    load = load_number("load_id")
    values = F.struct(*VENDOR_COLUMNS)
    kept = landed.groupBy("source_file", "source_row_number").agg(
        F.min_by(values, F.struct(load, F.col("row_id"))).alias("first"),
        F.min_by(values, F.struct(F.negative(load), F.col("row_id"))).alias("current"),
    )
    version = lambda side, record: F.struct(F.lit(side).alias("side"), F.col(record).alias("record"))
    versions = F.when(F.col("first") == F.col("current"), F.array(version("both", "first"))).otherwise(
        F.array(version("first", "first"), version("current", "current"))
    )
    rows = kept.select("source_file", "source_row_number", F.explode(versions).alias("v")).select("source_file", "source_row_number", "v.side", "v.record.*")
    return rows.withColumns({"load_id": F.lit(None).cast("string"), "row_id": F.lit(None).cast("string")})


def correction_impact(landed: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Daily averages and peaks that corrected reports moved, before and after.

    Records that never changed are aggregated to hours once, for both sides.
    """
    versions = first_and_current(landed)
    staged = staging.stage_prices(versions, keep=["side"]).where(F.col("market_timestamp_utc").isNotNull())
    hours = marts.hourly_partials(staged, ["side"])
    sides = F.when(F.col("side") == "both", F.array(F.lit("first"), F.lit("current"))).otherwise(F.array("side"))
    hourly = marts.finish_hourly(marts.merge_hourly_partials(hours.withColumn("side", F.explode(sides)), ["side"]), by=["side"])
    days = marts.daily_rollup(hourly, zone, ["side"])
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    compared = days.groupBy("market_date", "location_name").agg(
        of("first", "avg_lmp_total_day").alias("first_avg"),
        of("current", "avg_lmp_total_day").alias("current_avg"),
        of("first", "peak_hourly_lmp_total").alias("first_peak"),
        of("current", "peak_hourly_lmp_total").alias("current_peak"),
        F.count(F.lit(1)).alias("sides"),
    )
    moved = (F.col("sides") < 2) | ~F.col("first_avg").eqNullSafe(F.col("current_avg")) | ~F.col("first_peak").eqNullSafe(F.col("current_peak"))
    return compared.where(moved).select(
        "market_date",
        "location_name",
        "first_avg",
        "current_avg",
        _less("current_avg", "first_avg").alias("avg_change"),
        "first_peak",
        "current_peak",
        _less("current_peak", "first_peak").alias("peak_change"),
    )


def _sql(select: str) -> str:
    return marts._with_marts(select)


# Exact means of decimals in DuckDB: sums of integers in units of 1e-9, rounded half away from zero.
def _sql_mean(value: str) -> str:
    s, n = f"sum(CAST({value} * 1000000000 AS HUGEINT))", f"count({value})"
    return f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(38,9))"


_MONTH = "CAST(date_trunc('month', timezone('America/New_York', timezone('UTC', {}))) AS DATE)"

# DuckDB statements of the analyses over a ``landed_rows`` view.
PRICE_BY_HOUR_OF_DAY_SQL = _sql("""
SELECT location_name, hour(timezone('America/New_York', timezone('UTC', window_start))) AS local_hour, count(*) AS hours,
       avg(CAST(avg_lmp_total AS DOUBLE)) AS avg_price, quantile_cont(CAST(avg_lmp_total AS DOUBLE), 0.05) AS p05,
       quantile_cont(CAST(avg_lmp_total AS DOUBLE), 0.5) AS median, quantile_cont(CAST(avg_lmp_total AS DOUBLE), 0.95) AS p95
FROM hourly_out WHERE window_start IS NOT NULL AND avg_lmp_total IS NOT NULL GROUP BY ALL
""")
HUB_BASIS_SQL = _sql(f"""
, compared AS (
  SELECT {_MONTH.format("l.window_start")} AS month, l.location_name, l.avg_lmp_total - h.avg_lmp_total AS basis
  FROM hourly_out l JOIN hourly_out h ON l.window_start = h.window_start AND h.location_name = '{DEFAULT_HUB}'
  WHERE l.location_name <> '{DEFAULT_HUB}' AND l.avg_lmp_total IS NOT NULL AND h.avg_lmp_total IS NOT NULL
)
SELECT month, location_name, count(*) AS hours_compared, {_sql_mean("basis")} AS avg_basis, {_sql_mean("abs(basis)")} AS avg_abs_basis,
       count(*) FILTER (WHERE basis > 0) AS hours_above_hub
FROM compared GROUP BY ALL
""")
_CURRENT = """landed_rows AS (
  SELECT * FROM main.landed_rows QUALIFY row_number() OVER (PARTITION BY source_file, source_row_number
    ORDER BY CAST(load_id AS DECIMAL(38,9)) {}, row_id COLLATE "C") = 1
), """


def _over_versions(order: str) -> str:
    return staging.STAGED_PRICES_SQL.replace("WITH ", "WITH " + _CURRENT.format(order), 1)


def current_prices_sql() -> str:
    """DuckDB CTEs of staged prices (``staged``) without repeated and superseded landings."""
    return _over_versions("DESC")


MONTHLY_PRICE_COMPONENTS_SQL = _over_versions("DESC") + f"""
SELECT {_MONTH.format("market_timestamp_utc")} AS month, location_name, count(*) AS records,
       {", ".join(_sql_mean(c) for c in ("lmp_total", *COMPONENTS))}, count(*) FILTER (WHERE congestion_component <> 0) AS congested_records
FROM staged WHERE market_timestamp_utc IS NOT NULL AND lmp_total IS NOT NULL AND energy_component IS NOT NULL
  AND congestion_component IS NOT NULL AND marginal_loss_component IS NOT NULL
GROUP BY ALL
"""
CONGESTION_EPISODES_SQL = _over_versions("DESC") + f"""
, parts AS (
  SELECT location_name, date_trunc('hour', market_timestamp_utc) AS hour, congestion_component AS c
  FROM staged WHERE market_timestamp_utc IS NOT NULL AND congestion_component IS NOT NULL
), congested AS (
  SELECT location_name, hour, lag(hour) OVER (PARTITION BY location_name ORDER BY hour) AS previous
  FROM parts GROUP BY location_name, hour HAVING bool_or(c <> 0)
), episodes AS (
  SELECT location_name, hour, count(*) FILTER (WHERE previous IS NULL OR previous <> hour - INTERVAL 1 HOUR)
         OVER (PARTITION BY location_name ORDER BY hour) AS episode
  FROM congested
)
SELECT location_name, min(hour) AS episode_start, max(hour) + INTERVAL 1 HOUR AS episode_end, count(DISTINCT hour) AS hours,
       {_sql_mean("c")} AS avg_congestion, CASE WHEN max(c) >= -min(c) THEN max(c) ELSE min(c) END AS peak_congestion
FROM parts JOIN episodes USING (location_name, hour) GROUP BY location_name, episode ORDER BY ALL
"""


def _days_of(order: str) -> str:
    return f"({_over_versions(order)}{marts._HOURLY_CTE} SELECT * FROM rolled_out WHERE market_date IS NOT NULL)"


CORRECTION_IMPACT_SQL = f"""
SELECT * FROM (
  SELECT coalesce(f.market_date, c.market_date) AS market_date, CASE WHEN f.market_date IS NULL THEN c.location_name ELSE f.location_name END AS location_name,
         f.avg_lmp_total_day AS first_avg, c.avg_lmp_total_day AS current_avg, c.avg_lmp_total_day - f.avg_lmp_total_day AS avg_change,
         f.peak_hourly_lmp_total AS first_peak, c.peak_hourly_lmp_total AS current_peak, c.peak_hourly_lmp_total - f.peak_hourly_lmp_total AS peak_change
  FROM {_days_of("ASC")} f FULL OUTER JOIN {_days_of("DESC")} c ON f.market_date = c.market_date AND f.location_name = c.location_name
  WHERE f.market_date IS NULL OR c.market_date IS NULL OR f.avg_lmp_total_day IS DISTINCT FROM c.avg_lmp_total_day
     OR f.peak_hourly_lmp_total IS DISTINCT FROM c.peak_hourly_lmp_total
)
"""
