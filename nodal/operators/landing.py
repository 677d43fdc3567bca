"""Audits of the raw landing table: loads, copies, revisions and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.functions.market_time import day_length_hours, parse_market_date
from nodal.functions.values import load_number, load_time
from nodal.schemas import LANDED_COLUMNS, VENDOR_COLUMNS


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Report files landed in more than one load.

    Loads are counted from one row per file and load; records only in the
    files that have several loads.
    """
    num = load_number("load_id")
    loads = landed.groupBy("source_file", "load_id").agg(F.count(F.lit(1)).alias("n"))
    files = loads.groupBy("source_file").agg(
        F.count("load_id").alias("loads"),
        F.sum("n").alias("landed_rows"),
        F.min_by("load_id", num).alias("first_load_id"),
        F.max_by("load_id", num).alias("last_load_id"),
    ).where(F.col("loads") > 1)
    records = landed.select(F.col("source_file").alias("_file"), "source_row_number")
    records = records.join(files.select("source_file"), F.col("_file").eqNullSafe(F.col("source_file")), "left_semi").distinct()
    records = records.groupBy("_file").agg(F.count("source_row_number").alias("distinct_records"))
    return files.join(records, F.col("source_file").eqNullSafe(F.col("_file"))).select(
        "source_file", "loads", "landed_rows", "distinct_records", "first_load_id", "last_load_id"
    )


def _version() -> F.Column:
    # The nine vendor values; nulls made explicit so that nulls equal each other.
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.coalesce(F.col(c), F.lit("")).alias("v")) for c in VENDOR_COLUMNS])


def landing_revisions(landed: DataFrame) -> DataFrame:
    """Records whose values changed between loads, with first and latest price.

    Rows are brought together by record once; they are then reduced to one row
    per (record, version), keeping that version's first and latest landing,
    and to one row per record, without another shuffle.
    """
    num = load_number("load_id")
    first_key = F.struct(num.alias("n"), F.col("row_id").alias("r"))
    latest_key = F.struct(F.negative(num).alias("n"), F.col("row_id").alias("r"))
    landing = F.struct("load_id", "locational_marginal_price")
    by_record = landed.select("source_file", "source_row_number", "load_id", "row_id", *VENDOR_COLUMNS).repartition("source_file", "source_row_number")
    versions = by_record.groupBy("source_file", "source_row_number", _version().alias("v")).agg(
        F.min(first_key).alias("fk"),
        F.min_by(landing, first_key).alias("first"),
        F.min(latest_key).alias("lk"),
        F.min_by(landing, latest_key).alias("latest"),
    )
    per_record = versions.groupBy("source_file", "source_row_number").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("first", "fk").alias("first"),
        F.min_by("latest", "lk").alias("latest"),
    )
    return per_record.where(F.col("versions") > 1).select(
        "source_file",
        "source_row_number",
        "versions",
        F.col("first.load_id").alias("first_load_id"),
        F.col("first.locational_marginal_price").alias("first_price"),
        F.col("latest.load_id").alias("latest_load_id"),
        F.col("latest.locational_marginal_price").alias("latest_price"),
    )


def location_name_collisions(landed: DataFrame) -> DataFrame:
    """Location names carried by more than one location id."""
    pairs = landed.groupBy("location_name", "location_id").agg(F.count(F.lit(1)).alias("n"))
    names = pairs.groupBy("location_name").agg(
        F.array_sort(F.collect_list("location_id")).alias("location_ids"),
        F.count(F.lit(1)).alias("id_count"),
        F.sum("n").alias("landed_rows"),
    )
    return names.where(F.col("id_count") > 1)


def load_row_counts(landed: DataFrame) -> DataFrame:
    """Rows, files and market-date range per load, with the load time."""
    d = parse_market_date("market_date")
    return landed.groupBy("load_id").agg(
        F.first(load_time("load_id")).alias("load_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.min(d).alias("min_market_date"),
        F.max(d).alias("max_market_date"),
    ).select("load_id", "load_time", "rows", "files", "min_market_date", "max_market_date")


def landing_latest_rows(landed: DataFrame) -> DataFrame:
    """One current row per file record: the newest load's version.

    Within the newest load, the row with the smallest row_id is kept. The
    choice is an aggregation (``min_by``) rather than a window, so a file
    with many records or many loads is reduced map-side.
    """
    key = F.struct(F.negative(load_number("load_id")), F.col("row_id"))
    others = [c for c in LANDED_COLUMNS if c not in ("source_file", "source_row_number")]
    latest = landed.groupBy("source_file", "source_row_number").agg(F.min_by(F.struct(*others), key).alias("r"))
    return latest.select(*[F.col(c) if c in ("source_file", "source_row_number") else F.col(f"r.{c}").alias(c) for c in LANDED_COLUMNS])


def dst_hour_collisions(staged: DataFrame) -> DataFrame:
    """UTC hours fed by more than one market date and hour label of one location id."""
    rows = staged.where(F.col("market_timestamp_utc").isNotNull())
    label = F.struct("market_date", "hour_ending")
    groups = rows.groupBy("location_id", "market_timestamp_utc").agg(
        F.count_distinct(label).alias("labels"), F.count(F.lit(1)).alias("landed_rows")
    )
    return groups.where(F.col("labels") > 1)


def incomplete_days(daily: DataFrame) -> DataFrame:
    """Daily rows whose hour count differs from the length of that New York day."""
    expected = day_length_hours("market_date")
    return (
        daily.where(F.col("market_date").isNotNull())
        .select("market_date", "location_name", "hours_included", expected.alias("expected_hours"))
        .where(F.col("hours_included") != F.col("expected_hours"))
        .withColumn("missing_hours", F.col("expected_hours") - F.col("hours_included"))
    )


def approx_locations_per_day(staged: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct location names per New York market day (HyperLogLog++)."""
    from nodal.functions.market_time import local_date

    rows = staged.where(F.col("market_timestamp_utc").isNotNull())
    return rows.groupBy(local_date("market_timestamp_utc").alias("market_date")).agg(
        F.approx_count_distinct("location_name", rsd=relative_error).alias("approx_locations")
    )




# DuckDB statements of the landing audits over a ``landed_rows`` view.
DUPLICATE_LANDINGS_SQL = """
SELECT source_file, count(DISTINCT load_id) AS loads, count(*) AS landed_rows,
       count(DISTINCT source_row_number) AS distinct_records,
       arg_min(load_id, CAST(load_id AS DECIMAL(38,9))) AS first_load_id,
       arg_max(load_id, CAST(load_id AS DECIMAL(38,9))) AS last_load_id
FROM landed_rows GROUP BY source_file HAVING count(DISTINCT load_id) > 1
"""

LOCATION_NAME_COLLISIONS_SQL = """
SELECT location_name, list_sort(list(DISTINCT location_id)) AS location_ids,
       count(DISTINCT location_id) AS id_count, count(*) AS landed_rows
FROM landed_rows GROUP BY location_name HAVING count(DISTINCT location_id) > 1
"""

LOAD_ROW_COUNTS_SQL = """
SELECT load_id, make_timestamp(CAST(CAST(load_id AS DECIMAL(38,9)) * 1000000 AS BIGINT)) AS load_time,
       count(*) AS rows, count(DISTINCT source_file) AS files,
       min(CASE WHEN regexp_full_match(market_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(market_date, '%m/%d/%Y')::DATE END) AS min_market_date,
       max(CASE WHEN regexp_full_match(market_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(market_date, '%m/%d/%Y')::DATE END) AS max_market_date
FROM landed_rows GROUP BY load_id
"""

LANDING_LATEST_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, source_row_number
                               ORDER BY CAST(load_id AS DECIMAL(38,9)) DESC, row_id COLLATE "C") AS rn
  FROM landed_rows) WHERE rn = 1
"""

LANDING_REVISIONS_SQL = """
WITH r AS (
  SELECT *, CAST(load_id AS DECIMAL(38,9)) AS ln FROM landed_rows
), v AS (
  SELECT source_file, source_row_number,
         count(DISTINCT [market_date, hour_ending, location_id, location_name, location_type,
                         locational_marginal_price, energy_component, congestion_component,
                         marginal_loss_component]::VARCHAR) AS versions,
         arg_min(load_id, (ln, row_id COLLATE "C")) AS first_load_id,
         arg_min(locational_marginal_price, (ln, row_id COLLATE "C")) AS first_price,
         arg_min(load_id, (-ln, row_id COLLATE "C")) AS latest_load_id,
         arg_min(locational_marginal_price, (-ln, row_id COLLATE "C")) AS latest_price
  FROM r GROUP BY ALL
)
SELECT * FROM v WHERE versions > 1
"""


def _over_staged(select: str) -> str:
    from nodal.operators.staging import STAGED_PRICES_SQL

    return STAGED_PRICES_SQL + select


DST_HOUR_COLLISIONS_SQL = _over_staged(
    """SELECT location_id, market_timestamp_utc, count(DISTINCT (market_date, hour_ending)) AS labels, count(*) AS landed_rows
       FROM staged WHERE market_timestamp_utc IS NOT NULL GROUP BY ALL HAVING count(DISTINCT (market_date, hour_ending)) > 1"""
)


def _over_daily(select: str) -> str:
    from nodal.operators.marts import _with_marts

    return _with_marts(", daily AS (SELECT * FROM rolled_out WHERE market_date IS NOT NULL)\n" + select)


INCOMPLETE_DAYS_SQL = _over_daily(
    """SELECT * FROM (WITH sized AS (
         SELECT *, CAST(epoch(timezone('America/New_York', (market_date + 1)::TIMESTAMP))
                        - epoch(timezone('America/New_York', market_date::TIMESTAMP)) AS BIGINT) // 3600 AS expected_hours
         FROM daily)
       SELECT market_date, location_name, hours_included, expected_hours, expected_hours - hours_included AS missing_hours
       FROM sized WHERE hours_included <> expected_hours)"""
)
