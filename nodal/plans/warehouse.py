"""Warehouse path: staging view, hourly table, daily table and data tests.

Each job reads the landing table, builds its model with the operators and,
where the model is a table, rebuilds it in full under a new folder of the
shared root and returns it read back from storage. Other jobs use stored tables
that are kept between calls and follow the landing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.functions.market_time import local_date
from nodal.operators import marts, staging
from nodal.schemas import DAILY_COLUMNS, HOURLY_COLUMNS, LANDED_COLUMNS
from nodal.session import run_folder, use_utc
from nodal.sinks.stored import StoredTable, home_folder, keep_current
from nodal.sinks.tables import replace_days, write_partitioned
from nodal.sources.tables import landed_rows


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_prices(landed_rows(spark, tables_dir))


def write_hourly_table(hourly: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write the hourly table, one folder per UTC day of ``window_start``.

    Besides the published columns the files keep ``price_sum`` and
    ``price_count``, so later loads can be merged exactly.
    """
    write_partitioned(hourly, path, F.to_date("window_start"), "location_name", mode)
    return read_hourly(hourly.sparkSession, path)


def write_daily_table(daily: DataFrame, path: str) -> DataFrame:
    """Rebuild the daily table, one folder per market date (the partition column)."""
    write_partitioned(daily, path, "market_date", "location_name")
    return read_daily(daily.sparkSession, path)


def hourly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly model as a lazy plan over the landing table, with its mergeable sums."""
    return marts.hourly_by_location(staged(spark, tables_dir), keep_sums=True)


def daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily model as a lazy plan over the landing table."""
    return marts.daily_summary(hourly_table(spark, tables_dir))


def stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows, published as the staging view."""
    return staging.publish_staging(staged(spark, tables_dir))


def market_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.market_timestamps(landed_rows(spark, tables_dir))


def unparseable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.unparseable_values(landed_rows(spark, tables_dir))


def build_hourly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the hourly table in full and return it as stored."""
    use_utc(spark)
    return write_hourly_table(hourly_table(spark, tables_dir), run_folder(spark, "hourly_mart"))


def build_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the daily table in full from the stored hourly table."""
    use_utc(spark)
    hourly = write_hourly_table(hourly_table(spark, tables_dir), run_folder(spark, "hourly_mart"))
    return write_daily_table(marts.daily_summary(hourly), run_folder(spark, "daily_mart"))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_rollup(hourly_table(spark, tables_dir))


def peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.peak_hour(hourly_table(spark, tables_dir))


#: Part of the record of a stored table; a change to what the tables hold needs a new one.
_DEFINITION = "hourly sums, daily summary"


def refresh_hourly(spark: SparkSession, landing: str, home: str | None = None) -> StoredTable:
    """Bring the stored hourly table of a landing table (its path) up to date; only new landing files are read.

    ``home`` is where the table is kept, by default a place known by ``landing``.
    """
    use_utc(spark)
    rows = lambda paths: staging.stage_prices(spark.read.parquet(*paths).select(*LANDED_COLUMNS))
    return keep_current(
        spark,
        home or home_folder(spark, landing, "hourly"),
        landing,
        lambda folder: write_hourly_table(marts.hourly_by_location(rows([landing]), keep_sums=True), folder),
        lambda folder, new: add_to_hourly(spark, folder, rows(new)),
        _DEFINITION,
    )


def refresh_daily(spark: SparkSession, landing: str, hourly: str, home: str | None = None) -> StoredTable:
    """Bring the stored daily table up to date from the stored hourly table at ``hourly``, which must be current."""

    def update(folder: str, new: list[str]) -> None:
        staged_rows = staging.stage_prices(spark.read.parquet(*new).select(*LANDED_COLUMNS))
        merge_into_daily(spark, folder, hourly, staged_rows.select(F.date_trunc("hour", "market_timestamp_utc").alias("window_start")))

    return keep_current(
        spark,
        home or home_folder(spark, landing, "daily"),
        landing,
        lambda folder: write_daily_table(marts.daily_summary(read_hourly(spark, hourly)), folder),
        update,
        _DEFINITION,
    )


def add_to_hourly(spark: SparkSession, path: str, new: DataFrame) -> None:
    """Add staged rows to an hourly table, rewriting only the UTC days that they touch."""
    parts = marts.hourly_partials(new).withColumn("day", F.to_date("window_start")).checkpoint(eager=True)
    touched = parts.select(F.col("day").alias("touched")).distinct()
    stored = spark.read.schema(STORED_HOURLY).parquet(path)
    kept = stored.join(touched, F.col("day").eqNullSafe(F.col("touched")), "left_semi").select(*parts.columns)
    merged = marts.finish_hourly(marts.merge_hourly_partials(kept.unionByName(parts)), keep_sums=True).checkpoint(eager=True)
    write_partitioned(merged, path, F.to_date("window_start"), "location_name", only_present_days=True)


def current_tables(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Folders of the hourly and daily tables over what is landed now; they are rebuilt only when that has changed."""
    landing = f"{tables_dir.rstrip('/')}/landed_rows.parquet"
    hourly = refresh_hourly(spark, landing).folder
    return hourly, refresh_daily(spark, landing, hourly).folder


def stored_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored hourly and daily tables over what is landed now."""
    hourly_path, daily_path = current_tables(spark, tables_dir)
    return read_hourly(spark, hourly_path), read_daily(spark, daily_path)


STORED_HOURLY = (
    "location_name string, window_start timestamp, window_end timestamp, avg_lmp_total decimal(38,9), "
    "max_lmp_total decimal(38,9), row_count bigint, price_sum decimal(38,9), price_count bigint, day date"
)
STORED_DAILY = (
    "market_date date, location_name string, avg_lmp_total_day decimal(38,9), peak_hourly_lmp_total decimal(38,9), "
    "peak_window_start timestamp, peak_window_end timestamp, hours_included bigint, source_rows_included bigint"
)


def read_hourly(spark: SparkSession, path: str, with_day: bool = False) -> DataFrame:
    df = spark.read.schema(STORED_HOURLY).parquet(path)
    return df.select(*HOURLY_COLUMNS, *(["day"] if with_day else []))


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_DAILY).parquet(path).select(*DAILY_COLUMNS)


def default_merge_load(landed: DataFrame):
    """Smallest load id (as a number) with at least half of the landed rows at or below it."""
    from pyspark.sql import Window

    from nodal.functions.values import load_number

    per_load = landed.groupBy(load_number("load_id").alias("n")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per load: a small table, ordered in one window.
    cum = per_load.withColumn("cum", F.sum("rows").over(Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)))
    total = landed.select(F.count(F.lit(1))).scalar()
    return cum.where(F.col("cum") * 2 >= total).select(F.min("n")).scalar()


def newest_load_before_merge(landed: DataFrame, load_bound):
    if load_bound is None:
        return default_merge_load(landed)
    return F.lit(str(load_bound)).try_cast("decimal(38,9)")


def _contributions_path(table_path: str) -> str:
    return f"{table_path}_contributions"


STORED_CONTRIBUTIONS = (
    "location_name string, window_start timestamp, load_id string, price_sum decimal(38,9), "
    "price_count bigint, max_lmp_total decimal(38,9), row_count bigint, day date"
)


def _load_partials(rows: DataFrame) -> DataFrame:
    """Partial hourly sums per location, hour and load."""
    staged_rows = staging.stage_prices(rows)
    return (
        staged_rows.groupBy("location_name", F.date_trunc("hour", "market_timestamp_utc").alias("window_start"), "load_id")
        .agg(
            F.sum("lmp_total").alias("price_sum"),
            F.count("lmp_total").alias("price_count"),
            F.max("lmp_total").alias("max_lmp_total"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .withColumn("day", F.to_date("window_start"))
    )


def start_incremental_hourly(spark: SparkSession, table_path: str, rows: DataFrame) -> DataFrame:
    """Create an hourly table that later loads can be merged into."""
    use_utc(spark)
    parts = _load_partials(rows)
    write_partitioned(parts, _contributions_path(table_path), "day", "location_name")
    contributions = spark.read.schema(STORED_CONTRIBUTIONS).parquet(_contributions_path(table_path))
    return write_hourly_table(marts.finish_hourly(marts.merge_hourly_partials(contributions.drop("load_id", "day")), keep_sums=True), table_path)


def merge_into_hourly(spark: SparkSession, table_path: str, new_rows: DataFrame) -> DataFrame:
    """Merge newly landed rows into an hourly table made by ``start_incremental_hourly``.

    Next to the table, partial sums are kept per location, hour and load.
    A merge replaces the partials of the loads it carries, then rebuilds the
    UTC days that those loads touch now or touched before from all partials of
    those days. Merging the same loads again, or rerunning after a failure,
    gives the same table. Only the touched day folders are rewritten.
    Returns the start of every hour that may have changed.
    """
    import datetime as dt

    contrib_path = _contributions_path(table_path)
    new_parts = _load_partials(new_rows).checkpoint(eager=True)
    loads = new_parts.select("load_id").distinct()
    stored = spark.read.schema(STORED_CONTRIBUTIONS).parquet(contrib_path)
    hours = new_parts.select("window_start").unionByName(stored.join(loads, "load_id", "left_semi").select("window_start")).distinct().checkpoint(eager=True)
    touched = hours.select(F.to_date("window_start").alias("day")).distinct()
    kept = stored.join(touched, stored["day"].eqNullSafe(touched["day"]), "left_semi").join(loads, "load_id", "left_anti")
    # Materialize before rewriting the folders it was read from.
    days = kept.unionByName(new_parts).checkpoint(eager=True)
    replace_days(days, contrib_path, "day", "location_name", touched)
    merged = marts.finish_hourly(marts.merge_hourly_partials(days.drop("load_id", "day")), keep_sums=True)
    replace_days(merged.withColumn("day", F.to_date("window_start")).checkpoint(eager=True), table_path, "day", "location_name", touched)
    loads.withColumn("merged_at", F.lit(dt.datetime.now(dt.timezone.utc))).write.mode("append").parquet(f"{table_path}_merged_loads")
    return hours


def hourly_mart_merge(spark: SparkSession, tables_dir: str, load_bound=None) -> DataFrame:
    """Build the hourly table up to load ``L`` and merge the later loads into it.

    The result equals a full rebuild over all landed rows.
    """
    from nodal.functions.values import load_number

    use_utc(spark)
    landed = landed_rows(spark, tables_dir)
    bound = newest_load_before_merge(landed, load_bound)
    path = run_folder(spark, "hourly_mart")
    start_incremental_hourly(spark, path, landed.where(load_number("load_id") <= bound))
    merge_into_hourly(spark, path, landed.where(~(load_number("load_id") <= bound)))
    return read_hourly(spark, path)


def merge_into_daily(spark: SparkSession, daily_path: str, hourly_path: str, touched_hourly: DataFrame) -> None:
    """Rebuild the market-date folders of the daily table that the hours in ``touched_hourly`` fall into."""
    dates = touched_hourly.where(F.col("window_start").isNotNull()).select(local_date("window_start").alias("market_date")).distinct()
    utc_days = dates.select(F.explode(F.array(F.col("market_date"), F.date_add("market_date", 1))).alias("day")).distinct()
    hourly = spark.read.schema(STORED_HOURLY).parquet(hourly_path).join(utc_days, "day", "left_semi").select(*HOURLY_COLUMNS)
    rebuilt = marts.daily_summary(hourly).join(dates, "market_date", "left_semi").checkpoint(eager=True)
    replace_days(rebuilt, daily_path, "market_date", "location_name", dates)


def daily_mart_merge(spark: SparkSession, tables_dir: str, load_bound=None) -> DataFrame:
    """Build both tables up to load ``L``, then merge the later loads day by day."""
    from nodal.functions.values import load_number

    use_utc(spark)
    landed = landed_rows(spark, tables_dir)
    bound = newest_load_before_merge(landed, load_bound)
    hourly_path, daily_path = run_folder(spark, "hourly_mart"), run_folder(spark, "daily_mart")
    hourly = start_incremental_hourly(spark, hourly_path, landed.where(load_number("load_id") <= bound))
    write_daily_table(marts.daily_summary(hourly), daily_path)
    touched = merge_into_hourly(spark, hourly_path, landed.where(~(load_number("load_id") <= bound)))
    merge_into_daily(spark, daily_path, hourly_path, touched)
    return read_daily(spark, daily_path)


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view, hourly table, daily table, then every data test, recorded with the run time."""
    import datetime as dt

    from nodal.operators import quality

    use_utc(spark)
    root = run_folder(spark, "warehouse")
    stg = staging.publish_staging(staged(spark, tables_dir))
    hourly = write_hourly_table(marts.hourly_by_location(stg, keep_sums=True), f"{root}/hourly")
    daily = write_daily_table(marts.daily_summary(hourly), f"{root}/daily")
    report = quality.quality_report(stg, hourly, daily).withColumn("run_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    report.write.mode("append").parquet(f"{root}/data_tests")
    return daily
