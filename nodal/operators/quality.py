"""Data tests on staging, hourly, daily and stream tables.

A check returns violating rows and passes when there are none. Predicates
use SQL null logic: a null passes the value checks and is caught only by
the not-null check. The summaries scan each model once, counting all of
its columns in a single aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.schemas import DAILY_COLUMNS, HOURLY_COLUMNS

ACCEPTED_MARKET_TYPES = ("day-ahead",)
HOUR_BOUNDS = (1, 24)

# Columns the data tests require to be filled, per model.
STAGING_REQUIRED = [
    "market_date",
    "hour_ending",
    "market_timestamp_utc",
    "market_type",
    "location_id",
    "location_name",
    "location_type",
    "lmp_total",
    "source_file",
    "source_row_number",
    "load_id",
    "row_id",
]
REQUIRED = {"staging": STAGING_REQUIRED, "hourly": HOURLY_COLUMNS, "daily": DAILY_COLUMNS}
GRAINS = {"hourly": ["location_name", "window_start"], "daily": ["market_date", "location_name"]}


def _stack(df: DataFrame, entries: list[tuple[str, F.Column]], label: str = "column_name") -> DataFrame:
    """One aggregation pass, then one output row per (label, count) entry."""
    counts = df.agg(*[c.alias(f"_c{i}") for i, (_, c) in enumerate(entries)])
    rows = F.array(*[F.struct(F.lit(n).alias(label), F.col(f"_c{i}").alias("failing_rows")) for i, (n, _) in enumerate(entries)])
    return counts.select(F.inline(rows))


def null_counts(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    entries = [(c, F.count_if(F.col(c).isNull())) for c in columns]
    return _stack(df, entries).select(F.lit(model).alias("model"), "column_name", F.coalesce("failing_rows", F.lit(0)).alias("failing_rows"))


def check_not_null(staging: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Null counts for the 26 required columns of the three models."""
    models = {"staging": staging, "hourly": hourly, "daily": daily}
    parts = [null_counts(m, models[m], REQUIRED[m]) for m in ("staging", "hourly", "daily")]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def check_accepted_values(staging: DataFrame, accepted=ACCEPTED_MARKET_TYPES) -> DataFrame:
    """Market types outside the accepted values, with their row counts."""
    bad = staging.where(F.col("market_type").isNotNull() & ~F.col("market_type").isin(list(accepted)))
    return bad.groupBy("market_type").agg(F.count(F.lit(1)).alias("failing_rows"))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row; nulls group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("record_count")).where(F.col("record_count") > 1)


def check_unique_grain(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Repeated grains of the hourly and daily tables."""
    h = repeated_keys(hourly, GRAINS["hourly"]).select(
        F.lit("hourly").alias("model"), "location_name", "window_start", F.lit(None).cast("date").alias("market_date"), "record_count"
    )
    d = repeated_keys(daily, GRAINS["daily"]).select(
        F.lit("daily").alias("model"), "location_name", F.lit(None).cast("timestamp").alias("window_start"), "market_date", "record_count"
    )
    return h.unionByName(d)


def _out_of_range(model: str, df: DataFrame, column: str, bounds) -> DataFrame:
    lo, hi = bounds
    c = F.col(column)
    bad = df.where(c.isNotNull() & ~c.between(lo, hi))
    return bad.groupBy(c.cast("bigint").alias("value")).agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "failing_rows"
    )


def check_range(staging: DataFrame, daily: DataFrame, bounds=HOUR_BOUNDS) -> DataFrame:
    """Hour values outside the bounds: staging hour ending and daily hours included."""
    return _out_of_range("staging", staging, "hour_ending", bounds).unionByName(
        _out_of_range("daily", daily, "hours_included", bounds)
    )


def check_positive(hourly: DataFrame) -> DataFrame:
    """Hourly rows whose row count is not above zero."""
    return hourly.where(F.col("row_count") <= 0).select(*HOURLY_COLUMNS)


def _status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("fail"))


def quality_report(staging: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """All 32 tests: 26 not-null, accepted values, 2 grains, 2 ranges, 1 positive count.

    Every test runs whatever the others give; each model is scanned once
    for its column tests and once per grain.
    """
    lo, hi = HOUR_BOUNDS

    def in_range_fail(c):
        return F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi))

    staging_tests = [(f"not_null_staging_{c}", F.count_if(F.col(c).isNull())) for c in STAGING_REQUIRED] + [
        ("accepted_values_staging_market_type", F.count_if(F.col("market_type").isNotNull() & ~F.col("market_type").isin(list(ACCEPTED_MARKET_TYPES)))),
        ("range_staging_hour_ending", in_range_fail("hour_ending")),
    ]
    hourly_tests = [(f"not_null_hourly_{c}", F.count_if(F.col(c).isNull())) for c in HOURLY_COLUMNS] + [
        ("positive_hourly_row_count", F.count_if(F.col("row_count") <= 0)),
    ]
    daily_tests = [(f"not_null_daily_{c}", F.count_if(F.col(c).isNull())) for c in DAILY_COLUMNS] + [
        ("range_daily_hours_included", in_range_fail("hours_included")),
    ]
    parts = []
    for model, df, tests in (("staging", staging, staging_tests), ("hourly", hourly, hourly_tests), ("daily", daily, daily_tests)):
        parts.append(_stack(df, tests, "test_name").select("test_name", F.lit(model).alias("model"), "failing_rows"))
    for model, df in (("hourly", hourly), ("daily", daily)):
        parts.append(
            repeated_keys(df, GRAINS[model]).agg(F.count(F.lit(1)).alias("failing_rows")).select(
                F.lit(f"unique_grain_{model}").alias("test_name"), F.lit(model).alias("model"), "failing_rows"
            )
        )
    out = reduce(DataFrame.unionByName, parts).withColumn("failing_rows", F.coalesce("failing_rows", F.lit(0)).cast("bigint"))
    return _status(out)


def check_stream_sink(stream: DataFrame) -> DataFrame:
    """The six tests of the stream result table."""
    tests = [(f"not_null_{c}", F.count_if(F.col(c).isNull())) for c in ("location_name", "window_start", "window_end", "row_count")]
    tests.append(("positive_row_count", F.count_if(F.col("row_count") <= 0)))
    column_tests = _stack(stream, tests, "test_name")
    grain = repeated_keys(stream, ["location_name", "window_start"]).agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit("unique_grain").alias("test_name"), "failing_rows"
    )
    out = column_tests.unionByName(grain).withColumn("failing_rows", F.coalesce("failing_rows", F.lit(0)).cast("bigint"))
    return _status(out)


def table_row_count(label: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("layer"), "row_count")


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts per layer, stacked."""
    return reduce(DataFrame.unionByName, [table_row_count(k, v) for k, v in layers.items()])


def window_profile(stream: DataFrame) -> DataFrame:
    """Result rows per window start, numbered in time order."""
    from nodal.functions.ordering import number_rows

    counts = stream.groupBy("window_start").agg(F.count(F.lit(1)).alias("row_count"))
    return number_rows(counts, [F.col("window_start").asc_nulls_last()]).select("window_start", "row_count", "position")


def _over_models(select: str) -> str:
    from nodal.operators.marts import _with_marts

    return _with_marts(", daily AS (SELECT * FROM rolled_out WHERE market_date IS NOT NULL)\n" + select)


def _not_null_rows() -> str:
    parts = [f"SELECT 'staging' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failing_rows FROM staged" for c in STAGING_REQUIRED]
    parts += [f"SELECT 'hourly', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM hourly_out" for c in HOURLY_COLUMNS]
    parts += [f"SELECT 'daily', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM daily" for c in DAILY_COLUMNS]
    return "\nUNION ALL ".join(parts)


# DuckDB statements of the data tests over a ``landed_rows`` view.
CHECK_NOT_NULL_SQL = _over_models(f"SELECT *, failing_rows = 0 AS passed FROM ({_not_null_rows()})")
CHECK_ACCEPTED_VALUES_SQL = _over_models(
    "SELECT market_type, count(*) AS failing_rows FROM staged WHERE market_type IS NOT NULL AND market_type NOT IN ('day-ahead') GROUP BY ALL"
)
CHECK_UNIQUE_GRAIN_SQL = _over_models(
    """SELECT 'hourly' AS model, location_name, window_start, NULL::DATE AS market_date, count(*) AS record_count
       FROM hourly_out GROUP BY location_name, window_start HAVING count(*) > 1
       UNION ALL
       SELECT 'daily', location_name, NULL::TIMESTAMP, market_date, count(*) FROM daily GROUP BY market_date, location_name HAVING count(*) > 1"""
)
CHECK_RANGE_SQL = _over_models(
    """SELECT 'staging' AS model, 'hour_ending' AS column_name, hour_ending AS value, count(*) AS failing_rows
       FROM staged WHERE hour_ending IS NOT NULL AND hour_ending NOT BETWEEN 1 AND 24 GROUP BY ALL
       UNION ALL
       SELECT 'daily', 'hours_included', hours_included, count(*) FROM daily WHERE hours_included NOT BETWEEN 1 AND 24 GROUP BY ALL"""
)
CHECK_POSITIVE_SQL = _over_models(
    "SELECT location_name, window_start, window_end, avg_lmp_total, max_lmp_total, row_count FROM hourly_out WHERE row_count <= 0"
)


def _quality_rows() -> str:
    parts = [f"SELECT 'not_null_staging_{c}' AS test_name, 'staging' AS model, count(*) FILTER (WHERE {c} IS NULL) AS failing_rows FROM staged" for c in STAGING_REQUIRED]
    parts += [f"SELECT 'not_null_hourly_{c}', 'hourly', count(*) FILTER (WHERE {c} IS NULL) FROM hourly_out" for c in HOURLY_COLUMNS]
    parts += [f"SELECT 'not_null_daily_{c}', 'daily', count(*) FILTER (WHERE {c} IS NULL) FROM daily" for c in DAILY_COLUMNS]
    parts += [
        "SELECT 'accepted_values_staging_market_type', 'staging', count(*) FILTER (WHERE market_type IS NOT NULL AND market_type <> 'day-ahead') FROM staged",
        "SELECT 'range_staging_hour_ending', 'staging', count(*) FILTER (WHERE hour_ending IS NOT NULL AND hour_ending NOT BETWEEN 1 AND 24) FROM staged",
        "SELECT 'range_daily_hours_included', 'daily', count(*) FILTER (WHERE hours_included NOT BETWEEN 1 AND 24) FROM daily",
        "SELECT 'positive_hourly_row_count', 'hourly', count(*) FILTER (WHERE row_count <= 0) FROM hourly_out",
        "SELECT 'unique_grain_hourly', 'hourly', count(*) FROM (SELECT 1 FROM hourly_out GROUP BY location_name, window_start HAVING count(*) > 1)",
        "SELECT 'unique_grain_daily', 'daily', count(*) FROM (SELECT 1 FROM daily GROUP BY market_date, location_name HAVING count(*) > 1)",
    ]
    return "\nUNION ALL ".join(parts)


QUALITY_REPORT_SQL = _over_models(
    f"SELECT test_name, model, failing_rows, CASE WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({_quality_rows()})"
)


COMPONENT_TOLERANCE = "0.01"


def component_mismatches(staging_rows: DataFrame, tolerance: str = COMPONENT_TOLERANCE) -> DataFrame:
    """Staged rows whose total price differs from energy + congestion + marginal loss.

    The total locational price is the sum of its three components; a row
    whose parts do not add up to it (beyond ``tolerance``, for rounding) was
    mistyped or mangled at the source. Rows with any part missing are not
    judged.
    """
    parts = F.col("energy_component") + F.col("congestion_component") + F.col("marginal_loss_component")
    diff = F.col("lmp_total") - parts
    checked = staging_rows.where(
        F.col("lmp_total").isNotNull()
        & F.col("energy_component").isNotNull()
        & F.col("congestion_component").isNotNull()
        & F.col("marginal_loss_component").isNotNull()
    )
    return checked.where(F.abs(diff) > F.lit(tolerance).cast("decimal(38,9)")).select(
        "source_file",
        "source_row_number",
        "load_id",
        "row_id",
        "location_name",
        "market_timestamp_utc",
        "lmp_total",
        parts.cast("decimal(38,9)").alias("component_sum"),
        diff.cast("decimal(38,9)").alias("difference"),
    )


COMPONENT_MISMATCHES_SQL_SELECT = """
SELECT source_file, source_row_number, load_id, row_id, location_name, market_timestamp_utc, lmp_total,
       CAST(energy_component + congestion_component + marginal_loss_component AS DECIMAL(38,9)) AS component_sum,
       CAST(lmp_total - (energy_component + congestion_component + marginal_loss_component) AS DECIMAL(38,9)) AS difference
FROM staged
WHERE lmp_total IS NOT NULL AND energy_component IS NOT NULL AND congestion_component IS NOT NULL
  AND marginal_loss_component IS NOT NULL
  AND abs(lmp_total - (energy_component + congestion_component + marginal_loss_component)) > 0.01
"""


def _component_sql() -> str:
    from nodal.operators.staging import STAGED_PRICES_SQL

    return STAGED_PRICES_SQL + COMPONENT_MISMATCHES_SQL_SELECT


COMPONENT_MISMATCHES_SQL = _component_sql()
