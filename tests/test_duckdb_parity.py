"""Each query against an independent DuckDB statement of the same result."""

import duckdb
import pytest

from nodal.operators import  serving, staging
from nodal.plans import audits
from nodal.plans import serving as serving_jobs

TABLES = ["landed_rows", "report_lines", "price_messages", "replay_runs"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    # The statements must not depend on the session zone.
    con.execute("SET TimeZone = 'America/Chicago'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_approximate_locations_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = {r["market_date"]: r["approx_locations"] for r in audits.approx_locations_per_day(spark, folder).collect()}
    sql = staging.STAGED_PRICES_SQL + """
        SELECT CAST(timezone('America/New_York', timezone('UTC', market_timestamp_utc)) AS DATE) AS d, count(DISTINCT location_name)
        FROM staged WHERE market_timestamp_utc IS NOT NULL GROUP BY 1"""
    exact = dict(duck(folder, sql))
    assert set(got) == set(exact)
    errors = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_by_average_allows_only_tie_differences(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = serving_jobs.top_locations_by_average(spark, folder).orderBy("position").collect()
    sql = serving._over_daily("SELECT location_name, avg_lmp_total_day FROM d ORDER BY avg_lmp_total_day DESC NULLS LAST")
    want = duck(folder, sql)[: len(got)]
    assert [r["avg_lmp_total_day"] for r in got] == [w[1] for w in want]
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
