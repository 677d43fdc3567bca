"""Landing audits on hand-built rows: copies, revisions, names, loads, current rows, hours."""

import datetime as dt

from nodal.operators import landing, marts, staging
from tests.helpers import landed

L1, L2, L3 = "1773700000.000000", "1773800000.500000", "999999999.000000"


def rows(spark):
    return landed(
        spark,
        [
            {"source_row_number": "7", "load_id": L1, "row_id": "a1", "locational_marginal_price": "10.00"},
            {"source_row_number": "7", "load_id": L2, "row_id": "b1", "locational_marginal_price": "11.00"},
            {"source_row_number": "7", "load_id": L2, "row_id": "b0", "locational_marginal_price": "12.00"},
            {"source_row_number": "8", "load_id": L1, "row_id": "a2", "location_id": "4001"},
            {"source_row_number": "8", "load_id": L1, "row_id": "a2", "location_id": "4001"},
            {"source_row_number": "9", "load_id": L3, "row_id": "c1", "source_file": "old.csv", "market_date": "3/8/2026", "hour_ending": "3"},
            {"source_row_number": "10", "load_id": L3, "row_id": "c2", "source_file": "old.csv", "market_date": "03/08/2026", "hour_ending": "04"},
        ],
    )


def test_duplicate_landings_compare_load_ids_as_numbers(spark):
    got = landing.duplicate_landings(rows(spark)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["loads"], r["landed_rows"], r["distinct_records"], r["first_load_id"], r["last_load_id"]) == (2, 5, 2, L1, L2)


def test_revisions_and_latest_rows(spark):
    rev = landing.landing_revisions(rows(spark)).collect()
    assert [(r["source_row_number"], r["versions"], r["first_price"], r["latest_price"], r["latest_load_id"]) for r in rev] == [("7", 3, "10.00", "12.00", L2)]
    latest = {(r["source_file"], r["source_row_number"]): r["row_id"] for r in landing.landing_latest_rows(rows(spark)).collect()}
    assert latest == {("dalmp_t_20260317.csv", "7"): "b0", ("dalmp_t_20260317.csv", "8"): "a2", ("old.csv", "9"): "c1", ("old.csv", "10"): "c2"}
    again = landing.landing_latest_rows(landing.landing_latest_rows(rows(spark)))
    assert again.count() == 4


def test_names_loads_and_hours(spark):
    names = landing.location_name_collisions(rows(spark)).collect()
    assert [(r["location_name"], r["location_ids"], r["id_count"], r["landed_rows"]) for r in names] == [("HUB", ["4000", "4001"], 2, 7)]
    loads = {r["load_id"]: r for r in landing.load_row_counts(rows(spark)).collect()}
    assert loads[L2]["load_time"] == dt.datetime.fromtimestamp(1773800000.5, dt.timezone.utc).replace(tzinfo=None)
    assert loads[L3]["min_market_date"] == dt.date(2026, 3, 8) and loads[L3]["files"] == 1
    coll = landing.dst_hour_collisions(staging.stage_prices(rows(spark))).collect()
    assert [(r["location_id"], r["market_timestamp_utc"], r["labels"]) for r in coll] == [("4000", dt.datetime(2026, 3, 8, 7), 2)]


def test_incomplete_days(spark):
    daily = marts.daily_summary(marts.hourly_by_location(staging.stage_prices(rows(spark))))
    got = {(r["market_date"], r["expected_hours"], r["missing_hours"]) for r in landing.incomplete_days(daily).collect()}
    assert (dt.date(2026, 3, 8), 23, 22) in got and (dt.date(2026, 3, 17), 24, 23) in got
