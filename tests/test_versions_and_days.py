"""Record versions, spells of congestion, and market days from the stream, worked out by hand. All prices are made up."""

import datetime as dt
from decimal import Decimal

from nodal.operators import history, landing, marts, prices, staging
from nodal.plans.validation import certify_days
from nodal.schemas import STREAM_RESULT
from nodal.streaming.daily_job import read_days, run_daily_stream
from nodal.streaming.hourly_job import StreamLayout, message_stream_from_files
from tests.helpers import landed
from tests.test_stream import Log, event, sentinel

LOADS = ("999.5", "1000.25", "2000", "3000", "4000")


def test_versions_begin_with_changed_values(spark):
    version = lambda load, price, row="7", **more: {"load_id": LOADS[load], "source_row_number": row, "locational_marginal_price": price, **more}
    rows = landed(spark, [
        version(0, "1", row_id="b"), version(0, "9", row_id="c"), version(1, "1"), version(2, None), version(3, None), version(4, "1"),
        version(1, "5", "8"), version(3, "5.0", "8"),
    ])
    found = history.price_history(rows)
    second = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    columns = ("source_row_number", "version", "locational_marginal_price", "valid_from", "valid_to")
    assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == [
        ("7", 1, "1", second(999.5), second(2000)), ("7", 2, None, second(2000), second(4000)), ("7", 3, "1", second(4000), None),
        ("8", 1, "5", second(1000.25), second(3000)), ("8", 2, "5.0", second(3000), None),
    ]
    at = lambda moment: sorted((r["source_row_number"], r["version"]) for r in history.known_at(found, moment).collect())
    assert at("1970-01-01 00:16:39") == []
    assert at("1970-01-01 00:33:20") == [("7", 2), ("8", 1)]
    latest = landing.landing_latest_rows(rows).select("source_row_number", "locational_marginal_price")
    assert found.where("valid_to is null").select(latest.columns).exceptAll(latest).count() == 0 == history.price_history(rows.limit(0)).count()


def test_congestion_runs_over_midnight_and_ends_with_a_quiet_or_missing_hour(spark):
    hour = lambda day, h, part, where="A": {"market_date": f"03/{day}/2026", "hour_ending": str(h), "congestion_component": part, "location_name": where}
    rows = [hour(17, 23, "1"), hour(17, 24, "-3"), hour(17, 24, "0"), hour(18, 1, "3"), hour(18, 2, "0.00"), hour(18, 3, "2"), hour(18, 5, "-1"), hour(18, 6, None)]
    rows += [hour(18, 4, "0", "B"), hour(18, 4, None, "B")]
    found = prices.congestion_episodes(staging.stage_prices(landed(spark, rows))).orderBy("episode_start").collect()
    at = lambda day, h: dt.datetime(2026, 3, day, h)
    assert [tuple(r) for r in found] == [
        ("A", at(18, 2), at(18, 5), 3, Decimal("0.25"), Decimal(3)),
        ("A", at(18, 6), at(18, 7), 1, Decimal(2), Decimal(2)),
        ("A", at(18, 8), at(18, 9), 1, Decimal(-1), Decimal(-1)),
    ]


def test_a_day_is_appended_once_its_midnight_has_passed(spark, tmp_path):
    log_dir, layout = str(tmp_path / "log"), StreamLayout(str(tmp_path / "stream"))
    log = Log(spark, log_dir)

    def run():
        query = run_daily_stream(message_stream_from_files(spark, f"{log_dir}/*/*.parquet", 1), layout)
        query.awaitTermination()
        assert query.exception() is None
        return [tuple(r) for r in read_days(spark, layout).collect()]

    # New York midnight is at 04:00 UTC in March.
    log.add([event("02:00:00", "10"), event("02:10:00", "20"), event("03:00:00", "20")])
    log.add([event("04:00:04", "50")])
    assert run() == []
    log.add([event("04:10:00", "70"), event("03:30:00", "999")])
    day = (dt.date(2026, 3, 17), "HUB", 50 / 3, 20.0, dt.datetime(2026, 3, 18, 2), dt.datetime(2026, 3, 18, 3), 2, 3)
    assert run() == [day]
    log.add([sentinel("23:00:05")])
    assert run() == [day] == run()


def test_days_are_held_when_an_hour_differs(spark):
    hour = lambda where, h, price: {"location_name": where, "hour_ending": str(h), "locational_marginal_price": price}
    hourly = marts.hourly_by_location(staging.stage_prices(landed(spark, [hour(w, h, "10") for w in "ABCD" for h in (1, 2)])))
    at = lambda h: dt.datetime(2026, 3, 17, 3 + h)
    stream = [(w, at(h), at(h + 1), 10.0, 10.0, 1) for w in "ABCD" for h in (1, 2)]
    stream[3] = ("B", at(2), at(3), 10.1, 10.1, 1)
    del stream[5]
    stream.append(("D", at(3), at(4), 10.0, 10.0, 1))
    found = certify_days(hourly, spark.createDataFrame(stream, STREAM_RESULT)).orderBy("location_name").collect()
    assert [(r["location_name"], *tuple(r)[-3:]) for r in found] == [("A", 2, 0, "published"), ("B", 1, 0, "held"), ("C", 1, 0, "held"), ("D", 2, 1, "held")]
