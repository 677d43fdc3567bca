"""Stream repair, republishing, validation over both paths and table updates, by hand and by their laws. All data is made up or given."""

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from nodal.functions.ordering import running_max_in_groups
from nodal.operators import marts
from nodal.plans import updates, validation, warehouse
from nodal.schemas import STREAM_RESULT
from nodal.sources.messages import decode_messages
from nodal.streaming import event_time, repair
from tests.helpers import landed

MESSAGES = "msg_partition int, msg_offset bigint, published_at timestamp, payload string"


def utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def message(at, minute, hour, location, price, **more):
    payload = {"source_file": "f", "market_date": "03/17/2026", "hour_ending": str(hour), "location_id": location, "location_name": location}
    payload |= {"market_timestamp_utc": f"2026-03-17 {hour:02}:00:00+00:00", "lmp_total": price} | more
    return 0, at, utc(f"2026-03-17 12:{minute:02}"), json.dumps(payload)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repair_adds_changes_keeps_and_deletes(spark, tmp_path):
    window = lambda name, hour, price, n: (name, utc(f"2026-03-{hour}"), utc(f"2026-03-{hour}") + dt.timedelta(hours=1), price, price, n)
    stored = [window("A", "17 01:00", 10.0, 1), window("A", "17 02:00", 20.0, 2), window("gone", "17 03:00", 1.0, 1), window("lonely", "25 03:00", 1.0, 1)]
    repair.store_result(spark.createDataFrame(stored, STREAM_RESULT), str(tmp_path / "t"))
    log = [message(0, 0, 1, "A", "10"), message(1, 1, 2, "A", "20"), message(2, 2, 2, "A", "25"), message(3, 3, 4, "A", ""), message(4, 3, 3, "moved", "1")]
    log += [message(5, 4, 3, "moved", "2", location_name="here"), (0, 6, utc("2026-03-17 13:00"), "{broken")]
    messages = spark.createDataFrame(log, MESSAGES)
    repaired = repair.repair_result(spark, str(tmp_path / "t"), messages, str(tmp_path / "changes"))
    expected = {("A", 1, 10.0, 1, "kept"), ("A", 2, 25.0, 1, "changed"), ("A", 4, None, 1, "added"), ("here", 3, 2.0, 1, "added")}
    assert {(r["location_name"], r["window_start"].hour, r["max_lmp_total"], r["row_count"], r["change"]) for r in repaired.collect()} == expected
    assert same(repair.read_result(spark, str(tmp_path / "t")).drop("day"), repaired.drop("change"))
    files = {(p, os.stat(p).st_mtime_ns) for p in (tmp_path / "t").rglob("*")}
    again = repair.repair_result(spark, str(tmp_path / "t"), messages, str(tmp_path / "again"))
    assert {r["change"] for r in again.collect()} == {"kept"} and same(again.drop("change"), repaired.drop("change"))
    assert {(p, os.stat(p).st_mtime_ns) for p in (tmp_path / "t").rglob("*")} == files


def test_running_maximum_starts_anew_in_each_group(spark):
    rows = [("a", k, (k * 37) % 101) for k in range(300)] + [("b", k, k) for k in range(5)] + [(None, 1, 9), (None, 2, 1)]
    found = running_max_in_groups(spark.createDataFrame(rows, "g string, k int, v bigint"), "g", [F.col("k").asc()], "v", "m", 7).collect()
    assert len(found) == len(rows)
    assert all(r["m"] == max((v for g, k, v in rows if g == r["g"] and k < r["k"]), default=None) for r in found)


def test_stream_of_many_logs_equals_each_log_alone(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.01/price_messages.parquet")
    order = F.row_number().over(Window.partitionBy(F.col("msg_offset") % 3).orderBy("published_at", "msg_offset"))
    log = log.withColumns({"log": (F.col("msg_offset") % 3).cast("string"), "msg_offset": order}).withColumn("published_at", F.timestamp_seconds("msg_offset"))
    together = event_time.stream_result_per_log(decode_messages(log, keep=["log"]), "log").drop("avg_lmp_total")
    names = [r[0] for r in log.select("log").distinct().collect()]
    assert len(names) > 1
    for name in names:
        alone = event_time.stream_result(decode_messages(log.where(F.col("log") == name))).drop("avg_lmp_total")
        assert same(together.where(F.col("log") == name).drop("log"), alone)


def test_two_path_verdicts(spark, data_dir):
    found = {r["source_file"]: r for r in validation.two_path_validation(spark, f"{data_dir}/sf0.1").collect()}
    lines = spark.read.parquet(f"{data_dir}/sf0.1/report_lines.parquet")
    assert len(found) == lines.select("source_file").distinct().count()
    assert {r["status"] for r in found.values()} >= {"match", "rejected", "mismatch"}
    for r in found.values():
        if r["status"] in ("rejected", "no_events"):
            assert set(r[1:6]) == {None}
        else:
            assert r["delivered_messages"] == r["landed_records"] + 1 and r["matching_hours"] <= r["stream_hours"] <= r["warehouse_hours"]
            assert (r["status"] == "match") == (r["matching_hours"] == r["warehouse_hours"])


def test_refreshing_builds_reuses_and_updates(spark, data_dir):
    rows = updates.refresh_stored_tables(spark, f"{data_dir}/sf0.001").collect()
    actions = {(r["run"], r["table_name"]): r["action"] for r in rows}
    tables = ("hourly", "daily", "stream")
    assert [actions[1, t] for t in tables] == ["built"] * 3 and [actions[2, t] for t in tables] == ["reused"] * 3
    assert actions[3, "stream"] == "reused" and actions[3, "hourly"] == actions[3, "daily"]


def test_a_repeated_load_gives_up_the_days_it_left(spark, tmp_path):
    path = str(tmp_path / "hourly")
    row = lambda day, load: {"market_date": f"03/{day}/2026", "load_id": load}
    hourly = warehouse.start_incremental_hourly(spark, path, landed(spark, [row(10, "1.0"), row(12, "2.0")]))
    warehouse.write_daily_table(marts.daily_summary(hourly), str(tmp_path / "daily"))
    touched = warehouse.merge_into_hourly(spark, path, landed(spark, [row(14, "1.0")]))
    warehouse.merge_into_daily(spark, str(tmp_path / "daily"), path, touched)
    assert sorted(r["window_start"].day for r in warehouse.read_hourly(spark, path).collect()) == [12, 14]
    assert sorted(r["market_date"].day for r in warehouse.read_daily(spark, str(tmp_path / "daily")).collect()) == [12, 14]
