"""Stored tables follow their input files and are written only when those change."""

import os
import shutil

import pytest

from nodal.operators import marts, staging
from nodal.plans import audits, replay, serving, warehouse
from nodal.session import shared_root
from nodal.sinks.stored import BUILT, REUSED, UPDATED
from nodal.streaming.hourly_job import StreamLayout, read_results, refresh_stream, stream_log_folder


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def written(spark):
    """Every file of the tables under the shared folder with its modification time."""
    root = shared_root(spark).replace("file:", "") + "/nodal"
    return {(p, os.stat(p).st_mtime_ns) for folder, _, names in os.walk(root) for n in names if os.path.exists(p := os.path.join(folder, n))}


@pytest.fixture()
def tables(spark, data_dir, tmp_path):
    """Tables as folders of files that a test may add to."""
    for name in ("landed_rows", "price_messages"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copyfile(f"{data_dir}/sf0.01/{name}.parquet", tmp_path / f"{name}.parquet" / "first.parquet")
    return str(tmp_path)


def test_second_calls_write_nothing(spark, tables):
    jobs = [serving.market_dates, serving.hourly_series, audits.check_range, audits.incomplete_days, replay.window_profile, replay.reconcile_daily]
    first = [sorted(map(repr, job(spark, tables).collect())) for job in jobs]
    before = written(spark)
    assert [sorted(map(repr, job(spark, tables).collect())) for job in jobs] == first
    assert written(spark) == before


def test_appended_rows_are_added_by_day(spark, data_dir, tables):
    landing = f"{tables}/landed_rows.parquet"
    hourly = warehouse.refresh_hourly(spark, landing)
    assert hourly.action == BUILT
    daily = warehouse.refresh_daily(spark, landing, hourly.folder)
    old = {p for p, _ in written(spark) if hourly.folder.replace("file:", "") in p}
    more = spark.read.parquet(f"{data_dir}/sf0.001/landed_rows.parquet").where("market_date like '12/%' or hour_ending = '02X'")
    more.coalesce(1).write.mode("append").parquet(landing)
    hourly, daily = warehouse.refresh_hourly(spark, landing), warehouse.refresh_daily(spark, landing, hourly.folder)
    assert (hourly.action, daily.action) == (UPDATED, UPDATED)
    assert any(os.path.exists(p) for p in old if "day=2025-10" in p and p.endswith(".parquet"))
    staged = staging.stage_prices(spark.read.parquet(landing))
    assert same(warehouse.read_hourly(spark, hourly.folder), marts.hourly_by_location(staged))
    assert same(warehouse.read_daily(spark, daily.folder), marts.daily_summary(marts.hourly_by_location(staged)))
    assert warehouse.refresh_hourly(spark, landing).action == REUSED


def test_replaced_files_and_broken_updates_rebuild(spark, data_dir, tables, monkeypatch):
    landing = f"{tables}/landed_rows.parquet"
    warehouse.refresh_hourly(spark, landing)
    shutil.copyfile(f"{data_dir}/sf0.001/landed_rows.parquet", f"{landing}/first.parquet")
    expected = marts.hourly_by_location(staging.stage_prices(spark.read.parquet(landing)))
    assert same(warehouse.read_hourly(spark, warehouse.refresh_hourly(spark, landing).folder), expected)
    shutil.copyfile(f"{data_dir}/odd/landed_rows.parquet", f"{landing}/second.parquet")

    def broken(*_):
        raise RuntimeError("lost in the middle of an update")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "add_to_hourly", broken)
        with pytest.raises(RuntimeError):
            warehouse.refresh_hourly(spark, landing)
    expected = marts.hourly_by_location(staging.stage_prices(spark.read.parquet(landing)))
    assert same(warehouse.read_hourly(spark, warehouse.refresh_hourly(spark, landing).folder), expected)


def test_stream_resumes_for_later_messages_only(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.01/price_messages.parquet")
    cut = log.selectExpr("percentile_approx(unix_micros(published_at), 0.6)").first()[0]
    path, late = str(tmp_path / "log"), f"unix_micros(published_at) > {cut}"
    log.where(f"not ({late})").write.parquet(path)
    actions = [refresh_stream(spark, path).action]
    log.where(late).write.mode("append").parquet(path)
    resumed = refresh_stream(spark, path)
    actions += [resumed.action, refresh_stream(spark, path).action]
    assert actions == [BUILT, UPDATED, REUSED]
    assert same(read_results(spark, StreamLayout(resumed.folder)).drop("avg_lmp_total"), stream_log_folder(spark, path).drop("avg_lmp_total"))
    log.where(late).limit(5).write.mode("append").parquet(path)
    again = refresh_stream(spark, path)
    assert again.folder != resumed.folder
    assert same(read_results(spark, StreamLayout(again.folder)).drop("avg_lmp_total"), stream_log_folder(spark, path).drop("avg_lmp_total"))
