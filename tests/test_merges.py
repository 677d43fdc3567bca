"""Merging later loads into stored tables equals a full rebuild."""

from nodal.plans import audits, warehouse
from nodal.schemas import LANDED_COLUMNS
from nodal.sources.tables import landed_rows
from nodal.operators import marts, staging


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_merge_equals_rebuild_and_is_idempotent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    merged = warehouse.hourly_mart_merge(spark, folder)
    full = marts.hourly_by_location(staging.stage_prices(landed_rows(spark, folder)))
    assert _same(merged, full)


def test_merging_a_batch_twice_does_not_double(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    land = landed_rows(spark, folder)
    path = str(tmp_path / "hourly")
    first_load = land.where("load_id = '1759261599.000000'")
    warehouse.start_incremental_hourly(spark, path, first_load)
    rest = land.where("load_id != '1759261599.000000'")
    warehouse.merge_into_hourly(spark, path, rest)
    warehouse.merge_into_hourly(spark, path, rest)
    warehouse.merge_into_hourly(spark, path, rest.where("load_id = '1773136693.000000'"))
    once = warehouse.read_hourly(spark, path)
    assert _same(once, marts.hourly_by_location(staging.stage_prices(land)))


def test_daily_merge_equals_rebuild(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    merged = warehouse.daily_mart_merge(spark, folder, load_bound="1762037289.000000")
    full = marts.daily_summary(marts.hourly_by_location(staging.stage_prices(landed_rows(spark, folder))))
    assert _same(merged, full)


def test_a_newer_load_replaces_only_the_records_it_carries(spark, tmp_path):
    path = str(tmp_path / "current")

    def landed(*rows):
        fixed = {c: "x" for c in LANDED_COLUMNS}
        made = [fixed | dict(zip(("source_file", "source_row_number", "load_id", "row_id", "locational_marginal_price"), r)) for r in rows]
        return spark.createDataFrame(made, ", ".join(f"{c} string" for c in LANDED_COLUMNS))

    def current():
        return {(r["source_file"], r["source_row_number"]): r["locational_marginal_price"] for r in spark.read.parquet(path).collect()}

    audits.merge_into_current(spark, path, landed(("a", "7", "9.5", "r1", "1"), ("a", "8", "9.5", "r2", "2"), ("b", "7", "9.5", "r3", "3")))
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "current").rglob("*.parquet")}
    newer = landed(("a", "7", "10.5", "r5", "5"), ("a", "7", "10.5", "r4", "4"), ("a", "9", "10.5", "r6", "6"))
    audits.merge_into_current(spark, path, newer)
    expected = {("a", "7"): "4", ("a", "8"): "2", ("a", "9"): "6", ("b", "7"): "3"}
    assert current() == expected
    assert any(p.exists() and p.stat().st_mtime_ns == t for p, t in untouched.items())
    audits.merge_into_current(spark, path, newer)
    audits.merge_into_current(spark, path, landed(("a", "7", "9.0", "r0", "0")))
    assert current() == expected
    assert spark.read.parquet(path).count() == 4
