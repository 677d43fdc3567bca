"""Results follow the data as it is now, however it is stored and split. All messages and prices are made up."""

import shutil

import pytest
from pyspark.sql import functions as F

from nodal.functions.market_time import market_hour_start
from nodal.functions.values import parse_price, parse_price_double
from nodal.plans import audits, replay, serving
from nodal.sources.messages import decode_messages
from nodal.streaming.event_time import late_messages
from nodal.streaming.hourly_job import message_stream_from_files, new_stream_layout, run_hourly_stream, stream_log_folder


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def tables(data_dir, tmp_path):
    folder = tmp_path / "tables"
    shutil.copytree(f"{data_dir}/sf0.001", folder, copy_function=shutil.copyfile)
    folder.chmod(0o755)
    return str(folder)


def test_stream_ignores_how_the_log_is_split(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.001/price_messages.parquet")
    log.repartition(4, F.xxhash64("msg_offset")).write.parquet(str(tmp_path / "split"))
    log.coalesce(1).write.parquet(str(tmp_path / "whole"))
    split, whole = (stream_log_folder(spark, str(tmp_path / name)) for name in ("split", "whole"))
    assert whole.count() > 0 and rows(split) == rows(whole)


def test_stream_refuses_batches_that_reach_back(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.001/price_messages.parquet")
    log.repartition(3, F.xxhash64("msg_offset")).write.parquet(str(tmp_path / "split"))
    query = run_hourly_stream(message_stream_from_files(spark, str(tmp_path / "split"), 1), new_stream_layout(spark, "reach_back"))
    with pytest.raises(Exception, match="published before"):
        query.awaitTermination()


def test_late_messages_do_not_depend_on_tasks(spark, data_dir):
    late = late_messages(decode_messages(spark.read.parquet(f"{data_dir}/sf0.01/price_messages.parquet")))
    plain = rows(late)
    assert plain and rows(late.coalesce(1)) == plain
    assert rows(late.limit(0).unionByName(late)) == plain
    assert late.exceptAll(spark.createDataFrame(late.collect(), late.schema)).count() == 0


def test_jobs_see_rows_added_in_the_same_session(spark, data_dir, tables):
    before = [serving.market_dates(spark, tables).count(), replay.window_profile(spark, tables).agg(F.sum(F.lit(1))).first()[0]]
    counts = {r[0]: r[1] for r in audits.layer_row_counts(spark, tables).collect()}
    for name in ("landed_rows", "price_messages"):
        (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")).write.parquet(f"{tables}/more_{name}")
        shutil.move(f"{tables}/{name}.parquet", f"{tables}/more_{name}/part-first.parquet")
        shutil.move(f"{tables}/more_{name}", f"{tables}/{name}.parquet")
    spark.catalog.clearCache()
    assert serving.market_dates(spark, tables).count() > before[0]
    assert replay.window_profile(spark, tables).count() > before[1]
    assert {r[0]: r[1] for r in audits.layer_row_counts(spark, tables).collect()} != counts


def test_only_one_strict_object_is_a_message(spark):
    good = ['{"location_name":"A","lmp_total":"1.5"}', ' {"a":"1"} ', "{}"]
    bad = ['{"a":"1"} xyz', '{"a":"1"}{"b":"2"}', "{'a':'1'}", '{"a":NaN}', '{"a":"1"},{"b":"2"}', '{"a":"1', "ping", "", "[]", '"text"', "3", None]
    log = spark.createDataFrame([(0, i, None, p) for i, p in enumerate(good + bad)], "msg_partition int, msg_offset bigint, published_at timestamp, payload string")
    valid = [r["valid"] for r in decode_messages(log).orderBy("msg_offset").collect()]
    assert valid == [True] * len(good) + [False] * len(bad)


def test_only_plain_numbers_are_prices(spark):
    texts = ["12.5", " -3 ", "1e2", ".5", "12.5d", "0x1p3", "Infinity", "NaN", "1e999", "$4", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_price_double("t"), parse_price("t").cast("double")).collect()
    assert [r[0] for r in found] == [12.5, -3.0, 100.0, 0.5] + [None] * 8
    assert [r[1] for r in found] == [12.5, -3.0, 100.0, 0.5] + [None] * 8


def test_hours_far_outside_the_day_still_have_a_time(spark):
    hours = spark.createDataFrame([(1_000_001,), (-1_000_001,), (1 << 62,), (None,)], "h bigint")
    found = [r[0] for r in hours.select(market_hour_start(F.lit("2025-10-01").cast("date"), "h").isNotNull()).collect()]
    assert found == [True, True, False, False]


def test_failed_delivery_stops_the_job(spark, data_dir):
    assert replay.verify_delivery(spark, f"{data_dir}/sf0.01").where("not ok").count() > 0
    with pytest.raises(replay.DeliveryError):
        replay.verify_delivery_or_fail(spark, f"{data_dir}/sf0.01")
