"""The hourly stream on small logs split into micro-batches, and restarts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from nodal.sources.messages import decode_messages
from nodal.streaming import event_time as et
from nodal.streaming.hourly_job import StreamLayout, message_stream_from_files, read_results, run_hourly_stream

T0 = dt.datetime(2026, 3, 18, 3, 0)


def event(ts: str, price: str, loc: str = "HUB") -> str:
    return json.dumps({"market_timestamp_utc": f"2026-03-18 {ts}+00:00", "location_name": loc, "lmp_total": price})


def sentinel(ts: str) -> str:
    return json.dumps({"market_timestamp_utc": f"2026-03-18 {ts}+00:00", "location_name": "", "lmp_total": "", "replay_control": "watermark_flush"})


class Log:
    """A folder of log files; each file is one micro-batch, in modification-time order."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.offset, self.files = spark, folder, 0, 0
        os.makedirs(folder, exist_ok=True)

    def add(self, payloads):
        rows = []
        for p in payloads:
            rows.append((0, self.offset, T0 + dt.timedelta(seconds=self.offset), p))
            self.offset += 1
        df = self.spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, published_at timestamp, payload string")
        path = os.path.join(self.folder, f"part{self.files:03d}")
        df.coalesce(1).write.parquet(path)
        stamp = 1_700_000_000 + self.files * 10
        for root, _, names in os.walk(path):
            for n in names:
                os.utime(os.path.join(root, n), (stamp, stamp))
        self.files += 1


def run(spark, log_folder, layout):
    q = run_hourly_stream(message_stream_from_files(spark, f"{log_folder}/*/*.parquet", 1), layout)
    q.awaitTermination()
    assert q.exception() is None
    return sorted((r["window_start"].strftime("%H:%M"), r["avg_lmp_total"], r["row_count"]) for r in read_results(spark, layout).collect())


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "log"), StreamLayout(str(tmp_path / "stream"))


def test_flush_closes_last_window(spark, folders):
    log_dir, layout = folders
    log = Log(spark, log_dir)
    log.add([event("04:00:00", "10"), event("05:00:00", "20"), '{"truncated', sentinel("06:00:05")])
    assert run(spark, log_dir, layout) == [("04:00", 10.0, 1), ("05:00", 20.0, 1)]


def test_offset_too_short_leaves_window_open(spark, folders):
    log_dir, layout = folders
    log = Log(spark, log_dir)
    log.add([event("04:00:00", "10"), event("05:00:00", "20"), sentinel("06:00:04")])
    assert run(spark, log_dir, layout) == [("04:00", 10.0, 1)]


def test_late_rows_do_not_depend_on_batches(spark, folders):
    log_dir, layout = folders
    log = Log(spark, log_dir)
    log.add([event("04:00:00", "10"), event("05:30:00", "20")])
    log.add([event("04:10:00", "30")])
    log.add([event("04:20:00", "1000"), event("05:01:00", "40")])
    log.add([sentinel("06:30:05")])
    # 04:10 and 04:20 arrive after 05:30 moved the watermark past 05:00: both are late.
    assert run(spark, log_dir, layout) == [("04:00", 10.0, 1), ("05:00", 30.0, 2)]


def test_restart_emits_each_window_once(spark, folders):
    log_dir, layout = folders
    log = Log(spark, log_dir)
    log.add([event("04:00:00", "10"), event("05:00:00", "20")])
    assert run(spark, log_dir, layout) == []
    log.add([event("05:30:00", "40"), sentinel("06:30:05")])
    assert run(spark, log_dir, layout) == [("04:00", 10.0, 1), ("05:00", 30.0, 2)]
    assert run(spark, log_dir, layout) == [("04:00", 10.0, 1), ("05:00", 30.0, 2)]


def test_split_log_equals_one_batch(spark, data_dir, tmp_path):
    """The real log cut into four time-ordered files gives the one-batch result."""
    messages = spark.read.parquet(f"{data_dir}/sf0.01/price_messages.parquet")
    edges = messages.approxQuantile("msg_offset", [0.25, 0.5, 0.75], 0.0)
    ordered = messages.withColumn("_k", F.unix_micros("published_at"))
    cuts = ordered.approxQuantile("_k", [0.25, 0.5, 0.75], 0.0)
    assert edges
    folder = tmp_path / "log"
    bounds = [None] + cuts + [None]
    for i in range(4):
        part = ordered
        if bounds[i] is not None:
            part = part.where(F.col("_k") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_k") <= bounds[i + 1])
        path = str(folder / f"chunk{i}")
        part.drop("_k").coalesce(1).write.parquet(path)
        for root, _, names in os.walk(path):
            for n in names:
                os.utime(os.path.join(root, n), (1_700_000_000 + i * 10,) * 2)
    layout = StreamLayout(str(tmp_path / "stream"))
    q = run_hourly_stream(message_stream_from_files(spark, f"{folder}/*/*.parquet", 1), layout)
    q.awaitTermination()
    streamed = read_results(spark, layout)
    batch = et.stream_result(decode_messages(messages))
    cols = ["location_name", "window_start", "row_count"]
    assert streamed.count() == batch.count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    joined = streamed.alias("s").join(batch.alias("b"), ["location_name", "window_start"])
    assert joined.where(F.abs(F.col("s.avg_lmp_total") - F.col("b.avg_lmp_total")) > 1e-9).count() == 0
    from nodal.sources.messages import data_messages
    from nodal.streaming.hourly_job import read_late

    late = read_late(spark, layout).select("msg_partition", "msg_offset", "window_start", "watermark")
    want = et.late_messages(decode_messages(messages)).select("msg_partition", "msg_offset", "window_start", "watermark")
    keys = ["msg_partition", "msg_offset", "window_start", "watermark"]
    assert late.count() == want.count()
    assert late.join(want, keys, "left_anti").count() == 0 and want.join(late, keys, "left_anti").count() == 0
    counted = et.with_watermark(decode_messages(messages)).where(~F.col("is_control") & ~F.col("is_late")).count()
    assert counted + late.count() == data_messages(decode_messages(messages)).count()


def test_builtin_watermark_stream_closes_windows_with_the_sentinel(spark, tmp_path):
    from nodal.streaming.hourly_job import rows_dropped_as_late, run_builtin_watermark_stream

    log_dir = str(tmp_path / "log")
    log = Log(spark, log_dir)
    log.add([event("04:00:00", "10"), event("05:00:00", "20"), sentinel("06:00:05")])
    log.add([event("04:30:00", "99")])
    log.add([event("04:40:00", "5")])
    results = str(tmp_path / "results")
    q = run_builtin_watermark_stream(message_stream_from_files(spark, f"{log_dir}/*/*.parquet", 1), results, str(tmp_path / "ck"))
    q.awaitTermination()
    got = sorted((r["window_start"].strftime("%H:%M"), r["avg_lmp_total"], r["row_count"]) for r in spark.read.parquet(results).collect())
    # Spark's watermark moves per batch: 04:30 still joins its window in the batch that closes
    # it; 04:40 comes a batch later and is dropped.
    assert got == [("04:00", 54.5, 2), ("05:00", 20.0, 1)]
    assert rows_dropped_as_late(q) == 1
