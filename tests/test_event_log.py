"""Replay order, sentinels, encoding, delivery checks and message decoding."""

import datetime as dt
import json

from pyspark.sql import functions as F
from nodal.operators.staging import stage_prices
from nodal.sources.messages import decode_messages, malformed_messages
from nodal.streaming import event_time as et

T = dt.datetime(2026, 3, 18, 3, 0)


def log(spark, payloads, partition=0):
    rows = [(partition, i, T + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, published_at timestamp, payload string")


def test_decoding_odd_payloads(spark):
    # Made-up payloads: a probe, truncated JSON, an array, extra keys, NaN and an empty time.
    payloads = [
        "ping",
        '{"market_timestamp_utc": "2026-03-18 04:00:00+00:00", "location_name": "HUB", "lmp_total": "5',
        "[1, 2]",
        json.dumps({"market_timestamp_utc": "2026-03-18 04:00:00+00:00", "location_name": "HUB", "lmp_total": " 7.5 ", "extra": "x"}),
        json.dumps({"market_timestamp_utc": "2026-03-18 04:00:00+00:00", "location_name": "HUB", "lmp_total": "NaN"}),
        json.dumps({"market_timestamp_utc": "", "location_name": "HUB", "lmp_total": "1"}),
    ]
    d = decode_messages(log(spark, payloads)).orderBy("msg_offset").collect()
    assert [r["valid"] for r in d] == [False, False, False, True, True, True]
    assert d[3]["lmp_value"] == 7.5 and d[4]["lmp_value"] is None and d[5]["event_time"] is None
    bad = {r["msg_offset"]: r["reason"] for r in malformed_messages(log(spark, payloads)).collect()}
    assert bad == {0: "not_json", 1: "not_json", 2: "not_json", 5: "no_event_time"}


def test_lateness_by_run(spark):
    def e(ts, run):
        return json.dumps({"market_timestamp_utc": f"2026-03-18 {ts}+00:00", "location_name": "HUB", "lmp_total": "1", "ingest_run_id": run})

    messages = log(spark, [e("04:00:00", "r1"), e("06:00:00", "r1"), e("04:30:00", "r2")])
    runs = spark.createDataFrame(
        [(1, "r1", "a.csv", 0, T, 2, 3605), (2, "r2", "b.csv", 0, T, 1, 3605), (3, "r3", "c.csv", 0, T, 0, None)],
        "replay_id bigint, ingest_run_id string, source_file string, msg_partition int, started_at timestamp, events_read bigint, sentinel_offset_seconds bigint",
    )
    got = {r["replay_id"]: (r["data_messages"], r["counted"], r["late"], r["late_share"]) for r in et.lateness_by_run(runs, decode_messages(messages)).collect()}
    assert got == {1: (2, 2, 0, 0.0), 2: (1, 0, 1, 1.0), 3: (0, 0, 0, None)}
    late = et.late_messages(decode_messages(messages)).collect()
    assert [(r["msg_offset"], r["watermark"]) for r in late] == [(2, dt.datetime(2026, 3, 18, 5, 59, 55))]
