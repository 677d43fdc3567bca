"""Decoding the price event log.

Each message is one JSON object with string values. The stream reads four
keys (plus the run id for delivery checks); other keys are ignored and a
payload that is not a JSON object decodes to nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.functions.values import parse_price_double

CONTROL_FLUSH = "watermark_flush"
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

_MARKER = "end_of_message"

# Total order of the log: broker append time, then partition and offset.
LOG_ORDER = ["published_at", "msg_partition", "msg_offset"]


def event_time(text) -> F.Column:
    """First 19 characters as ``yyyy-MM-dd HH:mm:ss`` in UTC; any offset after them is ignored."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.substring(c, 1, 19), F.lit(EVENT_TIME_PATTERN))


def decode_messages(messages: DataFrame, keep_payload: bool = False, keep: Sequence[str] = (), keys: Sequence[str] = ()) -> DataFrame:
    """One decoded row per message, with validity, event time and numeric price.

    The payload is parsed once, as the first of two objects in an array. The
    second is a marker: it comes out second exactly when the payload is one
    strict JSON object with nothing after it. ``keep`` names further columns
    of ``messages`` to pass on, ``keys`` further payload keys to read as text.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), "payload", F.lit(f',{{"{_MARKER}":"1"}}]')), "array<map<string,string>>", strict)
    out = messages.select(
        "msg_partition",
        "msg_offset",
        "published_at",
        *(["payload"] if keep_payload else []),
        *keep,
        both.alias("_both"),
    )
    whole = (F.size("_both") == 2) & (F.get("_both", F.lit(1)).getItem(_MARKER) == "1")
    out = out.withColumn("_p", F.when(whole, F.get("_both", F.lit(0)))).drop("_both")
    fields = ["market_timestamp_utc", "location_name", "lmp_total", "replay_control", "ingest_run_id"]
    out = out.select(
        "*", F.col("_p").isNotNull().alias("valid"), *[F.col("_p").getItem(f).alias(f) for f in [*fields, *keys]]
    ).drop("_p")
    return out.select(
        "*",
        F.coalesce(F.col("replay_control") == F.lit(CONTROL_FLUSH), F.lit(False)).alias("is_control"),
        event_time("market_timestamp_utc").alias("event_time"),
        parse_price_double("lmp_total").alias("lmp_value"),
    )


def decoded_view(decoded: DataFrame) -> DataFrame:
    """The columns of the decoded log as published."""
    return decoded.select(
        "msg_partition",
        "msg_offset",
        "published_at",
        "valid",
        "market_timestamp_utc",
        "location_name",
        "lmp_total",
        "replay_control",
        "is_control",
        "event_time",
        "lmp_value",
    )


def usable(decoded: DataFrame) -> DataFrame:
    """Messages that move event time: valid JSON objects with an event time."""
    return decoded.where(F.col("valid") & F.col("event_time").isNotNull())


def data_messages(decoded: DataFrame) -> DataFrame:
    """Usable messages that carry a price event rather than a control."""
    return usable(decoded).where(~F.col("is_control"))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages the stream cannot use, with the payload and the reason."""
    d = decode_messages(messages, keep_payload=True)
    reason = F.when(~F.col("valid"), "not_json").when(F.col("event_time").isNull(), "no_event_time")
    return d.select("msg_partition", "msg_offset", "published_at", "payload", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
