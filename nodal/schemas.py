"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

S = T.StringType()

# Raw landing table: every vendor value is text, plus lineage and loader ids.
LANDED_COLUMNS = [
    "market_date",
    "hour_ending",
    "location_id",
    "location_name",
    "location_type",
    "locational_marginal_price",
    "energy_component",
    "congestion_component",
    "marginal_loss_component",
    "source_file",
    "source_row_number",
    "load_id",
    "row_id",
]
LANDED = T.StructType([T.StructField(c, S) for c in LANDED_COLUMNS])

# The nine vendor values of a data record, in file order.
VENDOR_COLUMNS = LANDED_COLUMNS[:9]

# Header names a report must carry on record 5, in this order.
REPORT_HEADER = [
    "Date",
    "Hour Ending",
    "Location ID",
    "Location Name",
    "Location Type",
    "Locational Marginal Price",
    "Energy Component",
    "Congestion Component",
    "Marginal Loss Component",
]

REPORT_LINES = T.StructType(
    [
        T.StructField("source_file", S),
        T.StructField("record_number", T.LongType()),
        T.StructField("record_text", S),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PRICE_MESSAGES = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("payload", S),
    ]
)

REPLAY_RUNS = T.StructType(
    [
        T.StructField("replay_id", T.LongType()),
        T.StructField("ingest_run_id", S),
        T.StructField("source_file", S),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("events_read", T.LongType()),
        T.StructField("sentinel_offset_seconds", T.LongType()),
    ]
)

# Normalized event, in the column order of the written CSV.
NORMALIZED_COLUMNS = [
    "market_date",
    "hour_ending",
    "location_id",
    "location_name",
    "location_type",
    "lmp_total",
    "energy_component",
    "congestion_component",
    "marginal_loss_component",
    "market_timestamp_utc",
    "market_type",
    "source_file",
    "ingest_run_id",
]

PRICE = T.DecimalType(38, 9)

HOURLY_COLUMNS = ["location_name", "window_start", "window_end", "avg_lmp_total", "max_lmp_total", "row_count"]
DAILY_COLUMNS = [
    "market_date",
    "location_name",
    "avg_lmp_total_day",
    "peak_hourly_lmp_total",
    "peak_window_start",
    "peak_window_end",
    "hours_included",
    "source_rows_included",
]

STREAM_RESULT = T.StructType(
    [
        T.StructField("location_name", S),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_lmp_total", T.DoubleType()),
        T.StructField("max_lmp_total", T.DoubleType()),
        T.StructField("row_count", T.LongType()),
    ]
)
