"""Every version of a report record, with the time it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodal.functions.values import load_number, load_time
from nodal.schemas import VENDOR_COLUMNS

RECORD = ("source_file", "source_row_number")


def price_history(landed: DataFrame) -> DataFrame:
    """One row per version of each record: its vendor values and when they were current.

    A load that repeats the record's values adds no version; a return to
    earlier values does. The last version has no ``valid_to``. Rows are brought
    together by record once; all later steps keep that partitioning, and a
    record has at most one row per load when its versions are put in order.
    """
    rows = landed.select(*RECORD, load_number("load_id").alias("load"), "row_id", F.struct(*VENDOR_COLUMNS).alias("values")).repartition(*RECORD)
    states = rows.groupBy(*RECORD, "load").agg(F.min_by("values", "row_id").alias("values"))
    by_load = Window.partitionBy(*RECORD).orderBy("load")
    before = F.lag("values").over(by_load)
    begun = states.withColumn("begins", ~F.col("values").eqNullSafe(before)).where("begins")
    return begun.select(
        *RECORD,
        F.row_number().over(by_load).cast("bigint").alias("version"),
        "values.*",
        load_time("load").alias("valid_from"),
        load_time(F.lead("load").over(by_load)).alias("valid_to"),
    )


def known_at(history: DataFrame, moment) -> DataFrame:
    """The versions that were current at a moment: a timestamp, or text that reads as one."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


_VALUES = f"({', '.join(VENDOR_COLUMNS)})"

# DuckDB statement of the history over a ``landed_rows`` view.
PRICE_HISTORY_SQL = f"""
WITH states AS (
  SELECT *, CAST(load_id AS DECIMAL(38,9)) AS load FROM landed_rows
  QUALIFY row_number() OVER (PARTITION BY source_file, source_row_number, CAST(load_id AS DECIMAL(38,9)) ORDER BY row_id COLLATE "C") = 1
), begun AS (
  SELECT *, make_timestamp(CAST(load * 1000000 AS BIGINT)) AS valid_from FROM states
  WINDOW by_load AS (PARTITION BY source_file, source_row_number ORDER BY load)
  QUALIFY row_number() OVER by_load = 1 OR {_VALUES} IS DISTINCT FROM lag({_VALUES}) OVER by_load
)
SELECT source_file, source_row_number, row_number() OVER by_load AS version, {', '.join(VENDOR_COLUMNS)}, valid_from, lead(valid_from) OVER by_load AS valid_to
FROM begun WINDOW by_load AS (PARTITION BY source_file, source_row_number ORDER BY load)
"""
