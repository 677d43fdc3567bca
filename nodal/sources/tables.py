"""Reading the lake tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nodal import schemas
from nodal.session import use_utc

_COLUMNS = {
    "landed_rows": schemas.LANDED.fieldNames(),
    "report_lines": schemas.REPORT_LINES.fieldNames(),
    "price_messages": schemas.PRICE_MESSAGES.fieldNames(),
    "replay_runs": schemas.REPLAY_RUNS.fieldNames(),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``, keeping the columns the jobs know."""
    use_utc(spark)
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    cols = _COLUMNS.get(name)
    return df.select(*cols) if cols else df


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_rows")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def price_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_messages")


def replay_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "replay_runs")


def catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a landed table or a model by its catalog name."""
    use_utc(spark)
    return spark.read.table(name)
