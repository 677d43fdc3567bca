"""Writing the lake tables: landing table, marts, results and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(
    df: DataFrame, path: str, day_column, sort_column: str, mode: str = "overwrite", only_present_days: bool = False
) -> None:
    """Write one folder per day, files sorted by ``sort_column`` within each day.

    ``day_column`` names the partition column, or is a Column whose value
    is written as the partition column ``day``. Rows are
    range-partitioned on (day, sort column), so a large day is split across
    several tasks while each task writes few folders; sorting inside the
    files keeps min/max statistics tight for the sort column.

    With ``only_present_days`` an overwrite replaces only the day folders
    that ``df`` holds rows for and leaves the other days as they are.
    """
    if isinstance(day_column, str):
        laid, part = df, day_column
    else:
        laid, part = df.withColumn("day", day_column), "day"
    (
        laid.repartitionByRange(part, sort_column)
        .sortWithinPartitions(part, sort_column)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if only_present_days else "static")
        .partitionBy(part)
        .parquet(path)
    )


def replace_days(rows: DataFrame, path: str, day_column: str, sort_column: str, days: DataFrame) -> None:
    """Replace the folders of ``days`` (one column) with ``rows``, which hold no other days.

    A day that has no rows left keeps its folder, with an empty file in it.
    """
    write_partitioned(rows, path, day_column, sort_column, only_present_days=True)
    for (day,) in days.distinct().exceptAll(rows.select(day_column).distinct()).collect():
        folder = f"{path}/{day_column}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
        rows.drop(day_column).limit(0).write.mode("overwrite").parquet(folder)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def save_table(df: DataFrame, name: str, disposition: str = "replace", partition_by: list[str] | None = None) -> None:
    """Write to a catalog table with replace or append disposition."""
    mode = {"replace": "overwrite", "append": "append"}[disposition]
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view, evaluated when read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write replay messages to a topic, each report's messages in sequence.

    Messages carry no key. Each report's messages are sent from one task in
    ``seq`` order, so a topic partition receives them in replay order. Needs
    the Kafka connector on the classpath.
    """
    (
        messages.repartition("source_file")
        .sortWithinPartitions("source_file", "seq")
        .select(F.col("payload").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
