"""Relational database sinks over JDBC: landing rows and the stream's result table.

The stream sink is idempotent per micro-batch: a batch's rows go to a
staging table, then one transaction deletes the target rows with the same
(location_name, window_start) and inserts the staged rows, so a replayed
batch leaves one row per window. The driver for ``url`` must be on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESULT_DDL = (
    "CREATE TABLE {table} ("
    "location_name TEXT NOT NULL, window_start TIMESTAMP NOT NULL, window_end TIMESTAMP NOT NULL, "
    "avg_lmp_total DOUBLE PRECISION, max_lmp_total DOUBLE PRECISION, row_count BIGINT NOT NULL, "
    "PRIMARY KEY (location_name, window_start))"
)


def execute(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str] | None = None) -> None:
    """Run statements in one transaction on the database."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def write_rows(df: DataFrame, url: str, table: str, disposition: str = "replace", properties: dict[str, str] | None = None) -> int:
    """Write rows as text columns with replace or append; return the table's row count after the load."""
    mode = {"replace": "overwrite", "append": "append"}[disposition]
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
    return df.sparkSession.read.jdbc(url, table, properties=properties or {}).count()


def reset_result_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Drop and create the stream result table with its not-null columns and key."""
    try:
        execute(spark, url, [f"DROP TABLE {table}"], properties)
    except Exception:
        pass
    execute(spark, url, [RESULT_DDL.format(table=table)], properties)


class WindowUpsert:
    """Writes a batch of emitted windows so that a replayed batch adds no duplicate."""

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None):
        self.url, self.table, self.properties = url, table, properties or {}

    def __call__(self, windows: DataFrame, batch_id: int) -> None:
        stage = f"{self.table}_batch_{batch_id}"
        windows.write.jdbc(self.url, stage, mode="overwrite", properties=self.properties)
        execute(
            windows.sparkSession,
            self.url,
            [
                f"DELETE FROM {self.table} WHERE EXISTS (SELECT 1 FROM {stage} s "
                f"WHERE s.location_name = {self.table}.location_name AND s.window_start = {self.table}.window_start)",
                f"INSERT INTO {self.table} SELECT location_name, window_start, window_end, avg_lmp_total, max_lmp_total, row_count FROM {stage}",
                f"DROP TABLE {stage}",
            ],
            self.properties,
        )
