"""Intermediate tables in the folder that the whole cluster shares, and documents with changed texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodal.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it read back: later steps neither recompute it nor lose it with an executor."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_new_text(rows: DataFrame, packed: str, text: Column, docs: DataFrame) -> DataFrame:
    """Unpack documents held as one struct column, so that no column of theirs clashes with others, and replace their text.

    ``n_chars``, if ``docs`` has it, becomes the length of a text that changed.
    """
    new = rows.withColumn("_new_text", text)
    same = F.col("_new_text").eqNullSafe(F.col(f"{packed}.text"))
    columns = {c: F.col(f"{packed}.`{c}`") for c in docs.columns}
    columns["text"] = F.col("_new_text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(same, columns["n_chars"]).otherwise(F.length("_new_text").cast(docs.schema["n_chars"].dataType))
    return new.select(*(value.alias(name) for name, value in columns.items()))
