"""Tables that are kept between runs, each with a record of the input files it was built from.

A stored table has a home under the cluster's shared folder. Besides the data,
the home holds a journal: one entry per change, with the folder of the data, a
state and a digest of the input files, and the list of those files. A run
compares the files that are there now with the last entry and then leaves the
table as it is, adds what new files brought, or builds it anew elsewhere.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.session import path_exists, shared_root

BUILT, UPDATED, REUSED = "built", "updated", "reused"
_JOURNAL = "entry bigint, folder string, state string, definition string, digest string"
_FILES = "path string, length bigint, modified timestamp"


@dataclass(frozen=True)
class StoredTable:
    """Where a stored table's data is now, and what this run did to it."""

    folder: str
    action: str


def home_folder(spark: SparkSession, source: str, name: str) -> str:
    """The home of a table built from ``source``; the same source always has the same home."""
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:24]
    return f"{shared_root(spark)}/nodal/stored/{key}/{name}"


def input_files(spark: SparkSession, source: str) -> DataFrame:
    """Path, length and modification time of every file of a table, as one row each; no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    return found.select("path", "length", F.col("modificationTime").alias("modified"))


def _digest(files: DataFrame) -> str:
    """A digest of a set of files that does not depend on their order."""
    mark = F.xxhash64("path", "length", "modified")
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(mark), F.sum(mark.cast("decimal(38,0)"))).first()))


def _last_entry(spark: SparkSession, home: str):
    if not path_exists(spark, f"{home}/journal"):
        return None
    return spark.read.schema(_JOURNAL).parquet(f"{home}/journal").orderBy(F.col("entry").desc()).first()


def keep_current(
    spark: SparkSession,
    home: str,
    source: str,
    build: Callable[[str], object],
    update: Callable[[str, list[str]], object] | None = None,
    definition: str = "1",
) -> StoredTable:
    """Bring the table at ``home`` up to date with the files of ``source`` and say where it is.

    ``build(folder)`` writes the whole table into a new folder. ``update(folder,
    paths)`` adds what the new files ``paths`` hold to an existing one; it is
    used when every earlier file is still there unchanged, and may return False
    to say that the new files cannot be added. A table whose last update did
    not finish, whose data is gone, or that was built under another
    ``definition`` is built anew. One run at a time may change a table.
    """
    files = input_files(spark, source)
    digest, last = _digest(files), _last_entry(spark, home)
    entry = last["entry"] + 1 if last else 0

    def note(folder: str, state: str) -> None:
        nonlocal entry
        spark.createDataFrame([(entry, folder, state, definition, digest)], _JOURNAL).coalesce(1).write.mode("append").parquet(f"{home}/journal")
        entry += 1

    usable = last and last["state"] == "ready" and last["definition"] == definition and path_exists(spark, last["folder"])
    if usable and last["digest"] == digest:
        return StoredTable(last["folder"], REUSED)
    if usable and update:
        known = spark.read.schema(_FILES).parquet(f"{home}/inputs/{last['digest']}")
        if not known.exceptAll(files).take(1):
            added = [r["path"] for r in files.exceptAll(known).select("path").collect()]
            note(last["folder"], "updating")
            if update(last["folder"], added) is not False:
                files.write.mode("overwrite").parquet(f"{home}/inputs/{digest}")
                note(last["folder"], "ready")
                return StoredTable(last["folder"], UPDATED)
    folder = f"{home}/{uuid.uuid4().hex}"
    build(folder)
    files.write.mode("overwrite").parquet(f"{home}/inputs/{digest}")
    note(folder, "ready")
    return StoredTable(folder, UPDATED if last else BUILT)
