"""Order-dependent numbering and scans that stay distributed.

A plain ``row_number()`` or running aggregate over one global order, or over
one very large group, runs in a single task. The helpers here range-partition
the rows on the full sort key, so a large group is spread over many tasks,
then combine small per-partition summaries (one row per partition, or per
partition and group) with the rows. The sorted rows are checkpointed to the
shared checkpoint folder first, so that every pass sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodal.session import shared_root

_LOCAL_BITS = 33


def _parallelism(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def sorted_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None = None, name: str | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, materialized in the checkpoint folder.

    Range partitioning reads its input twice (to sample the bounds, then to
    shuffle) and writing a checkpoint recomputes what it writes, so the input
    and the sorted rows are cached while the checkpoint is written and
    released once it holds the rows. ``name`` adds the number of each row's
    range as a stored column.
    """
    shared_root(df.sparkSession)
    n = partitions or _parallelism(df)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = source.repartitionByRange(n, *order).sortWithinPartitions(*order)
    if name:
        ranged = ranged.withColumn(name, F.spark_partition_id())
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return ranged.checkpoint(eager=True)
    finally:
        ranged.unpersist()
        source.unpersist()


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` within each ``group``.

    Rows that tie on the whole order get distinct numbers in an arbitrary
    order; pass a total order where that matters.
    """
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = sorted_ranges(df, keys, partitions).withColumn("_rid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    gkeys = [f"_g{i}" for i in range(len(group))]
    stats = ranged.groupBy("_part", *[F.col(g).alias(k) for g, k in zip(group, gkeys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    spec = (Window.partitionBy(*gkeys) if gkeys else Window).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(spec), F.lit(0)))
    stats = stats.withColumnRenamed("_part", "_spart")
    cond = [F.col("_part") == F.col("_spart")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, gkeys)]
    out = ranged.join(stats, cond, "inner").withColumn(name, F.col("_before") + F.col("_local") - F.col("_first") + 1)
    return out.drop("_rid", "_part", "_local", "_spart", "_n", "_first", "_before", *gkeys)


def running_max_in_groups(df: DataFrame, group: str, order: Sequence[Column], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = greatest ``value`` over all rows of the same ``group`` strictly earlier in ``order``.

    A large group is spread over several ranges: within a range the rows are
    scanned, and one maximum per group and range stands for the earlier ones.
    """
    ranged = sorted_ranges(df, [F.col(group).asc_nulls_first(), *order], partitions, "_range")
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(F.max(value).alias("_most"))
    parts = parts.withColumn("_earlier", F.max("_most").over(earlier)).drop("_most")
    joined = ranged.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_part")))
    within = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(name, F.greatest(F.max(value).over(within), F.col("_earlier"))).drop("_range", "_part", "_group", "_earlier")


def running_max_before(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str,
    initial: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = greatest ``value`` over all rows strictly earlier in ``order``.

    ``value`` is a non-null bigint column (event times as microseconds).
    ``initial`` seeds the scan with the greatest value of earlier input; the
    result is null where nothing is earlier. Only one maximum per partition
    reaches the driver.
    """
    ranged = sorted_ranges(df, order, partitions, "_range")
    maxima = ranged.groupBy(F.col("_range").alias("p")).agg(F.max(value).alias("m")).collect()
    by_part = {r["p"]: r["m"] for r in maxima}
    before: dict[int, int | None] = {}
    running = initial
    for p in sorted(by_part):
        before[p] = running
        m = by_part[p]
        if m is not None and (running is None or m > running):
            running = m
    schema = T.StructType([f for f in ranged.schema.fields if f.name != "_range"] + [T.StructField(name, T.LongType(), True)])
    floor = np.iinfo(np.int64).min

    def scan(batches):
        # A task may hold several ranges, one after the other: each starts from its own earlier maximum.
        current, carried = None, floor
        for pdf in batches:
            v, ranges = pdf[value].to_numpy(dtype=np.int64), pdf.pop("_range").to_numpy()
            prev = np.empty(len(v), np.int64)
            bounds = [0, *(np.flatnonzero(np.diff(ranges)) + 1), len(v)] if len(v) else []
            for a, b in zip(bounds, bounds[1:]):
                if ranges[a] != current:
                    current = int(ranges[a])
                    carried = floor if before[current] is None else before[current]
                prev[a:b] = np.maximum(np.concatenate(([carried], np.maximum.accumulate(v[a:b])[:-1])), carried)
                carried = int(max(carried, v[a:b].max()))
            col = pd.Series(prev, dtype="Int64", index=pdf.index)
            col[prev == floor] = pd.NA
            yield pdf.assign(**{name: col})

    return ranged.mapInPandas(scan, schema)
