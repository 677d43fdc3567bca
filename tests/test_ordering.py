"""Distributed numbering and running maximum against plain Python."""

import random

from pyspark.sql import functions as F

from nodal.functions.ordering import number_rows, running_max_before


def test_number_rows_with_a_hot_group(spark):
    rnd = random.Random(7)
    # One group holds a third of the rows; names repeat inside groups.
    rows = [("hot" if i % 3 == 0 else f"g{i % 11}", rnd.randint(0, 50), f"n{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, name string")
    got = number_rows(df, [F.col("v").desc(), F.col("name").asc()], ["g"], "pos", partitions=7)
    got = {(r["g"], r["name"]): r["pos"] for r in got.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(members):
            want[(g, r[2])] = i + 1
    assert got == want


def test_number_rows_global(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    got = sorted((r["k"], r["position"]) for r in number_rows(df, [F.col("k").asc()], partitions=5).collect())
    assert got == [(k, k + 1) for k in range(1000)]


def test_running_max_before(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(-1000, 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "pos bigint, v bigint")
    got = {r["pos"]: r["m"] for r in running_max_before(df, [F.col("pos").asc()], "v", "m", partitions=6).collect()}
    best = None
    for pos, v in rows:
        assert got[pos] == best
        best = v if best is None else max(best, v)
    seeded = {r["pos"]: r["m"] for r in running_max_before(df, [F.col("pos").asc()], "v", "m", initial=500, partitions=3).collect()}
    assert seeded[0] == 500 and all(m >= 500 for m in seeded.values())
