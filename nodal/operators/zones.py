"""Price zones: groups of locations whose prices run alike over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZONES = 8
HOURS = 24
#: Independent starts; the division with the least spread is kept.
STARTS = 8
_MOST_STEPS = 200


def daily_profiles(by_hour: DataFrame) -> DataFrame:
    """``location_name`` and its ``profile``: the average price of each local hour, for locations that have all 24.

    Averages are rounded to 9 decimals, so that the order in which prices were
    added up does not tell equal profiles apart.
    """
    hour = F.struct("local_hour", F.round("avg_price", 9).alias("price"))
    gathered = by_hour.where(F.col("avg_price").isNotNull()).groupBy("location_name").agg(F.sort_array(F.collect_list(hour)).alias("hours"))
    return gathered.where(F.size("hours") == HOURS).select("location_name", F.col("hours.price").alias("profile"))


def _divide(points: DataFrame, zones: int) -> KMeansModel:
    """The best of several k-means divisions of weighted points: all zones used, then least spread."""

    def rank(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    start = lambda seed: KMeans(k=zones, featuresCol="point", weightCol="locations", predictionCol="zone", maxIter=_MOST_STEPS, tol=0.0, seed=seed)
    return min((start(seed).fit(points) for seed in range(STARTS)), key=rank)


def _distance(a: str, b: str) -> Column:
    squares = F.transform(F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b")), lambda p: (p["a"] - p["b"]) * (p["a"] - p["b"]))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def price_zones(by_hour: DataFrame, zones: int = ZONES) -> DataFrame:
    """Each location's zone, from 1, and the distance of its daily profile from the mean profile of the zone.

    ``by_hour`` has ``location_name``, ``local_hour`` and ``avg_price``. Equal
    profiles count as one with more weight, so they share a zone. With no more
    distinct profiles than zones, each is a zone of its own.
    """
    located = daily_profiles(by_hour).checkpoint(eager=True)
    distinct = located.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("locations")).checkpoint(eager=True)
    few = distinct.limit(zones + 1).select("profile").collect()
    if len(few) <= zones:
        schema = "profile array<double>, zone int"
        placed = distinct.sparkSession.createDataFrame([(r["profile"], zone) for zone, r in enumerate(sorted(few), 1)], schema)
    else:
        points = distinct.withColumn("point", array_to_vector("profile"))
        placed = _divide(points, zones).transform(points).select("profile", (F.col("zone") + 1).alias("zone"))
    members = located.join(placed, "profile").checkpoint(eager=True)
    centre = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(HOURS))).alias("centre")
    return members.join(members.groupBy("zone").agg(centre), "zone").select("location_name", "zone", _distance("profile", "centre").alias("distance"))
