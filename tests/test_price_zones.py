"""Zones of locations with like daily profiles. All small profiles are made up."""

import numpy as np
import pytest

from nodal.operators.zones import HOURS, daily_profiles, price_zones
from nodal.plans import prices as price_jobs


def by_hour(spark, profiles):
    rows = [(name, hour, price) for name, profile in profiles.items() for hour, price in enumerate(profile)]
    return spark.createDataFrame(rows, "location_name string, local_hour int, avg_price double")


def test_each_distinct_profile_is_a_zone_when_there_are_few(spark):
    flat = lambda price: [price] * HOURS
    found = price_zones(by_hour(spark, {"a": flat(1.0), "b": flat(2.0), "c": flat(1.0), "short": [1.0] * 23}), 4).collect()
    zones = {r["location_name"]: r["zone"] for r in found}
    assert zones["a"] == zones["c"] != zones["b"] and set(zones) == {"a", "b", "c"} and set(zones.values()) == {1, 2}
    assert all(r["distance"] == 0 for r in found)
    assert price_zones(by_hour(spark, {"short": [1.0] * 23})).count() == 0


def test_distance_is_measured_from_the_mean_of_the_zone(spark):
    level = {"a": 10.0, "b": 11.0, "c": 11.0, "d": 50.0, "e": 53.0}
    found = {r["location_name"]: (r["zone"], r["distance"]) for r in price_zones(by_hour(spark, {k: [v] * HOURS for k, v in level.items()}), 2).collect()}
    assert found["a"][0] == found["b"][0] == found["c"][0] != found["d"][0] == found["e"][0]
    side = HOURS**0.5
    assert [found[k][1] for k in "abcde"] == pytest.approx([side * 2 / 3, side / 3, side / 3, side * 1.5, side * 1.5])


def least_spread(points, zones, starts=200):
    """Plain k-means from many random starts."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), zones, replace=False)]
        for _ in range(30):
            nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[nearest == z].mean(axis=0) if (nearest == z).any() else centres[z] for z in range(zones)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return best


def test_zones_of_real_profiles_are_tight(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    profiles = {r["location_name"]: np.array(r["profile"]) for r in daily_profiles(price_jobs.price_by_hour_of_day(spark, folder)).collect()}
    found = price_jobs.price_zones(spark, folder).collect()
    assert {r["location_name"] for r in found} == set(profiles)
    assert {r["zone"] for r in found} == set(range(1, 9))
    centres = {z: np.mean([profiles[r["location_name"]] for r in found if r["zone"] == z], axis=0) for z in range(1, 9)}
    for r in found:
        assert r["distance"] == pytest.approx(np.linalg.norm(profiles[r["location_name"]] - centres[r["zone"]]), abs=1e-6)
        assert min(np.linalg.norm(profiles[r["location_name"]] - c) for c in centres.values()) >= 0.99 * r["distance"] - 1e-6
    assert sum(r["distance"] ** 2 for r in found) <= 1.25 * least_spread(np.array(list(profiles.values())), 8)
