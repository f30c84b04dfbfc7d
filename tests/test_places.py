"""Nearest places and similar addresses against comparing all pairs in Python."""

from __future__ import annotations

import math
import os
import random
import re

import pytest

from tallyspark.operators import geography
from tallyspark.plans import places
from tallyspark.plans.quality import addresses_missing_coordinates


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _plain(address: str) -> str:
    return re.sub(r"\s*,\s*", ",", address.strip().lower())


@pytest.mark.parametrize("common", [geography.COMMON_GRAM, 2])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_have_the_fewest_edits(spark, monkeypatch, folder, common):
    monkeypatch.setattr(geography, "COMMON_GRAM", common)
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    latest = {}
    for row in sorted(spark.read.parquet(f"{root}/geo_points.parquet").collect(), key=lambda r: r.row_no):
        latest[row.address] = (row.latitude, row.longitude)
    usable = {a: c for a, c in latest.items() if all(v is not None and not math.isnan(v) for v in c)}
    found = {r.address: tuple(r)[1:] for r in places.suggest_known_addresses(spark, root).collect()}
    assert set(found) == {r.address for r in addresses_missing_coordinates(spark, root).collect()}
    for address, row in found.items():
        edits, best = min((_edits(_plain(address), _plain(known)), known) for known in usable)
        assert row == (best, edits, *usable[best])


def test_texts_that_share_nothing_and_no_known_text(spark):
    texts = spark.createDataFrame([("xyz",), ("münchen,by,de",), ("",)], "text string")
    known = spark.createDataFrame([("munchen,by,de", 1), ("a", 3), ("b", 2)], "known string, value int")
    found = {r.text: (r.value, r.edits) for r in geography.most_similar(texts, known).collect()}
    assert found == {"xyz": (2, 3), "münchen,by,de": (1, 1), "": (2, 1)}
    assert geography.most_similar(texts, known.where("value = 0")).count() == 0


def _distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("count", [1, 4])
def test_nearest_places_equal_brute_force(spark, count):
    """Towns, deserts, both poles, the 180th meridian, and many addresses at one spot."""
    pick = random.Random(3)
    spots = [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(40)]
    spots += [(48 + pick.gauss(0, 0.01), 11 + pick.gauss(0, 0.01)) for _ in range(60)]
    spots += [(10.0, 179.99), (10.0, -179.99), (10.1, -179.995), (90.0, 0.0), (89.9, 120.0), (89.8, -60.0), (-90.0, 7.0)] + [(1.0, 2.0)] * 12
    places_ = {f"place {k:03d}": spot for k, spot in enumerate(spots)}
    table = spark.createDataFrame([(a, *spot) for a, spot in places_.items()], "address string, lat double, lon double")
    found = {(r.address, r["rank"]): (r.neighbour, r.distance_km) for r in geography.nearest_places(table, count).collect()}
    assert len(found) == count * len(places_)
    for address, spot in places_.items():
        others = sorted((round(_distance(spot, other), 6), name) for name, other in places_.items() if name != address)[:count]
        for rank, (distance, name) in enumerate(others, 1):
            assert found[address, rank][1] == pytest.approx(distance, abs=1e-4)
            assert found[address, rank][0] == name


def test_few_places(spark):
    table = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.0), ("c", -5.0, 60.0)], "address string, lat double, lon double")
    found = sorted((r.address, r["rank"], r.neighbour) for r in geography.nearest_places(table, 5).collect())
    assert found == [("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a"), ("b", 2, "c"), ("c", 1, "a"), ("c", 2, "b")]
    assert geography.nearest_places(table.where("lat > 50"), 5).count() == 0
