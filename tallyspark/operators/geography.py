"""Nearest places on the globe, and the most similar spelling of an address."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371
# Cells of level k are cubes with sides of 2^(1 - k) earth radii; the finest are 12 m wide.
FINEST_LEVEL = 20
# N-grams that more known texts share say little about which of them is alike.
COMMON_GRAM = 100


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance over the earth's surface between two places given in degrees."""
    across, up = (F.sin(F.radians(b - a) / 2) for a, b in ((lon_a, lon_b), (lat_a, lat_b)))
    half_chord = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half_chord), F.lit(1.0)))


def _cell(level: Column) -> list[Column]:
    """The cube of a level that holds the place ``lat``, ``lon`` of a sphere with radius 1."""
    lat, lon = F.radians("lat"), F.radians("lon")
    xyz = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor((side + 1) * F.pow(F.lit(2.0), level - 1)).alias(f"cell{k}") for k, side in enumerate(xyz)]


def nearest_places(places: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest other places of each place: address, rank, neighbour, distance_km.

    ``places`` has one row per address with its coordinates ``lat`` and ``lon``. Ties go to
    the first address in code-point order; addresses at the same coordinates are 0 km apart.

    Places are looked up in cubes around them, so neither the poles nor the 180th meridian
    matter. If a cube holds enough places, the nearest ones are no further away than its
    diagonal, and so lie in the cubes of twice its size around the place. Each place uses the
    smallest such cubes, whether it lies in a town or in a desert.
    """
    cell = ["level", "cell0", "cell1", "cell2"]
    # Of the addresses at one spot, only the first ones can be among anybody's nearest.
    by_address = Window.partitionBy("lat", "lon").orderBy("address")
    offered = places.withColumn("n", F.row_number().over(by_address)).where(F.col("n") <= count + 1).drop("n")
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))).alias("level")
    offered = offered.select("address", "lat", "lon", levels).select("*", *_cell(F.col("level")))

    full = offered.groupBy(*cell).agg(F.count("*").alias("places")).where((F.col("places") > count) & (F.col("level") > 0))
    spots = offered.join(full, cell, "left").groupBy("lat", "lon").agg(
        F.coalesce(F.max(F.when(F.col("places").isNotNull(), F.col("level"))) - 1, F.lit(0)).alias("level")
    )
    around = F.explode(F.array(*(F.struct(*(F.lit(d).alias(f"d{k}") for k, d in enumerate(step))) for step in product((-1, 0, 1), repeat=3))))
    asked = spots.select("lat", "lon", "level", *_cell(F.col("level")), around.alias("step"))
    asked = asked.select(F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"), "level", *((F.col(f"cell{k}") + F.col(f"step.d{k}")).alias(f"cell{k}") for k in range(3)))
    distance = great_circle_km(F.col("own_lat"), F.col("own_lon"), F.col("lat"), F.col("lon"))
    near = asked.join(offered, cell).select("own_lat", "own_lon", distance.alias("distance_km"), F.col("address").alias("neighbour"))

    first = Window.partitionBy("own_lat", "own_lon").orderBy("distance_km", "neighbour")
    near = near.withColumn("n", F.row_number().over(first)).where(F.col("n") <= count + 1)
    own = places.select("address", F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"))
    others = own.join(near, ["own_lat", "own_lon"]).where("address <> neighbour")
    rank = F.row_number().over(Window.partitionBy("address").orderBy("n"))
    return others.withColumn("rank", rank).where(F.col("rank") <= count).select("address", "rank", "neighbour", "distance_km")


def plain_address(address: Column) -> Column:
    """An address in lower case, without white space at its ends or next to a comma."""
    return F.regexp_replace(F.lower(address), r"(?U)^\s+|\s+$|\s+(?=,)|(?<=,)\s+", "")


def _grams(text: str) -> Column:
    """The different runs of three characters of a text that is marked at both ends."""
    marked = F.concat(F.lit("^"), F.col(text), F.lit("$"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - 2, F.lit(1))), lambda k: F.substring(marked, k, F.lit(3))))


def most_similar(texts: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``text``, the ``known`` text that is the fewest single-character edits away.

    ``texts`` has different texts; ``known`` has different texts and what they stand for,
    ``value``. The result has text, value and edits, with the smallest value of equally
    similar ones. It is empty only if there is no known text.

    The known text that shares most of the rarer n-grams shows how many edits are enough.
    Only texts whose lengths differ by no more than that are compared, and each comparison
    stops there.
    """
    grams = known.select("known", F.explode(_grams("known")).alias("gram"))
    rare = grams.groupBy("gram").agg(F.count("*").alias("texts")).where(F.col("texts") <= COMMON_GRAM)
    shared = texts.select("text", F.explode(_grams("text")).alias("gram")).join(rare, "gram").join(grams, "gram")
    shared = shared.groupBy("text", "known").agg(F.count("*").alias("grams"))
    guesses = shared.groupBy("text").agg(F.max_by("known", F.struct("grams", "known")).alias("guess"))
    fallback = F.lit(known.agg(F.min("known")).first()[0])
    bounded = texts.join(guesses, "text", "left").select("text", F.levenshtein("text", F.coalesce("guess", fallback)).alias("most"))

    lengths = F.sequence(F.greatest(F.length("text") - F.col("most"), F.lit(0)), F.length("text") + F.col("most"))
    pairs = bounded.select("text", "most", F.explode(lengths).alias("size")).join(known.withColumn("size", F.length("known")), "size")
    pairs = pairs.withColumn("edits", F.expr("levenshtein(text, known, most)")).where("edits >= 0")
    best = F.min(F.struct("edits", "value")).alias("best")
    return pairs.groupBy("text").agg(best).select("text", "best.value", "best.edits")
