"""The nearest places to many others, found over a grid whose cells grow until enough are in reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.places import EARTH_RADIUS_KM, great_circle_km
from emporium.session import checkpoint_dir

#: Edge of the first cells and how much longer those of each next search are, on a globe of radius 1.
FIRST_EDGE, GROWTH = 0.004, 4.0


def _cell(edge: float, near: bool) -> Column:
    """The cube of a grid that holds the place; with ``near``, that one and the 26 around it."""
    lat, lng = F.col("lat"), F.col("lng")
    at = [F.floor(x / edge) for x in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]
    if not near:
        return F.struct(*[a.alias(n) for a, n in zip(at, "xyz")])
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    return F.explode(F.array(*[F.struct(*[(a + s).alias(n) for a, s, n in zip(at, step, "xyz")]) for step in steps]))


def nearest(places: DataFrame, others: DataFrame, k: int) -> DataFrame:
    """For each of ``places`` the ``k`` nearest of ``others``: ``place``, ``nearness`` (from 1), ``other``, ``distance_km``.

    Both have a unique ``name`` and ``lat``, ``lng`` in degrees.  Equal distances go by the other's
    name; with fewer than ``k`` others all are returned.  A place meets only the others in its own
    and the neighbouring cells of a grid.  It is done if the k-th of them is nearer than a cell's
    edge, since any other is farther than that; the rest look again in larger cells, of which the
    last cover the globe.
    """
    checkpoint_dir(places.sparkSession)
    radians = [F.radians(c).alias(c) for c in ("lat", "lng")]
    left = places.select(F.col("name").alias("place"), *radians).checkpoint()
    others = others.select(F.col("name").alias("other"), *radians).checkpoint()
    by_distance = Window.partitionBy("place").orderBy("distance_km", "other")
    edge, found = FIRST_EDGE, []
    while True:
        whole = edge >= 2
        here = left.select("*", _cell(edge, near=True).alias("cell"))
        there = others.select("other", F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"), _cell(edge, near=False).alias("cell"))
        distance = great_circle_km(*map(F.col, ("lat", "lng", "other_lat", "other_lng")))
        near = here.join(there, "cell").select("place", "other", distance.alias("distance_km"))
        near = near.withColumn("nearness", F.row_number().over(by_distance)).where(F.col("nearness") <= k)
        if whole:
            found.append(near)
            break
        # An arc is longer than its chord, and only chords up to the edge are sure to end in a neighbouring cell.
        reach = 2 * EARTH_RADIUS_KM * F.asin(F.lit(edge / 2)) * (1 - 1e-9)
        near = near.checkpoint()
        done = near.where((F.col("nearness") == k) & (F.col("distance_km") < reach)).select("place")
        found.append(near.join(done, "place", "left_semi"))
        left = left.join(done, "place", "left_anti").checkpoint()
        if left.isEmpty():
            break
        edge *= GROWTH
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select("place", "nearness", "other", "distance_km")
