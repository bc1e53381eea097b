"""Linking events that happened close to each other."""

from __future__ import annotations

from collections.abc import Sequence
from math import sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
CUBE = ["x_cube", "y_cube", "z_cube"]


def _on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    """A place as a point on a sphere of radius 1, so that neither the poles nor the 180th meridian matter."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def in_cubes(points: DataFrame, distance: float) -> DataFrame:
    """Deal points ``x, y, z`` to the cubes of a grid so that any two within ``distance`` share a cube.

    A cube is four times as wide as the distance. A point goes to its own cube
    and to the one before on every axis where that is within the distance, which
    makes about two rows of each point.
    """
    number = lambda x: F.floor(x / (4 * distance))
    for axis, cube in zip("xyz", CUBE):
        points = points.withColumn(cube, F.explode(F.sequence(number(F.col(axis) - distance), number(F.col(axis)))))
    return points


def near_links(rows: DataFrame, same: Sequence[str], *, km: float = 50.0, node: str = "node") -> DataFrame:
    """Links between nodes that agree in ``same`` and lie at most ``km`` apart: ``src, dst``.

    ``rows`` has ``<node>`` (long), ``latitude``, ``longitude`` and the columns of
    ``same``; a row with a null in these links with nothing. The links connect
    all nodes that lie near each other, but not each with each: all nodes of one
    place link to the first one there, and only distinct places are compared.
    They meet in the cubes of a grid (see ``in_cubes``).
    """
    place = ["latitude", "longitude"]
    known = rows.dropna(subset=[*same, *place, node])
    places = known.groupBy(*same, *place).agg(F.min(node).alias("first"))
    shared = known.join(places, [*same, *place]).where(F.col(node) != F.col("first")).select(F.col(node).alias("src"), F.col("first").alias("dst"))

    chord = 2 * sin(km / EARTH_KM / 2)  # straight through the sphere
    points = places.select(*same, "first", *(x.alias(axis) for axis, x in zip("xyz", _on_sphere(*map(F.col, place)))))
    points = in_cubes(points, chord)
    here, there = points.alias("here"), points.alias("there")
    side = lambda axis: F.col(f"here.{axis}") - F.col(f"there.{axis}")
    apart = sum(side(axis) * side(axis) for axis in "xyz")
    met = here.join(there, [*same, *CUBE]).where((F.col("here.first") < F.col("there.first")) & (apart <= chord * chord))
    near = met.select(F.col("there.first").alias("src"), F.col("here.first").alias("dst"))
    return shared.unionByName(near).distinct()
