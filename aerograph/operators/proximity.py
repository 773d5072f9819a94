"""Distance joins: every pair of places within a radius.

Space on the unit sphere is cut into cubes twice as wide as the search chord.  A
place of one side is copied to the (at most eight) cubes that its search ball
touches, a place of the other side lies in one cube, and only places of one cube
are compared.  Poles and the date line are like any other spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions import geo

CELL = ["cell_x", "cell_y", "cell_z"]


def _valid(places: DataFrame, lat: str, lon: str) -> DataFrame:
    return places.where(geo.valid_coordinates(F.col(lat), F.col(lon)))


def pairs_within(points: DataFrame, centres: DataFrame, radius_km: float) -> DataFrame:
    """All pairs of ``points`` and ``centres`` at most ``radius_km`` apart, with ``distance_km``.

    Both sides have ``latitude`` and ``longitude`` in degrees, which are left out
    of the result; their other columns must differ.  Rows without coordinates in
    range have no pair.  ``centres`` is the side that is copied, so it should be
    the smaller one.
    """
    chord = geo.chord_for_km(radius_km) * (1 + 1e-9) + 1e-12
    size = 2 * chord
    carried = [c for side in (points, centres) for c in side.columns if c not in ("latitude", "longitude")]

    left = _valid(points, "latitude", "longitude").withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
    for cell, axis in zip(CELL, geo.unit_vector(F.col("_lat"), F.col("_lon"))):
        left = left.withColumn(cell, geo.cell_of(axis, size))
    right = _valid(centres, "latitude", "longitude").withColumnsRenamed({"latitude": "_to_lat", "longitude": "_to_lon"})
    for cell, axis in zip(CELL, geo.unit_vector(F.col("_to_lat"), F.col("_to_lon"))):
        right = right.withColumn(cell, F.explode(F.sequence(geo.cell_of(axis - chord, size), geo.cell_of(axis + chord, size))))

    distance = geo.haversine_km(F.col("_lat"), F.col("_lon"), F.col("_to_lat").cast("double"), F.col("_to_lon").cast("double"))
    return left.join(right, CELL).select(*carried, distance.alias("distance_km")).where(F.col("distance_km") <= radius_km)
