"""Smog events: polluted days at neighbouring stations that hang together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions import geo
from aerograph.functions.joins import stored_side
from aerograph.functions.latest import latest_per_key
from aerograph.operators import gazetteer, geocode, stations
from aerograph.operators.components import connected_components
from aerograph.operators.proximity import pairs_within
from aerograph.plans.estimates import station_days
from aerograph.plans.geocoding import latest_station_positions
from aerograph.plans.readings import DAILY_GUIDELINES
from aerograph.sources import tables

NEIGHBOURS_KM = 100.0
DAYS = 4_000_000  # more days than dates of four-digit years have


def _cell(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """Number of the cube around a place; cubes are so small that all places of one lie within the radius."""
    size = geo.chord_for_km(radius_km) / math.sqrt(3) * (1 - 1e-9)
    half = math.ceil(1 / size) + 1
    cell = F.lit(0).cast("long")
    for axis in geo.unit_vector(latitude, longitude):
        cell = cell * (2 * half + 1) + geo.cell_of(axis, size) + half
    return cell


def smog_events(polluted: DataFrame, positions: DataFrame, radius_km: float = NEIGHBOURS_KM) -> DataFrame:
    """Each polluted station-day with its ``event``.

    ``polluted(location, reading_day, value)`` has a row per station and day,
    ``positions(location, latitude, longitude)`` one per station; stations without a
    position are left out.  Two station-days hang together when their days are equal
    or adjacent and their stations at most ``radius_km`` apart.  All stations of a small
    cube are that near, so a cube's day is one node, and a dense network costs
    links between cubes, not between all of its stations.
    """
    places = stored_side(positions.select("location", "latitude", "longitude",
                                          _cell(F.col("latitude"), F.col("longitude"), radius_km).alias("cell")))
    days = stored_side(polluted.join(places.select("location", "cell"), "location").select(
        "location", "reading_day", "value", "cell", (F.col("cell") * DAYS + F.unix_date("reading_day")).alias("node")))
    other = places.withColumnsRenamed({"location": "neighbour", "cell": "to_cell"})
    near = pairs_within(places, other, radius_km).where("location < neighbour AND cell <> to_cell").select("location", "neighbour")
    around = F.explode(F.array(*[F.date_add("reading_day", shift) for shift in (-1, 0, 1)])).alias("reading_day")
    reached = days.select("location", "node", around).join(near, "location").select(
        F.col("neighbour").alias("location"), "reading_day", F.col("node").alias("a"))
    links = reached.join(days.select("location", "reading_day", F.col("node").alias("b")), ["location", "reading_day"]).select("a", "b")
    nodes = days.select("node").distinct()
    next_day = nodes.select(F.col("node").alias("a"), (F.col("node") + 1).alias("b")).join(nodes.withColumnRenamed("node", "b"), "b")
    found = connected_components(links.unionByName(next_day.select("a", "b")).unionByName(nodes.selectExpr("node AS a", "node AS b")))
    return days.join(found, "node").select("location", "reading_day", "value", F.col("component").alias("event"))


def event_report(members: DataFrame, people: DataFrame) -> DataFrame:
    """One row per event: duration, extent, peak and the ``people(location, city_id, population)`` of its cities."""
    visited = stored_side(members.groupBy("event", "location").agg(
        F.min("reading_day").alias("first_day"), F.max("reading_day").alias("last_day"),
        F.count("*").alias("days"), F.max("value").alias("peak")))
    affected = (visited.join(people, "location").select("event", "city_id", "population").distinct()
                .groupBy("event").agg(F.sum("population").alias("population")))
    start = F.min(F.struct("first_day", "location"))
    return (visited.groupBy("event").agg(
        start.alias("start"), F.max("last_day").alias("last_day"), F.count("*").alias("n_stations"),
        F.sum("days").alias("n_station_days"), F.max("peak").alias("peak_value"))
        .join(affected, "event", "left")
        .select("start.first_day", "start.location", "last_day", "n_stations", "n_station_days", "peak_value",
                F.coalesce("population", F.lit(0)).cast("long").alias("population")))


def smog_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of fine dust above the daily guideline, with the people in the cities nearest to their stations."""
    messages = tables.station_messages(spark, tables_dir)
    positions = stored_side(latest_station_positions(stations.station_places(messages)))
    cities = stored_side(gazetteer.typed_gazetteer(tables.gazetteer_lines(spark, tables_dir)))
    nearest = geocode.nearest_city(positions, "location", cities).where("city_id IS NOT NULL").select("location", "city_id")
    population = latest_per_key(cities.select(F.col("id").alias("city_id"), "population", "line_no"), ["city_id"], ["population"], ["line_no"])
    people = nearest.join(population, "city_id").select("location", "city_id", F.coalesce("population", F.lit(0)).alias("population"))
    dust = station_days(messages).where((F.col("parameter") == "pm25") & (F.round("value", 6) > DAILY_GUIDELINES["pm25"]))
    return event_report(smog_events(dust, positions), people)
