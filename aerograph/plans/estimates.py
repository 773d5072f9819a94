"""Pollution where nobody measures: daily estimates for every city from the stations around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions.instants import reading_instant, utc_day
from aerograph.functions.joins import stored_side
from aerograph.functions.latest import latest_per_key
from aerograph.functions.plan import evaluate_once
from aerograph.operators import gazetteer, stations
from aerograph.operators.proximity import pairs_within
from aerograph.plans.geocoding import latest_station_positions
from aerograph.plans.readings import MASS_UNIT
from aerograph.sources import tables

ESTIMATE_RADIUS_KM = 50.0


def station_days(station_msgs: DataFrame) -> DataFrame:
    """Mean per station, pollutant and UTC day of the readings in mass units.

    A reading time counts once, with the value of the latest message, however
    often and in whatever spelling it was delivered.
    """
    usable = stations.explode_readings(station_msgs).where(
        F.col("location").isNotNull() & F.col("parameter").isNotNull() & (F.col("unit") == MASS_UNIT) & (F.col("value") >= 0))
    timed = evaluate_once(usable.select("location", "parameter", "value", "arrival_ts", "seq", "pos",
                                        reading_instant("lastUpdated").alias("reading_ts"))).where(F.col("reading_ts").isNotNull())
    latest = latest_per_key(timed, ["location", "parameter", "reading_ts"], ["value"], ["arrival_ts", "seq", "pos"])
    return (latest.groupBy("location", "parameter", utc_day(F.col("reading_ts")).alias("reading_day"))
            .agg(F.avg("value").alias("value")))


def nearby_station_estimates(days: DataFrame, positions: DataFrame, cities: DataFrame,
                             radius_km: float = ESTIMATE_RADIUS_KM) -> DataFrame:
    """Per city, pollutant and day: the mean of the stations within ``radius_km``, weighted by 1 / distance squared.

    ``days(location, parameter, reading_day, value)`` are station means,
    ``positions(location, latitude, longitude)`` has one row per station and
    ``cities(line_no, name, latitude, longitude)`` one per city.  Distances
    under 1 km weigh like 1 km.  Places are paired once, not once a day, and each
    task adds up the weights and weighted values of its stations before the
    shuffle, so a city amid very many stations costs no task more than others.
    """
    pairs = stored_side(pairs_within(positions.select("location", "latitude", "longitude"),
                                     cities.select("line_no", "name", "latitude", "longitude"), radius_km))
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(1.0)), 2)
    return (days.join(pairs.withColumn("weight", weight), "location")
            .groupBy("line_no", "name", "parameter", "reading_day")
            .agg((F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("estimate"),
                 F.count("*").alias("n_stations"), F.min("distance_km").alias("nearest_km")))


def nearby_station_estimates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pollution of every gazetteer city, estimated from the stations within 50 km."""
    messages = tables.station_messages(spark, tables_dir)
    positions = latest_station_positions(stations.station_places(messages))
    cities = gazetteer.typed_gazetteer(tables.gazetteer_lines(spark, tables_dir))
    return nearby_station_estimates(station_days(messages), positions, cities).select(
        "line_no", "name", "parameter", "reading_day", "estimate", "n_stations", "nearest_km")
