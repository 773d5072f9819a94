"""Where new stations would bring the most unmonitored people within reach of one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.functions import geo
from aerograph.functions.joins import stored_side
from aerograph.functions.latest import latest_per_key
from aerograph.operators import gazetteer, stations
from aerograph.operators.proximity import pairs_within
from aerograph.plans.geocoding import latest_station_positions
from aerograph.sources import tables

REACH_KM = 50.0
SITES = 100


def _leaders(reach: DataFrame) -> DataFrame:
    """Sites that gain more people than every site they share a city with, the smaller ``site`` on a tie."""
    rated = reach.join(reach.groupBy("site").agg(F.sum("people").alias("gain")), "site")
    first = rated.groupBy("city").agg(F.max_by("site", F.struct("gain", -F.col("site"))).alias("first"))
    return (rated.join(first, "city").groupBy("site", "gain")
            .agg(F.bool_and(F.col("first") == F.col("site")).alias("leads")).where("leads").drop("leads"))


def best_sites(reach: DataFrame, n_sites: int = SITES) -> DataFrame:
    """The ``(site, gain)`` that a search picking the greatest gain again and again would find first.

    ``reach(site, city, people)`` has the uncovered cities within reach of each site.
    A site that leads among those it shares cities with keeps its gain until it is
    picked, whatever happens elsewhere.  So all such sites of the world are picked
    at once, and a few turns replace one job per site.  Sites whose gain has fallen
    below that of ``n_sites`` picks can't be among the first any more and are dropped.
    """
    reach, picked = stored_side(reach), None
    while not reach.isEmpty():
        leaders = stored_side(_leaders(reach))
        best = leaders if picked is None else picked.unionByName(leaders)
        picked = stored_side(best.orderBy(F.desc("gain"), "site").limit(n_sites))
        n, least = picked.agg(F.count("*"), F.min("gain")).first()
        covered = reach.join(leaders, "site").select("city")
        reach = reach.join(covered, "city", "left_anti")
        if n == n_sites:
            hopeful = reach.groupBy("site").agg(F.sum("people").alias("gain")).where(F.col("gain") >= least)
            reach = reach.join(hopeful.select("site"), "site")
        reach = stored_side(reach)
    return reach.selectExpr("site", "people AS gain") if picked is None else picked


def site_plan(cities: DataFrame, positions: DataFrame, n_sites: int = SITES, reach_km: float = REACH_KM) -> DataFrame:
    """New station sites in order of choice, with the people each newly covers and the share covered after it.

    ``cities(line_no, id, name, iso2, population, latitude, longitude)`` has one row
    per city, ``positions(latitude, longitude)`` one per existing station.  Cities
    without people or without coordinates in range are left out.
    """
    places = stored_side(cities.where((F.col("population") > 0) & geo.valid_coordinates(F.col("latitude"), F.col("longitude"))))
    spots = places.select("line_no", F.col("population").cast("long").alias("people"),
                          F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))
    monitored = pairs_within(positions.select("latitude", "longitude"), spots.select("line_no", "latitude", "longitude"), reach_km)
    open_spots = stored_side(spots.join(monitored.select("line_no").distinct(), "line_no", "left_anti"))
    reach = pairs_within(spots.drop("people").withColumnRenamed("line_no", "site"), open_spots.withColumnRenamed("line_no", "city"), reach_km)
    picked = best_sites(reach.select("site", "city", "people"), n_sites)

    everybody = places.agg(F.sum("population")).first()[0]
    unmonitored = open_spots.agg(F.sum("people")).first()[0] or 0
    order = Window.orderBy(F.desc("gain"), "site")  # over the few sites of the plan
    covered = F.lit((everybody or 0) - unmonitored) + F.sum("gain").over(order.rowsBetween(Window.unboundedPreceding, 0))
    plan = picked.select(F.row_number().over(order).alias("site_no"), F.col("site").alias("line_no"),
                         F.col("gain").alias("people_gained"), (covered / F.lit(everybody)).alias("covered_share"))
    return plan.join(places, "line_no").select("site_no", "line_no", "id", "name", "iso2", "people_gained", "covered_share")


def station_site_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred cities where a new station would reach the most people who have none within 50 km."""
    typed = gazetteer.typed_gazetteer(tables.gazetteer_lines(spark, tables_dir)).where("id <> ''")
    cities = latest_per_key(typed, ["id"], ["line_no", "name", "iso2", "population", "latitude", "longitude"], ["line_no"])
    return site_plan(cities, latest_station_positions(stations.station_places(tables.station_messages(spark, tables_dir))))
