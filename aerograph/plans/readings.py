"""Reading reports over the flagship path and the measurement nodes.

All aggregations are hash/sort aggregations with map-side partial results, so
a city holding a large share of readings is reduced in every task before the
shuffle; later levels aggregate the per-city partial sums, not raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.functions.instants import reading_instant, utc_day
from aerograph.functions.latest import latest_per_key
from aerograph.functions.plan import evaluate_once
from aerograph.operators import stations
from aerograph.plans import graph
from aerograph.session import work_dir
from aerograph.sinks.tables import read_latest, write_version
from aerograph.sources import tables
from aerograph.sql import GRAPH, READING_INSTANT, USABLE, with_ctes

MASS_UNIT = "µg/m³"


def usable_readings(path_rows: DataFrame) -> DataFrame:
    """Readings with value, pollutant and unit present and no fault code (< 0)."""
    return path_rows.where(F.col("value").isNotNull() & F.col("parameter").isNotNull()
                           & F.col("unit").isNotNull() & (F.col("value") >= 0))


def city_pollution_summary(path_rows: DataFrame) -> DataFrame:
    """Per city, pollutant and unit: count, mean, min and max of the readings."""
    return (usable_readings(path_rows)
            .groupBy("city", "country", "population", "parameter", "unit")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.sum("value").alias("sum_value")))


def country_pollution_summary(city_summary: DataFrame) -> DataFrame:
    """Per country, pollutant and unit: reporting cities, readings and mean.

    Built from the per-city partial sums (one row per city), so the mean is
    over all readings, not of city means.
    """
    return (city_summary.groupBy("country", "parameter", "unit")
            .agg(F.count(F.lit(1)).alias("n_cities"), F.sum("n_readings").alias("n_readings"),
                 (F.sum("sum_value") / F.sum("n_readings")).alias("mean_value")))


def population_weighted_exposure(city_summary: DataFrame) -> DataFrame:
    """Per country and pollutant (mass units): population-weighted mean of city means."""
    rows = city_summary.where((F.col("unit") == MASS_UNIT) & (F.col("population") > 0))
    return (rows.groupBy("country", "parameter")
            .agg(F.count(F.lit(1)).alias("n_cities"), F.sum("population").alias("covered_population"),
                 (F.sum(F.col("population") * F.col("mean_value")) / F.sum("population")).alias("exposure")))


def top_polluted_cities(city_summary: DataFrame, k: int = 10) -> DataFrame:
    """Per pollutant in mass units, the ``k`` cities with the highest mean.

    ``row_number <= k`` lets Spark insert a partial top-k before the shuffle,
    so only k rows per pollutant and task travel.
    """
    w = Window.partitionBy("parameter").orderBy(F.col("mean_value").desc(), F.col("city").asc())
    return (city_summary.where(F.col("unit") == MASS_UNIT)
            .select("parameter", F.row_number().over(w).alias("rank_no"), "city", "country",
                    "mean_value", "n_readings")
            .where(F.col("rank_no") <= k))


def latest_city_readings(path_rows: DataFrame) -> DataFrame:
    """Per city and pollutant, the reading with the newest parsed time."""
    timed = evaluate_once(path_rows.select("*", reading_instant("lastUpdated").alias("reading_ts"))).where(
        F.col("reading_ts").isNotNull())
    return latest_per_key(timed, ["city", "parameter"], ["reading_ts", "lastUpdated", "value", "unit"],
                          ["reading_ts", "lastUpdated"])


def daily_city_averages(path_rows: DataFrame) -> DataFrame:
    """Per city, pollutant, unit and UTC day: number and mean of readings."""
    timed = evaluate_once(usable_readings(path_rows).select(
        "*", utc_day(reading_instant("lastUpdated")).alias("reading_day")))
    return (timed.where(F.col("reading_day").isNotNull())
            .groupBy("city", "parameter", "unit", "reading_day")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_value")))


def approx_distinct_stations(places: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Estimated distinct stations (location texts) per reported city (HyperLogLog++)."""
    return (places.where(F.col("city").isNotNull() & F.col("location").isNotNull())
            .groupBy("city").agg(F.approx_count_distinct("location", relative_sd).alias("n_stations")))


def approx_reading_quantiles(nodes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per pollutant and unit.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most n / accuracy, and merges partial sketches map-side.
    """
    rows = usable_readings(nodes)
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("parameter", "unit")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("parameter", "unit", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def lastupdated_spelling_variants(nodes: DataFrame) -> DataFrame:
    """Measurement keys split by different spellings of one reading instant."""
    timed = evaluate_once(nodes.select("parameter", "city", "lastUpdated",
                                       reading_instant("lastUpdated").alias("reading_ts")))
    return (timed.where(F.col("reading_ts").isNotNull())
            .groupBy("parameter", "city", "reading_ts")
            .agg(F.array_sort(F.collect_set("lastUpdated")).alias("spellings"))
            .where(F.size("spellings") >= 2))


# WHO 2021 air quality guideline levels, 24-hour mean, in µg/m³, for the
# pollutants reported in mass units that have a 24-hour guideline.
DAILY_GUIDELINES = {"pm25": 15.0, "pm10": 45.0, "no2": 25.0, "so2": 40.0}


def daily_guideline_exceedances(daily: DataFrame, guidelines: dict[str, float] | None = None) -> DataFrame:
    """Per city and pollutant: days with a daily mean above the 24-hour guideline.

    ``daily`` is the daily city averages table; only mass-unit rows of
    pollutants with a guideline count.  Returns the number of reported days,
    the days above the guideline and the highest daily mean.
    """
    levels = guidelines or DAILY_GUIDELINES
    level = F.try_element_at(F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(v))]),
                         F.col("parameter"))
    rows = daily.where((F.col("unit") == MASS_UNIT) & F.col("parameter").isin(list(levels)))
    return (rows.select("*", level.alias("guideline"))
            .groupBy("city", "parameter", "guideline")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.count(F.when(F.col("mean_value") > F.col("guideline"), 1)).alias("n_days_above"),
                 F.max("mean_value").alias("max_daily_mean")))


def with_reading_day(nodes: DataFrame) -> DataFrame:
    """Measurement nodes with the UTC day their reading time names (NULL if unparsable)."""
    return nodes.select(utc_day(reading_instant("lastUpdated")).alias("reading_day"),
                        "city", "lastUpdated", "parameter", "value", "unit")


# ---------------------------------------------------------------- jobs

def _path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.city_measurements_job(spark, tables_dir)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_pollution_summary(_path(spark, tables_dir))


def city_pollution_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, pollutant and unit: count, mean, min and max of the readings."""
    return _summary(spark, tables_dir).drop("sum_value")


def country_pollution_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, pollutant and unit: reporting cities, readings and mean."""
    return country_pollution_summary(_summary(spark, tables_dir))


def population_weighted_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and pollutant: population-weighted mean of city means (mass units)."""
    return population_weighted_exposure(_summary(spark, tables_dir))


def top_polluted_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pollutant: the ten cities with the highest mean (mass units)."""
    return top_polluted_cities(_summary(spark, tables_dir))


def latest_city_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and pollutant: the reading with the newest time."""
    return latest_city_readings(_path(spark, tables_dir))


def daily_city_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, pollutant, unit and UTC day: number and mean of readings."""
    return daily_city_averages(_path(spark, tables_dir))


def daily_guideline_exceedances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per city and pollutant whose mean is above the 24-hour guideline."""
    return daily_guideline_exceedances(daily_city_averages(_path(spark, tables_dir)))


def approx_distinct_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct stations per reported city."""
    return approx_distinct_stations(stations.station_places(tables.station_messages(spark, tables_dir)))


def approx_reading_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per pollutant and unit."""
    return approx_reading_quantiles(graph.measurement_nodes_job(spark, tables_dir))


def lastupdated_spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement keys split by different spellings of one reading time."""
    return lastupdated_spelling_variants(graph.measurement_nodes_job(spark, tables_dir))


def write_measurement_archive(nodes: DataFrame, path: str) -> str:
    """Measurement nodes as a table partitioned by UTC reading day.

    Unparsable times go to the NULL-day partition.  Rows are dealt by day,
    pollutant and city before writing: a day is split across tasks, and the
    nodes are computed once, without a sampling pass.
    """
    by_day = with_reading_day(nodes)
    clustered = (by_day.repartition("reading_day", "parameter", "city")
                 .sortWithinPartitions("reading_day", "parameter", "city"))
    return write_version(clustered, path, partition_by=["reading_day"])


def measurement_archive_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement nodes written partitioned by day, read back."""
    out = work_dir(spark, "measurements-by-day")
    write_measurement_archive(graph.measurement_nodes_job(spark, tables_dir), out)
    back = read_latest(spark, out)
    return back.select(F.col("reading_day").cast("date").alias("reading_day"), "city", "lastUpdated",
                       "parameter", "value", "unit")


# ---------------------------------------------------------------- reference SQL (DuckDB)


_SUMMARY = GRAPH + "," + USABLE + """,
summary AS (
  SELECT city, country, population, parameter, unit, count(*) AS n_readings, avg(value) AS mean_value,
         min(value) AS min_value, max(value) AS max_value
  FROM usable GROUP BY city, country, population, parameter, unit
)"""

CITY_POLLUTION_SUMMARY_SQL = with_ctes(_SUMMARY, "SELECT * FROM summary")

COUNTRY_POLLUTION_SUMMARY_SQL = with_ctes(GRAPH + "," + USABLE, """
SELECT country, parameter, unit, count(DISTINCT city) AS n_cities, count(*) AS n_readings, avg(value) AS mean_value
FROM usable GROUP BY country, parameter, unit""")

POPULATION_WEIGHTED_EXPOSURE_SQL = with_ctes(_SUMMARY, """
SELECT country, parameter, count(*) AS n_cities, sum(population) AS covered_population,
       sum(population * mean_value) / sum(population) AS exposure
FROM summary WHERE unit = 'µg/m³' AND population > 0 GROUP BY country, parameter""")

TOP_POLLUTED_CITIES_SQL = with_ctes(_SUMMARY, """
SELECT parameter, rank_no, city, country, mean_value, n_readings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY parameter ORDER BY mean_value DESC, city ASC) AS INTEGER) AS rank_no
  FROM summary WHERE unit = 'µg/m³') WHERE rank_no <= 10""")


_TIMED = GRAPH + "," + USABLE + f""",
timed AS (SELECT *, {READING_INSTANT.format(c='lastUpdated')} AS reading_ts FROM usable)"""

DAILY_CITY_AVERAGES_SQL = with_ctes(_TIMED, """
SELECT city, parameter, unit, CAST(reading_ts AT TIME ZONE 'UTC' AS DATE) AS reading_day,
       count(*) AS n_readings, avg(value) AS mean_value
FROM timed WHERE reading_ts IS NOT NULL GROUP BY ALL""")

DAILY_GUIDELINE_EXCEEDANCES_SQL = with_ctes(_TIMED + """,
daily AS (SELECT city, parameter, unit, CAST(reading_ts AT TIME ZONE 'UTC' AS DATE) AS reading_day,
                 avg(value) AS mean_value
          FROM timed WHERE reading_ts IS NOT NULL GROUP BY ALL),
levels(parameter, guideline) AS (VALUES ('pm25', 15.0), ('pm10', 45.0), ('no2', 25.0), ('so2', 40.0))""", """
SELECT d.city, d.parameter, l.guideline::DOUBLE AS guideline, count(*) AS n_days,
       count(*) FILTER (WHERE d.mean_value > l.guideline) AS n_days_above, max(d.mean_value) AS max_daily_mean
FROM daily d JOIN levels l ON d.parameter = l.parameter WHERE d.unit = 'µg/m³'
GROUP BY d.city, d.parameter, l.guideline""")

LATEST_CITY_READINGS_SQL = with_ctes(GRAPH + f""",
path_timed AS (SELECT *, {READING_INSTANT.format(c='lastUpdated')} AS reading_ts FROM city_measurements)""", """
SELECT city, parameter, reading_ts, lastUpdated, value, unit FROM path_timed WHERE reading_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, parameter ORDER BY reading_ts DESC, lastUpdated DESC) = 1""")

LASTUPDATED_SPELLING_VARIANTS_SQL = with_ctes(GRAPH + f""",
node_timed AS (SELECT *, {READING_INSTANT.format(c='lastUpdated')} AS reading_ts FROM measurement_nodes)""", """
SELECT parameter, city, reading_ts, list_sort(list(DISTINCT lastUpdated)) AS spellings
FROM node_timed WHERE reading_ts IS NOT NULL GROUP BY parameter, city, reading_ts
HAVING count(DISTINCT lastUpdated) >= 2""")
