"""Long-term reports per city: pollution trends, and people's days above the guidelines."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.functions.instants import reading_instant, utc_day
from aerograph.functions.plan import evaluate_once
from aerograph.plans import graph
from aerograph.plans.readings import DAILY_GUIDELINES, MASS_UNIT
from aerograph.sources import tables

SERIES = ["iso2", "city", "parameter"]
MIN_DAYS = 10
CERTAIN = 1.96  # standard errors of a trend that chance gives in one series of twenty
TREND = "iso2 string, city string, parameter string, n_days long, slope_per_year double, z double, trend string"


def city_days(path_rows: DataFrame, decimals: int) -> DataFrame:
    """Mean per city (with its country code), pollutant and UTC day of readings in µg/m³, rounded."""
    usable = path_rows.where((F.col("unit") == MASS_UNIT) & (F.col("value") >= 0) & F.col("parameter").isNotNull())
    timed = evaluate_once(usable.select(*SERIES, "value", utc_day(reading_instant("lastUpdated")).alias("reading_day")))
    return (timed.where("reading_day IS NOT NULL").groupBy(*SERIES, "reading_day")
            .agg(F.round(F.avg("value"), decimals).alias("mean_value")))


def series_trend(days: np.ndarray, values: np.ndarray) -> tuple[float, float]:
    """Median slope between any two days, a day, and the Mann-Kendall statistic of a series sorted by day."""
    n, rising, slopes = len(days), 0, []
    for lag in range(1, n):
        change = values[lag:] - values[:-lag]
        rising += int(np.sign(change).sum())
        slopes.append(change / (days[lag:] - days[:-lag]))
    ties = np.unique(values, return_counts=True)[1].astype(float)
    variance = (n * (n - 1) * (2 * n + 5) - (ties * (ties - 1) * (2 * ties + 5)).sum()) / 18
    z = (rising - np.sign(rising)) / math.sqrt(variance) if rising else 0.0
    return float(np.median(np.concatenate(slopes))), float(z)


def pollution_trends(daily: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Whether each series of ``daily`` values rises or falls, unmoved by single outliers.

    The slope is the median over all pairs of days (Theil-Sen); the trend counts
    if the Mann-Kendall statistic ``z`` is beyond chance.  Series with fewer than
    ``min_days`` reported days are left out.  A group holds one number a day, so ten
    years take a task about 100 MB, however many readings there were.
    """
    def trend(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < min_days:
            return pd.DataFrame(columns=[*SERIES, "n_days", "slope_per_year", "z", "trend"])
        rows = rows.sort_values("day")
        slope, z = series_trend(rows["day"].to_numpy(float), rows["mean_value"].to_numpy(float))
        name = "rising" if z > CERTAIN else "falling" if z < -CERTAIN else "none"
        return pd.DataFrame([[*key, len(rows), slope * 365.25, z, name]],
                            columns=[*SERIES, "n_days", "slope_per_year", "z", "trend"])

    return (daily.select(*SERIES, F.unix_date("reading_day").alias("day"), "mean_value")
            .groupBy(*SERIES).applyInPandas(trend, TREND))


def city_pollution_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and pollutant, whether the air gets better or worse."""
    return pollution_trends(city_days(graph.qualified_city_measurements_job(spark, tables_dir), 9))


def population_by_day(days: DataFrame, city_rows: DataFrame) -> DataFrame:
    """Each of the ``days(iso2, city, reading_day)`` with the city's population at that time.

    That is the latest one above 0 announced before the day's end, or the first
    ever if none had been.  Cities without any are left out.  Announcements are
    reduced to one row a day before they are put in order with the days.
    """
    order = F.struct("arrival_ts", "seq")
    known = (city_rows.where("population > 0 AND iso2 IS NOT NULL AND city IS NOT NULL")
             .groupBy("iso2", "city", utc_day(F.col("arrival_ts")).alias("reading_day"))
             .agg(F.max_by("population", order).alias("latest"), F.min_by("population", order).alias("first")))
    rows = days.select("iso2", "city", "reading_day", F.lit(True).alias("asked")).unionByName(known, allowMissingColumns=True)
    upto = Window.partitionBy("iso2", "city").orderBy("reading_day")  # includes announcements of the same day
    after = upto.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    population = F.coalesce(F.last("latest", True).over(upto), F.first("first", True).over(after))
    return (rows.withColumn("population", population).where("asked AND population IS NOT NULL")
            .select("iso2", "city", "reading_day", "population"))


def population_above_guidelines(daily: DataFrame, city_rows: DataFrame) -> DataFrame:
    """Per country, pollutant and month: people's days, and those with a mean above the 24-hour guideline."""
    guideline = F.create_map(*[F.lit(x) for pair in DAILY_GUIDELINES.items() for x in pair])[F.col("parameter")]
    rated = daily.withColumn("above", F.col("mean_value") > guideline).where("above IS NOT NULL")
    people = population_by_day(rated.select("iso2", "city", "reading_day").distinct(), city_rows)
    return (rated.join(people, ["iso2", "city", "reading_day"])
            .groupBy("iso2", "parameter", F.trunc("reading_day", "month").alias("month_start"))
            .agg(F.sum("population").alias("person_days"),
                 F.sum(F.when(F.col("above"), F.col("population")).otherwise(0.0)).alias("person_days_above"))
            .withColumn("share_above", F.col("person_days_above") / F.col("person_days")))


def population_above_guidelines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of people's days above the guidelines, per country, pollutant and month."""
    daily = city_days(graph.qualified_city_measurements_job(spark, tables_dir), 6)
    return population_above_guidelines(daily, graph.city_node_input(tables.city_messages(spark, tables_dir)))
