"""Next-day pollution forecasts, chosen by how well each model did on earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.functions.joins import stored_side
from aerograph.plans import readings
from aerograph.plans.readings import MASS_UNIT

BACKTEST_DAYS = 14
MEAN_DAYS = (3, 7, 28)  # reported days that the moving means cover
PRIOR_DAYS = (2, 7)  # reported days that the pollutant's own mean counts for beside a series' mean


def _models(series: DataFrame) -> DataFrame:
    """Every model's forecast for each row's day, from rows of earlier days alone.

    In order: the last value (``baseline``), means of the last few values, the
    mean of the whole series, and that mean drawn towards the pollutant's, which
    helps series with a short past.
    """
    past = Window.partitionBy("city", "parameter").orderBy("reading_day")
    whole = past.rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("parameter").orderBy("reading_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = series.groupBy("parameter", "reading_day").agg(F.sum("actual").alias("total"), F.count("actual").alias("n"))
    common = per_day.select("parameter", "reading_day", (F.sum("total").over(earlier_days) / F.sum("n").over(earlier_days)).alias("common"))
    total, n = F.sum("actual").over(whole), F.count("actual").over(whole)
    means = [F.avg("actual").over(past.rowsBetween(-days, -1)) for days in MEAN_DAYS]
    own = series.select("*", F.lag("actual").over(past).alias("baseline"), total.alias("total"), n.alias("n"),
                        F.array(*means).alias("means")).where(F.col("baseline").isNotNull())
    drawn = [(F.col("total") + days * F.col("common")) / (F.col("n") + days) for days in PRIOR_DAYS]
    return own.join(common, ["parameter", "reading_day"]).select(
        "city", "parameter", "reading_day", "actual", "baseline",
        F.concat(F.array("baseline"), "means", F.array(F.col("total") / F.col("n"), *drawn)).alias("forecasts"))


def daily_forecasts(daily: DataFrame, backtest_days: int = BACKTEST_DAYS) -> DataFrame:
    """Forecast every series' next day, and each of the last ``backtest_days`` as it would have been forecast then.

    ``daily(city, parameter, reading_day, mean_value)`` has one row per series and
    reported day, with values of 0 or more.  For each day and pollutant, the model
    with the smallest absolute error over all series and earlier days is used; on
    a tie, or without any earlier error, it is the first one, the last value.  So
    no forecast depends on rows of its own or a later day.  ``actual`` is NULL for
    the day to come.  An empty table has no forecasts.
    """
    series = stored_side(daily.select("city", "parameter", "reading_day", F.col("mean_value").alias("actual")))
    latest = F.lit(series.agg(F.max("reading_day")).first()[0]).cast("date")
    to_come = series.select("city", "parameter").distinct().select(
        "*", F.date_add(latest, 1).alias("reading_day"), F.lit(None).cast("double").alias("actual"))
    rows = stored_side(_models(series.unionByName(to_come)))

    models = range(1 + len(MEAN_DAYS) + 1 + len(PRIOR_DAYS))
    before = Window.partitionBy("parameter").orderBy("reading_day").rowsBetween(Window.unboundedPreceding, -1)
    errors = rows.groupBy("parameter", "reading_day").agg(
        *[F.sum(F.abs(F.col("forecasts")[i] - F.col("actual"))).alias(f"e{i}") for i in models])
    sums = F.array(*[F.coalesce(F.sum(f"e{i}").over(before), F.lit(0.0)) for i in models])
    chosen = errors.select("parameter", "reading_day", F.array_position(sums, F.array_min(sums)).cast("int").alias("model"))
    return (rows.where(F.col("reading_day") > F.date_sub(latest, backtest_days)).join(chosen, ["parameter", "reading_day"])
            .select("city", "parameter", "reading_day", F.element_at("forecasts", F.col("model")).alias("predicted"),
                    "baseline", "actual"))


def city_pollution_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's pollution on the next day, and the forecasts of the past two weeks beside what was measured."""
    daily = readings.daily_city_averages_job(spark, tables_dir)
    return daily_forecasts(daily.where(F.col("unit") == MASS_UNIT))
