"""Edges between node tables.

Both edge types are inner equi-joins on exact, case-sensitive text, so a
NULL never matches.  The right-hand node tables hold one row per city, which
is bounded by the number of places on Earth; adaptive execution turns the
join into a broadcast when the materialised side is small and splits skewed
partitions (a city holding a large share of readings) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_measurement_of_edges(measurements: DataFrame, aq_nodes: DataFrame) -> DataFrame:
    """Measurement -IS_MEASUREMENT_OF-> AQCityInfo on equal city."""
    aq = aq_nodes.select(F.col("city").alias("dst_city"))
    return (measurements.select("parameter", "city", "lastUpdated")
            .join(aq, F.col("city") == F.col("dst_city"), "inner")
            .select("parameter", "city", "lastUpdated", "dst_city"))


def represents_edges(aq_nodes: DataFrame, city_nodes: DataFrame) -> DataFrame:
    """AQCityInfo -REPRESENTS-> City on equal name and country = iso2."""
    aq = aq_nodes.select(F.col("city").alias("src_city"), F.col("country").alias("aq_country"))
    cities = city_nodes.select(F.col("city").alias("dst_city"), "iso2")
    return (aq.join(cities, (F.col("src_city") == F.col("dst_city")) & (F.col("aq_country") == F.col("iso2")), "inner")
            .select("src_city", "dst_city", "iso2"))


def qualified_is_measurement_of_edges(measurements: DataFrame, aq_nodes: DataFrame) -> DataFrame:
    """Qualified measurement -> station-info node of the same country and city."""
    aq = aq_nodes.select("country", "city")
    return (measurements.select("country", "city", "location", "parameter", "lastUpdated")
            .join(aq, ["country", "city"], "inner")
            .select("country", "city", "location", "parameter", "lastUpdated"))


def qualified_represents_edges(aq_nodes: DataFrame, city_nodes: DataFrame) -> DataFrame:
    """Qualified station-info node -> city node with the same code and name."""
    cities = city_nodes.select(F.col("iso2").alias("country"), "city")
    return aq_nodes.select("country", "city").join(cities, ["country", "city"], "inner")
