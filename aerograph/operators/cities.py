"""City messages: parse with the consumer schema and project node properties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph import schemas
from aerograph.functions.payload import parse_once


def parse_city_messages(messages: DataFrame) -> DataFrame:
    """One row per message; either spelling of the ASCII and admin names."""
    m = parse_once(messages, "value", schemas.CITY_MESSAGE, ["seq", "arrival_ts"])
    return m.select(
        "seq", "arrival_ts",
        F.col("m.name").alias("name"),
        F.coalesce("m.asciiName", "m.city_ascii").alias("city_ascii"),
        F.col("m.latitude").alias("latitude"),
        F.col("m.longitude").alias("longitude"),
        F.col("m.country").alias("country"),
        F.col("m.iso2").alias("iso2"),
        F.col("m.iso3").alias("iso3"),
        F.coalesce("m.adminName", "m.admin_name").alias("admin_name"),
        F.col("m.capital").alias("capital"),
        F.col("m.population").alias("population"),
        F.col("m.id").alias("id"))


def city_info(parsed: DataFrame) -> DataFrame:
    """The six city-node properties, ``name`` renamed to ``city``."""
    return parsed.select(
        "seq", "arrival_ts", F.col("name").alias("city"), "country", "population",
        "latitude", "longitude", "iso2")
