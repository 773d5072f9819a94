"""Station messages: parse, flatten, explode, reject.

Input is a topic frame (``seq``, ``arrival_ts``, binary ``value``).  All steps
are projections or generators, so they stream and stay inside whole-stage
code generation; the JSON is parsed once per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph import schemas
from aerograph.functions.payload import is_object, json_variant, parse_once, payload_text
from aerograph.functions.plan import evaluate_once


def parse_station_messages(messages: DataFrame, schema=schemas.STATION_MESSAGE) -> DataFrame:
    """One row per message with the station schema's fields as columns.

    Malformed, truncated, empty or non-object payloads give NULL fields
    instead of failing the job.
    """
    parsed = parse_once(messages, "value", schema, ["seq", "arrival_ts"])
    return parsed.select("seq", "arrival_ts", *[F.col(f"m.{f}").alias(f) for f in schema.fieldNames()])


def parsed_station_table(messages: DataFrame) -> DataFrame:
    """Parsed messages in the published column order."""
    return parse_station_messages(messages).select(
        "seq", "arrival_ts", "city", "country", "location", "coordinates", "measurements")


def flatten_stations(parsed: DataFrame) -> DataFrame:
    """Lift place and nested coordinates to top-level columns (no cleaning)."""
    return parsed.select(
        "seq", "location", "country",
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
        "city")


def station_places(messages: DataFrame) -> DataFrame:
    """Flattened places with delivery order, parsed with the narrow schema."""
    parsed = parse_station_messages(messages, schemas.STATION_PLACE)
    return parsed.select(
        "seq", "arrival_ts", "location", "country",
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
        "city")


def station_info(messages: DataFrame) -> DataFrame:
    """One (country, location, city) row per message, duplicates included."""
    parsed = parse_station_messages(messages, schemas.STATION_PLACE)
    return parsed.select("seq", "arrival_ts", "country", "location", "city")


def explode_readings(messages: DataFrame) -> DataFrame:
    """One row per reading element with its message's place and order.

    ``posexplode`` (not the outer form): a NULL or empty array gives no rows;
    a null element gives one row of NULL reading fields.  The 0-based position
    breaks ties between readings of one message.
    """
    return readings_of_parsed(parse_station_messages(messages, schemas.STATION_READINGS))


def explode_measurements(messages: DataFrame) -> DataFrame:
    """Published form of the exploded readings."""
    return explode_readings(messages).select(
        "seq", "pos", "city", "lastUpdated", "parameter", "value", "unit")


def station_message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot feed the graph, with the first failing reason.

    'empty' (NULL or zero bytes), 'malformed' (not a JSON object), 'no_city'
    (no city after parsing, including a miscased key).
    """
    parsed = parse_once(messages, "value", schemas.STATION_PLACE, ["seq", "arrival_ts", "value"])
    return rejects_of_parsed(parsed.select("seq", "arrival_ts", "value", F.col("m.city").alias("city")))


def rejects_of_parsed(parsed: DataFrame) -> DataFrame:
    """Rejects from messages already parsed (``seq``, ``arrival_ts``, raw
    ``value`` and parsed ``city``).  Only messages without a city are checked
    for being a JSON object, so the common case parses once."""
    text = payload_text("value")
    checked = parsed.where(F.col("city").isNull()).select(
        "seq", "arrival_ts", text.alias("value_text"), "city", is_object(json_variant(text)).alias("is_object"))
    reason = (F.when(F.col("value_text").isNull() | (F.length("value_text") == 0), F.lit("empty"))
              .when(~F.col("is_object"), F.lit("malformed"))
              .when(F.col("city").isNull(), F.lit("no_city")))
    return (evaluate_once(checked.select("seq", "arrival_ts", reason.alias("reason"), "value_text"))
            .where(F.col("reason").isNotNull()))


def parse_for_graph(messages: DataFrame) -> DataFrame:
    """One parse feeding every graph output: place, readings and, without a city, the raw value.

    Only rejects need the raw value, and a message with a city is none.
    """
    parsed = parse_once(messages, "value", schemas.STATION_READINGS, ["seq", "arrival_ts", "value"])
    raw = F.when(F.col("m.city").isNull(), F.col("value")).alias("value")
    return parsed.select("seq", "arrival_ts", raw, *[F.col(f"m.{f}").alias(f)
                                                         for f in schemas.STATION_READINGS.fieldNames()])


def info_of_parsed(parsed: DataFrame) -> DataFrame:
    """Station-info rows of parsed messages."""
    return parsed.select("seq", "arrival_ts", "country", "location", "city")


def readings_of_parsed(parsed: DataFrame) -> DataFrame:
    """Exploded readings of parsed messages (as :func:`explode_readings`)."""
    return (parsed.select("seq", "arrival_ts", "city", "country", "location",
                          F.posexplode("measurements").alias("pos", "r"))
            .select("seq", "arrival_ts", "pos", "city", "country", "location",
                    F.col("r.lastUpdated").alias("lastUpdated"),
                    F.col("r.parameter").alias("parameter"),
                    F.col("r.value").alias("value"),
                    F.col("r.unit").alias("unit")))
