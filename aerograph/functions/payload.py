"""Bytes, text and JSON helpers for message payloads."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def payload_text(value: Column | str) -> Column:
    """Message bytes decoded as UTF-8 text (NULL stays NULL)."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def parse_payload(value: Column | str, schema: StructType) -> Column:
    """Parse a UTF-8 JSON payload against a fixed schema.

    Malformed, truncated or non-object input yields NULL or a struct of NULL
    fields; a member of the wrong JSON type is NULL while its siblings are kept.
    The parser marks both kinds of trouble alike and keeps what it read before
    a text breaks off, so marked payloads are tested for being JSON at all.
    """
    text, mark = payload_text(value), "_broken"
    parsed = F.from_json(text, StructType([*schema.fields, StructField(mark, StringType())]),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": mark})
    whole = F.transform(F.array(parsed), lambda m: F.when(m[mark].isNull() | json_variant(text).isNotNull(), m.dropFields(mark)))
    return whole[0]


def parse_once(df, value: str, schema: StructType, keep: list[str], alias: str = "m"):
    """Select ``keep`` plus the parsed payload as struct column ``alias``.

    The parse sits behind a one-element generator so that it runs exactly once
    per message: Catalyst cannot push a filter on the parsed fields below a
    generator, whereas through a plain projection it would copy the
    ``from_json`` call into every pushed predicate.
    """
    return df.select(*keep, F.explode(F.array(parse_payload(value, schema))).alias(alias))


def json_variant(text: Column | str) -> Column:
    """JSON text as a VARIANT, NULL when the text is not valid JSON.

    An object may repeat a member, whose last value then counts.  Spark takes such
    text only if the session says so while a query is analysed, so that is set here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    col = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(col)


def variant_kind(v: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def member(v: Column, name: str) -> Column:
    """A top-level member of a JSON object variant (SQL NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (NULL input gives false)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def variant_text(v: Column) -> Column:
    """A scalar variant as text: strings unquoted, other values as JSON text."""
    return F.when(F.is_variant_null(v), F.lit(None)).otherwise(
        F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v)))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space class)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
