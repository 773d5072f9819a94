"""Landed Parquet tables, one folder per table under a tables root.

Every reader selects only the columns it needs, so Parquet prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATION_MESSAGES = "station_messages"
CITY_MESSAGES = "city_messages"
GAZETTEER_LINES = "gazetteer_lines"
API_RESPONSES = "api_responses"
COORDINATE_POINTS = "coordinate_points"
GEOCODER_REPLIES = "geocoder_replies"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table, read whole (Parquet)."""
    return spark.read.parquet(table_path(tables_dir, name))


def station_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station topic as delivered: seq, partition, offset, arrival time, bytes."""
    return read_table(spark, tables_dir, STATION_MESSAGES)


def city_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city topic as delivered."""
    return read_table(spark, tables_dir, CITY_MESSAGES)


def gazetteer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The world-cities CSV file, one row per physical line (line_no, line)."""
    return read_table(spark, tables_dir, GAZETTEER_LINES)


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed replies of the latest-readings API, one row per poll."""
    return read_table(spark, tables_dir, API_RESPONSES)


def coordinate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's coordinate table with its file position kept for row numbering."""
    return (read_table(spark, tables_dir, COORDINATE_POINTS)
            .select("*", "_metadata.file_path", "_metadata.row_index"))


def geocoder_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed replies of the reverse-geocoding service, one row per request."""
    return read_table(spark, tables_dir, GEOCODER_REPLIES)
