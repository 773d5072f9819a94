"""Gazetteer jobs over the landed world-cities file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions.joins import stored_side
from aerograph.operators import gazetteer
from aerograph.schemas import GAZETTEER_FIELDS
from aerograph.session import work_dir
from aerograph.sources import tables


def gazetteer_csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The world-cities file as eleven text fields per data line."""
    fields = gazetteer.gazetteer_fields(tables.gazetteer_lines(spark, tables_dir))
    return fields.select("line_no", F.col("n_fields").cast("int"), *[f"f{i}" for i in range(11)])


def typed_gazetteer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line typed as a city; bad lines are written to a rejects table."""
    rows = stored_side(gazetteer.typed_and_rejected(tables.gazetteer_lines(spark, tables_dir)))
    rows.where("reason IS NOT NULL").select("line_no", "line", "reason").write.parquet(work_dir(spark, "gazetteer-rejects"))
    return rows.where("reason IS NULL").select("line_no", *GAZETTEER_FIELDS)


def gazetteer_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that cannot become a typed city, with the first reason."""
    return gazetteer.gazetteer_rejects(tables.gazetteer_lines(spark, tables_dir))


def city_message_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed city serialised as the producer's message."""
    return gazetteer.city_message_json(gazetteer.typed_gazetteer(tables.gazetteer_lines(spark, tables_dir)))


def city_name_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names shared by several countries (where name-only keys merge cities)."""
    return gazetteer.city_name_collisions(gazetteer.typed_gazetteer(tables.gazetteer_lines(spark, tables_dir)))
