"""Publishing only what changed in the world-cities file since the city topic last carried it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions.joins import stored_side
from aerograph.functions.latest import latest_per_key
from aerograph.operators import gazetteer
from aerograph.operators.cities import parse_city_messages
from aerograph.schemas import GAZETTEER_FIELDS
from aerograph.session import work_dir
from aerograph.sinks import topics
from aerograph.sinks.tables import write_version
from aerograph.sources import tables

TOPIC_NAMES = {"asciiName": "city_ascii", "adminName": "admin_name"}  # where parsed messages differ from the file
COMPARED = [f for f in GAZETTEER_FIELDS if f != "id"]


def changed_cities(typed: DataFrame, city_msgs: DataFrame) -> DataFrame:
    """Cities of the file that the topic lacks ('new') or last carried otherwise ('changed').

    An id's last line in the file is compared with its latest message; NULL equals
    only NULL.  Lines without an id can't be compared and are always 'new'.
    """
    named = latest_per_key(typed.where("id <> ''"), ["id"], ["line_no", *COMPARED], ["line_no"])
    carried = parse_city_messages(city_msgs).where("id <> ''")
    known = latest_per_key(carried, ["id"], [TOPIC_NAMES.get(f, f) for f in COMPARED], ["arrival_ts", "seq"])
    known = known.select("id", F.struct(*[F.col(TOPIC_NAMES.get(f, f)).alias(f) for f in COMPARED]).alias("known"))
    same = F.lit(True)
    for field in COMPARED:
        same = same & F.col(field).eqNullSafe(F.col(f"known.{field}"))
    compared = named.join(known, "id", "left").where(F.col("known").isNull() | ~same)
    columns = ["line_no", *GAZETTEER_FIELDS]
    return (compared.select(*columns, F.when(F.col("known").isNull(), "new").otherwise("changed").alias("change"))
            .unionByName(typed.where("id IS NULL OR id = ''").select(*columns, F.lit("new").alias("change"))))


def publish_changed_cities(lines: DataFrame, city_msgs: DataFrame, topic: str, rejects_path: str) -> None:
    """Store lines that can't be typed, and publish each new or changed city as one message."""
    rows = stored_side(gazetteer.typed_and_rejected(lines))
    write_version(rows.where("reason IS NOT NULL").select("line_no", "line", "reason"), rejects_path)
    changes = changed_cities(rows.where("reason IS NULL"), city_msgs)
    body = F.to_json(F.struct(*GAZETTEER_FIELDS), {"ignoreNullFields": "false"})
    headers = {name: F.col(name) for name in ("line_no", "id", "change")}
    topics.publish_folder(topics.as_messages(changes, body, headers), topic)


def gazetteer_change_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and changed cities published to the city topic, read back."""
    root = work_dir(spark, "gazetteer-changes")
    publish_changed_cities(tables.gazetteer_lines(spark, tables_dir), tables.city_messages(spark, tables_dir),
                           f"{root}/topic", f"{root}/rejects")
    return topics.read_folder(spark, f"{root}/topic").select(
        topics.header("line_no").cast("long").alias("line_no"), topics.header("id").alias("id"),
        topics.header("change").alias("change"), F.col("value").cast("string").alias("value"))
