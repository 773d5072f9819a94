"""Only new and changed cities are published, and none of them twice."""

from __future__ import annotations

import json

import pytest
from aerograph.plans.city_updates import gazetteer_change_publish_job, publish_changed_cities
from aerograph.sinks import topics
from tests.helpers import city, topic_rows

HEADER = '"city";"city_ascii";"lat";"lng";"country";"iso2";"iso3";"admin_name";"capital";"population";"id"'


def line(name, population, ident, lat="1.1"):
    return f'"{name}";"{name}";"{lat}";"2.0";"Land";"DE";"DEX";"Region";"";"{population}";"{ident}"'


def published(spark, topic):
    return {(r.line, r.change) for r in topics.read_folder(spark, topic).select(
        topics.header("line_no").cast("long").alias("line"), topics.header("change").alias("change")).collect()}


def test_new_and_changed_cities(spark, tmp_path):
    lines = [HEADER, line("Same", 12345, 1), line("Grown", 20, 2), line("Unknown", "", 3), line("No id", 5, ""),
             line("Old line", 1, 4), line("Same again", 7, 4), line("Bad", "x", 5), line("Moved", 9, 6), line("Emptied", "", 7)]
    messages = topic_rows(spark, [
        city("Same", "DE", population=1, lat=1.1), city("Same", "DE", population=12345.0, lat=1.1), city("Grown", "DE", population=10, lat=1.1, ident="2"),
        city("Same again", "DE", population=7, lat=1.1, ident="4"), city("Moved", "DE", population=9, lat=1.2, ident="6"),
        city("Emptied", "DE", population=0, lat=1.1, ident="7"), None, "{broken"])
    frame = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    publish_changed_cities(frame, messages, f"{tmp_path}/topic", f"{tmp_path}/rejects")
    assert published(spark, f"{tmp_path}/topic") == {(3, "changed"), (4, "new"), (5, "new"), (9, "changed"), (10, "changed")}
    added = topics.read_folder(spark, f"{tmp_path}/topic").select(*messages.columns)
    publish_changed_cities(frame, messages.unionByName(added), f"{tmp_path}/again", f"{tmp_path}/rejects")
    assert published(spark, f"{tmp_path}/again") == {(5, "new")}
