"""JSON objects that name a member twice are read, with the last value, and never cost their neighbours."""

from __future__ import annotations

import json

from aerograph.operators import  stations
from aerograph.session import work_dir
from aerograph.sinks.graph import GraphStore
from aerograph.sources.topics import folder_stream
from aerograph.streaming import ingest
from aerograph.streaming.jobs import topic_json_kinds
from tests.helpers import topic_rows

REPEATED = '{"city": "Rome", "city": "Bari", "country": "IT", "country": "IT", "location": "B", "measurements": []}'


def test_repeated_members_are_json(spark):
    rows = topic_rows(spark, ['{"a": 1, "a": 2, "b": 0}', REPEATED, "{broken"])
    assert [(r.kind, r.top_keys) for r in topic_json_kinds(rows).orderBy("seq").collect()] == [
        ("object", ["a", "b"]), ("object", ["city", "country", "location", "measurements"]), (None, None)]
    assert [(r.seq, r.reason) for r in stations.station_message_rejects(rows).collect()] == [(0, "no_city"), (2, "malformed")]


def test_streams_take_them_too(spark):
    root = work_dir(spark, "test-repeated")
    topic_rows(spark, ['{"a": 1, "a": 2}', REPEATED]).write.parquet(f"{root}/topic")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    store = GraphStore(spark, f"{root}/graph")
    ingest.await_all(ingest.start_station_ingest(folder_stream(spark, f"{root}/topic"), store, f"{root}/archive",
                                                 f"{root}/checkpoints", {"availableNow": True}))
    assert [r.reason for r in ingest.station_rejects(store).collect()] == ["no_city"]
    assert [r.city for r in ingest.aq_nodes(store).collect()] == ["Bari"]
