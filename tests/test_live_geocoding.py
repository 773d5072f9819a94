"""Live geocoding: replies that come after the messages, and requests made once."""

from __future__ import annotations

import json
import os
import time
from aerograph.session import work_dir
from aerograph.sinks.graph import GraphStore
from aerograph.sources.topics import folder_stream
from aerograph.streaming.ingest import await_all
from aerograph.streaming.live_geocoding import (ANSWER, ANSWER_ROW, GEOCODED, PAIR, REPLY, live_geocoding_job,
                                                start_live_geocoding)
from tests.helpers import station, topic_rows

ONCE = {"availableNow": True}


def reply(request_id, day, lat, lon, city):
    """A made-up reply of the geocoding service."""
    return (request_id, lat, lon, f"2026-03-{day:02d} 00:00:00", 200, "application/json", json.dumps({"address": {"city": city}}), None)


def land(spark, rows, folder):
    text = REPLY.replace("requested_at timestamp", "requested_at string")
    df = spark.createDataFrame(rows, text)
    df.withColumn("requested_at", df.requested_at.cast("timestamp")).write.mode("append").parquet(folder)


def answers(store):
    return {r.seq: r.geocoded_city for r in store.read_batches("geocoded", GEOCODED).collect()}


def test_waiting_messages_take_the_reply_that_arrives_later(spark):
    root = work_dir(spark, "test-live")
    store = GraphStore(spark, f"{root}/store")

    def drain(wait_s=3600.0):
        await_all([start_live_geocoding(folder_stream(spark, f"{root}/topic"), spark.readStream.schema(REPLY).parquet(f"{root}/replies"),
                                        store, f"{root}/checkpoint", wait_s=wait_s, parts=2, trigger=ONCE)])

    places = [(1.0, 2.0), (5.0, 6.0), (1.0, 2.0), (None, 2.0), (5.0, 6.0), (0.0, 0.0)]
    topic_rows(spark, [station("Rome", "IT", f"L{i}", lat=a, lon=b) for i, (a, b) in enumerate(places)]).write.parquet(f"{root}/topic")
    land(spark, [reply(2, 2, 1.0, 2.0, "New"), reply(1, 1, 1.0, 2.0, "Old")], f"{root}/replies")
    drain()
    assert answers(store) == {0: "New", 2: "New"}
    asked = lambda: sorted(tuple(r) for r in store.read_batches("requests", PAIR).collect())
    assert asked() == [(0.0, 0.0), (5.0, 6.0)]

    land(spark, [reply(3, 3, 5.0, 6.0, "Late"), reply(4, 1, 1.0, 2.0, "Older")], f"{root}/replies")
    topic_rows(spark, [station("Rome", "IT", "L9", lat=a, lon=b) for a, b in [(1.0, 2.0), (-0.0, 0.0)]], start_seq=10) \
        .write.mode("append").parquet(f"{root}/topic")
    drain()
    assert answers(store) == {0: "New", 2: "New", 1: "Late", 4: "Late", 10: "New"}
    assert asked() == [(0.0, 0.0), (5.0, 6.0)]


def test_messages_without_a_reply_go_out_when_their_time_is_up(spark):
    root = work_dir(spark, "test-live-wait")
    store = GraphStore(spark, f"{root}/store")
    land(spark, [], f"{root}/replies")
    for seq in (0, 1):
        topic_rows(spark, [station("Rome", "IT", "L", lat=float(seq))], start_seq=seq).write.mode("append").parquet(f"{root}/topic")
        await_all([start_live_geocoding(folder_stream(spark, f"{root}/topic"), spark.readStream.schema(REPLY).parquet(f"{root}/replies"),
                                        store, f"{root}/checkpoint", wait_s=0.001, parts=1, trigger=ONCE)])
    assert answers(store) == {0: None}


def test_missing_replies_are_fetched_once_and_failures_time_out(spark):
    root = work_dir(spark, "test-live-fetch")
    store = GraphStore(spark, f"{root}/store")
    log = work_dir(spark, "test-live-calls").removeprefix("file:")
    os.makedirs(log)

    def fetch(lat, lon):
        # A made-up service that knows one place and notes each call.
        with open(f"{log}/calls", "a", encoding="utf-8") as out:
            out.write(f"{lat} {lon}\n")
        if lat != 1.0:
            raise OSError("no route")
        return {"status": 200, "content_type": "application/json", "body": '{"address": {"city": "Found"}}'}

    land(spark, [], f"{root}/replies")
    for first in (0, 10):
        topic_rows(spark, [station("Rome", "IT", "L", lat=lat) for lat in (1.0, 1.0, 3.0)], start_seq=first) \
            .write.mode("append").parquet(f"{root}/topic")
        await_all([start_live_geocoding(folder_stream(spark, f"{root}/topic"), spark.readStream.schema(REPLY).parquet(f"{root}/replies"),
                                        store, f"{root}/checkpoint", fetch, requests_per_second=100.0, parts=2, trigger=ONCE)])
    assert answers(store) == {0: "Found", 1: "Found", 2: None, 10: "Found", 11: "Found", 12: None}
    with open(f"{log}/calls", encoding="utf-8") as calls:
        assert sorted(calls.read().splitlines()) == ["1.0 2.0", "3.0 2.0"]


def test_a_pair_takes_one_stored_row_however_its_messages_are_spread(spark):
    root = work_dir(spark, "test-live-stored")
    store = GraphStore(spark, f"{root}/store")
    land(spark, [reply(i, 1 + i % 2, float(i // 2), 2.0, f"City {i}") for i in range(40)], f"{root}/replies")
    topic_rows(spark, [station("Rome", "IT", "L", lat=3.0)] * 30).write.parquet(f"{root}/topic")
    query = start_live_geocoding(folder_stream(spark, f"{root}/topic"), spark.readStream.schema(REPLY).parquet(f"{root}/replies"),
                                 store, f"{root}/checkpoint", parts=8, trigger=ONCE)
    await_all([query])
    assert answers(store) == dict.fromkeys(range(30), "City 7")
    assert sum(s.numRowsTotal for p in query.recentProgress for s in p.stateOperators) == 0
    assert store.read_batches(ANSWER.label, ANSWER_ROW).count() == 20


def test_a_running_job_ends_the_waiting_without_new_rows(spark):
    root = work_dir(spark, "test-live-running")
    store = GraphStore(spark, f"{root}/store")
    land(spark, [], f"{root}/replies")
    topic_rows(spark, [station("Rome", "IT", "L", lat=1.0)]).write.parquet(f"{root}/topic")
    query = start_live_geocoding(folder_stream(spark, f"{root}/topic"), spark.readStream.schema(REPLY).parquet(f"{root}/replies"),
                                 store, f"{root}/checkpoint", wait_s=0.5, parts=1, trigger={"processingTime": "1 second"})
    try:
        end = time.time() + 60
        while not answers(store) and query.isActive and time.time() < end:
            time.sleep(0.5)
    finally:
        query.stop()
    assert answers(store) == {0: None}
