"""Streams equal their batch definitions across batch splits and restarts."""

from __future__ import annotations

import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerograph.plans import graph
from aerograph.session import work_dir
from aerograph.sinks.graph import GraphStore
from aerograph.sources import tables
from aerograph.sources.topics import folder_stream
from aerograph.streaming import ingest

DRAIN = {"availableNow": True}


def land(df, folder, files):
    """Append topic rows as ``files`` arrival-ordered Parquet files, one write
    per file so that file times follow arrival order."""
    ranked = df.withColumn("_part", F.ntile(files).over(Window.orderBy("arrival_ts", "seq")))
    for i in range(1, files + 1):
        (ranked.where(F.col("_part") == i).drop("_part").coalesce(1).sortWithinPartitions("arrival_ts", "seq")
         .write.mode("append").parquet(folder))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small(spark, sf001):
    return tables.station_messages(spark, sf001), tables.city_messages(spark, sf001)


def test_fanout_equals_batch_cities_last(spark, small):
    stations_df, cities_df = small
    root = work_dir(spark, "test-fanout")
    store = GraphStore(spark, f"{root}/graph")
    land(stations_df, f"{root}/stations", 3)
    # Cities arrive only after every station message has been linked.
    no_cities = folder_stream(spark, f"{root}/stations", 1).where(F.lit(False))
    q = ingest.start_fanout(folder_stream(spark, f"{root}/stations", 1), no_cities, store, f"{root}/ckpt1", DRAIN)
    ingest.await_all([q])
    assert ingest.represents(store).count() == 0
    land(cities_df, f"{root}/cities", 2)
    q2 = ingest.start_city_ingest(folder_stream(spark, f"{root}/cities", 1), store, f"{root}/ckpt2", DRAIN)
    ingest.await_all([q2])
    g = graph.build_graph(stations_df, cities_df)
    assert same(ingest.measurement_nodes(store), g.measurement_nodes)
    assert same(ingest.aq_nodes(store), g.aq_nodes)
    assert same(ingest.city_nodes(store), g.city_nodes)
    assert same(ingest.is_measurement_of(store), g.is_measurement_of)
    assert same(ingest.represents(store), g.represents)
    assert same(ingest.city_measurements(store), graph.city_measurements_from(g))


def test_measurements_before_station_info_are_linked(spark):
    from tests.helpers import station, topic_rows
    early = topic_rows(spark, [station(None, "IT", "X", [("2026-03-01T10:00:00Z", "pm25", 1.0)])])
    # Same reading key, city known later: the measurement node exists only once its city is set.
    late = topic_rows(spark, [station("Rome", "IT", "R", [("2026-03-01T10:00:00Z", "pm25", 2.0)]),
                              station("Rome", "IT", "R", [])], start_seq=10)
    meas_first = topic_rows(spark, [station("Milan", "IT", "M", [("2026-03-01T10:00:00Z", "no2", 3.0)])], start_seq=20)
    root = work_dir(spark, "test-link")
    store = GraphStore(spark, f"{root}/graph")
    for i, part in enumerate([early, meas_first, late]):
        ingest.write_station_batch(store, part, i)
    edges = {(r.parameter, r.city) for r in ingest.is_measurement_of(store).collect()}
    assert edges == {("pm25", "Rome"), ("no2", "Milan")}


def test_replayed_batch_changes_nothing(spark, small):
    stations_df, _ = small
    root = work_dir(spark, "test-replay")
    store = GraphStore(spark, f"{root}/graph")
    ingest.write_station_batch(store, stations_df, 0)
    before = ingest.measurement_nodes(store).count(), ingest.is_measurement_of(store).count()
    ingest.write_station_batch(store, stations_df.limit(10), 0)
    assert (ingest.measurement_nodes(store).count(), ingest.is_measurement_of(store).count()) == before


def test_compaction_then_more_batches(spark, small):
    stations_df, _ = small
    from aerograph.operators import vertices
    root = work_dir(spark, "test-compact")
    store = GraphStore(spark, f"{root}/graph", "station")
    for i in range(3):
        ingest.write_station_batch(store, stations_df.where(f"seq % 4 = {i}"), i)
    store.compact(vertices.MEASUREMENT, ingest.MEASUREMENT_ROW)
    store.compact(vertices.AQ_CITY, ingest.AQ_ROW)
    # A replay of a folded batch is skipped; a new batch lands after the snapshot.
    ingest.write_station_batch(store, stations_df.where("seq % 4 = 0"), 0)
    ingest.write_station_batch(store, stations_df.where("seq % 4 = 3"), 3)
    g = graph.build_graph(stations_df, stations_df.limit(0))
    assert same(ingest.measurement_nodes(store), g.measurement_nodes)
    assert same(ingest.aq_nodes(store), g.aq_nodes)
    assert same(ingest.is_measurement_of(store), g.is_measurement_of)


def test_compaction_bounds_what_a_batch_reads(spark):
    from aerograph.operators import vertices
    from tests.helpers import station, topic_rows
    store = GraphStore(spark, f"{work_dir(spark, 'test-bounded')}/graph")
    for i in range(6):
        ingest.write_station_batch(store, topic_rows(spark, [station(f"C{i % 2}", "IT", "L")], start_seq=i), i)
        ingest.compact_places(store, i, [(vertices.AQ_CITY, ingest.AQ_ROW)], every=2)
        assert len(store.unfolded(ingest.AQ, store.latest_snapshot(ingest.AQ))) <= 2
    assert sorted(r.city for r in ingest.aq_nodes(store).collect()) == ["C0", "C1"]


def test_resumed_ingest_equals_batch(spark, small, sf001):
    from aerograph.streaming.jobs import resumed_ingest_job
    assert same(resumed_ingest_job(spark, sf001, stop_after_s=2), graph.measurement_nodes(small[0]))
