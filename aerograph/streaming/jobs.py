"""Streaming jobs over landed topic tables.

Each job reads a landed topic table as a file stream, runs to the end of the
available data (``availableNow``; the same code runs on a processing-time
trigger in production), writes under a fresh folder in the shared checkpoint
folder and returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions.joins import stored_side
from aerograph.functions.latest import latest_per_key
from aerograph.functions.partitions import dealt_by_key, kept_batches, sized_batches
from aerograph.functions.payload import json_variant, payload_text, variant_kind
from aerograph.operators import cities as city_ops
from aerograph.operators import gazetteer, snapshots, stations, vertices
from aerograph.operators import geocode
from aerograph.operators.geocode import latest_stream_answers
from aerograph.plans import graph as graph_plan
from aerograph.plans.geocoding import (DEFAULT_RADIUS_KM, geocode_messages, latest_station_positions,
                                       station_city_mismatch)
from aerograph.plans.monitoring import hourly_exposure
from aerograph.plans.reports import station_registry
from aerograph.session import work_dir
from aerograph.sinks import files, topics
from aerograph.sinks.console import start_console
from aerograph.sinks.graph import GraphStore
from aerograph.sinks.property_graph import Target, export_nodes, export_relationships, read_relationships
from aerograph.sinks.tables import folder_exists, read_latest, write_version
from aerograph.sources import tables
from aerograph.sources.files import json_scan
from aerograph.sources.topics import folder_stream, topic_stream
from aerograph.sql import GRAPH, READING_INSTANT, READING_ROWS, with_ctes
from aerograph.streaming import ingest, linking, stateful

DRAIN = {"availableNow": True}


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return folder_stream(spark, tables.table_path(tables_dir, name), max_files)


def run_to_parquet(stream: DataFrame, root: str, trigger: dict | None = None) -> DataFrame:
    """Drain a stream into a Parquet file sink (exactly-once) and read it back."""
    q = (stream.writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or DRAIN)).start())
    ingest.await_all([q])
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/out")


# ---------------------------------------------------------------- sources

def topic_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw station messages with delivery position and time, payload untouched."""
    return run_to_parquet(topic_stream(_stream(spark, tables_dir, tables.STATION_MESSAGES)),
                          work_dir(spark, "topic-stream"))


def topic_json_kinds(stream: DataFrame) -> DataFrame:
    """JSON kind and sorted top-level keys of each message."""
    v = json_variant(payload_text("value"))
    keys = F.json_object_keys(payload_text("value"))
    with_v = stream.select("seq", v.alias("_v"), keys.alias("_k"))
    return with_v.select("seq", variant_kind(F.col("_v")).alias("kind"),
                         F.when(variant_kind(F.col("_v")) == "object", F.array_sort(F.array_distinct("_k"))).alias("top_keys"))


def topic_json_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station message's JSON kind and top-level keys."""
    return run_to_parquet(topic_json_kinds(_stream(spark, tables_dir, tables.STATION_MESSAGES)),
                          work_dir(spark, "topic-json"))


# ---------------------------------------------------------------- archive

def station_archive(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> str:
    """Drain the station topic into the JSON-lines archive; return the archive folder."""
    root = work_dir(spark, "station-archive")
    stream = _stream(spark, tables_dir, tables.STATION_MESSAGES)
    q = files.archive_stream(stations.station_info(stream), f"{root}/archive", f"{root}/checkpoint",
                             trigger or DRAIN)
    ingest.await_all([q])
    return f"{root}/archive"


def json_archive_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-info records appended to JSON-lines files, read back."""
    return files.read_archive(spark, station_archive(spark, tables_dir))


def triggered_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive written by a drain-everything trigger, read back."""
    return files.read_archive(spark, station_archive(spark, tables_dir, DRAIN))


def payload_lines_job(spark: SparkSession, tables_dir: str) -> str:
    """Land station payloads as JSON-lines text (one message per line)."""
    root = work_dir(spark, "payload-lines")
    msgs = tables.station_messages(spark, tables_dir)
    text = payload_text("value")
    msgs.where(text.isNotNull() & (F.length(text) > 0)).select(text.alias("value")).write.text(root)
    return root


def json_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A folder of JSON-lines payloads read with an inferred schema."""
    return json_scan(spark, payload_lines_job(spark, tables_dir))


def json_file_to_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of a JSON-lines folder (the archive) published to a topic folder."""
    archive = station_archive(spark, tables_dir)
    topic = work_dir(spark, "json-topic")
    lines = spark.read.text(archive)
    topics.publish_folder(topics.as_messages(lines, F.col("value")), topic)
    return topics.read_folder(spark, topic).select("value")


def json_folder_to_topic_stream(spark: SparkSession, folder: str, topic: str, checkpoint: str,
                                trigger: dict | None = None):
    """Watched-folder mode: each new JSON-lines file is published once, across restarts."""
    lines = spark.readStream.text(folder)
    return topics.publish_folder_stream(lines, F.col("value"), topic, checkpoint, trigger)


# ---------------------------------------------------------------- graph jobs

def station_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None,
                          max_files: int | None = None) -> GraphStore:
    """Drain the station topic through the station job; return the graph store."""
    root = root or work_dir(spark, "station-ingest")
    store = GraphStore(spark, f"{root}/graph")
    qs = ingest.start_station_ingest(_stream(spark, tables_dir, tables.STATION_MESSAGES, max_files), store,
                                     f"{root}/archive", f"{root}/checkpoints", DRAIN)
    ingest.await_all(qs)
    ingest.await_all([linking.start_linking(store, f"{root}/checkpoints/links", DRAIN)])
    return store


def station_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole station job; the Measurement node table read back."""
    return ingest.measurement_nodes(station_stream_ingest(spark, tables_dir))


def resumed_ingest_job(spark: SparkSession, tables_dir: str, stop_after_s: int = 3) -> DataFrame:
    """Station job stopped wherever it is after a few seconds and restarted from its
    checkpoints; the Measurement node table read back."""
    root = work_dir(spark, "resumed-ingest")
    store = GraphStore(spark, f"{root}/graph")
    stream = _stream(spark, tables_dir, tables.STATION_MESSAGES)
    queries = ingest.start_station_ingest(stream, store, f"{root}/archive", f"{root}/checkpoints", DRAIN)
    queries[-1].awaitTermination(stop_after_s)
    for query in queries:
        query.stop()
    return ingest.measurement_nodes(station_stream_ingest(spark, tables_dir, root))


def city_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole city job after the station job; the City node table read back."""
    root = work_dir(spark, "city-ingest")
    store = station_stream_ingest(spark, tables_dir, root)
    q = ingest.start_city_ingest(_stream(spark, tables_dir, tables.CITY_MESSAGES), store,
                                 f"{root}/checkpoints/city", DRAIN)
    ingest.await_all([q])
    return ingest.city_nodes(store)


def fanout(spark: SparkSession, tables_dir: str) -> GraphStore:
    """Drain both topics through the fan-out job; return the graph store."""
    root = work_dir(spark, "fanout")
    store = GraphStore(spark, f"{root}/graph")
    q = ingest.start_fanout(_stream(spark, tables_dir, tables.STATION_MESSAGES),
                            _stream(spark, tables_dir, tables.CITY_MESSAGES), store,
                            f"{root}/checkpoints/fanout", DRAIN)
    ingest.await_all([q])
    return store


def stream_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics in one application; the flagship path over the stored graph."""
    return ingest.city_measurements(fanout(spark, tables_dir))


def incremental_linking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """REPRESENTS edges maintained from both topics, after all messages."""
    return ingest.represents(fanout(spark, tables_dir))


def retained_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every REPRESENTS edge ever created, kept after nodes change."""
    return ingest.retained_represents(fanout(spark, tables_dir))


def vertex_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch node folders compacted into one current table per label."""
    root = work_dir(spark, "compaction")
    store = GraphStore(spark, f"{root}/graph")
    q = ingest.start_fanout(_stream(spark, tables_dir, tables.STATION_MESSAGES),
                            _stream(spark, tables_dir, tables.CITY_MESSAGES), store,
                            f"{root}/checkpoints/fanout", DRAIN)
    ingest.await_all([q])
    store.compact(vertices.AQ_CITY, ingest.AQ_ROW)
    store.compact(vertices.CITY, ingest.CITY_ROW)
    store.compact(vertices.MEASUREMENT, ingest.MEASUREMENT_ROW)
    return ingest.measurement_nodes(store)


def graph_sink(store: GraphStore, g: graph_plan.Graph, batch_id: int) -> None:
    """Write a whole graph as one batch of the store (skipped if already there).

    Edges are derived from the node rows as stored, so the source topics are
    not parsed again for them.
    """
    def with_order(df: DataFrame, schema) -> DataFrame:
        return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    store.write_batch(ingest.AQ, batch_id, with_order(g.aq_nodes, ingest.AQ_ROW))
    store.write_batch(ingest.MEASUREMENT, batch_id, with_order(g.measurement_nodes, ingest.MEASUREMENT_ROW))
    store.write_batch(ingest.CITY, batch_id, with_order(g.city_nodes, ingest.CITY_ROW))
    stored = graph_plan.Graph(ingest.aq_nodes(store), ingest.measurement_nodes(store), ingest.city_nodes(store))
    store.write_batch(ingest.IS_MEASUREMENT_OF, batch_id, stored.is_measurement_of)
    store.write_batch(ingest.REPRESENTS, batch_id, with_order(stored.represents, linking.REPRESENTS_ROW))


def graph_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five node and edge tables stored (the same batch written twice) and counted."""
    store = GraphStore(spark, f"{work_dir(spark, 'graph-sink')}/graph")
    g = graph_plan.build_graph(tables.station_messages(spark, tables_dir), tables.city_messages(spark, tables_dir))
    graph_sink(store, g, 0)
    graph_sink(store, g, 0)
    return store.counts({
        "AQCityInfo": ingest.aq_nodes(store), "Measurement": ingest.measurement_nodes(store),
        "City": ingest.city_nodes(store), "IS_MEASUREMENT_OF": ingest.is_measurement_of(store),
        "REPRESENTS": ingest.represents(store)})


#: Both relationship types: columns, then label and keys (edge column -> node property) of either end.
RELATIONSHIPS = {
    ingest.IS_MEASUREMENT_OF: ("city string, parameter string, lastUpdated string, dst_city string",
                               (ingest.MEASUREMENT, {"parameter": "parameter", "city": "city", "lastUpdated": "lastUpdated"}),
                               (ingest.AQ, {"dst_city": "city"})),
    ingest.REPRESENTS: ("src_city string, dst_city string", (ingest.AQ, {"src_city": "city"}), (ingest.CITY, {"dst_city": "city"})),
}


def export_graph(g: graph_plan.Graph, target: Target) -> None:
    """Send the three node tables, then both relationship types; a repeated export adds nothing."""
    export_nodes(g.aq_nodes, ingest.AQ, ["city"], target)
    export_nodes(g.measurement_nodes, ingest.MEASUREMENT, ["parameter", "city", "lastUpdated"], target)
    export_nodes(g.city_nodes, ingest.CITY, ["city"], target)
    for kind, edges in ((ingest.IS_MEASUREMENT_OF, g.is_measurement_of), (ingest.REPRESENTS, g.represents)):
        columns, *ends = RELATIONSHIPS[kind]
        export_relationships(edges.select(*[c.split()[0] for c in columns.split(", ")]), kind, *ends, target)


def exported_relationships(spark: SparkSession, target: Target) -> DataFrame:
    """Both relationship types read back from the target, with the labels and keys of their ends."""
    def one(kind: str) -> DataFrame:
        columns, source, end = RELATIONSHIPS[kind]
        rows = read_relationships(spark, columns, kind, source, end, target)
        value = lambda name: F.col(name) if name in rows.columns else F.lit(None).cast("string").alias(name)
        return rows.select(F.lit(kind).alias("rel_type"), F.lit(source[0]).alias("src_label"),
                           F.col("src_city" if "src_city" in rows.columns else "city").alias("src_city"), value("parameter"),
                           value("lastUpdated"), F.lit(end[0]).alias("dst_label"), "dst_city")

    return one(ingest.IS_MEASUREMENT_OF).unionByName(one(ingest.REPRESENTS))


def graph_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole graph exported to the configured graph database, else to a folder; its relationships read back.

    The settings ``spark.aerograph.graph.url``, ``.user`` and ``.password`` name the database.
    """
    root = work_dir(spark, "graph-export")
    stored = graph_batch_rebuild(tables.station_messages(spark, tables_dir), tables.city_messages(spark, tables_dir), f"{root}/tables")
    target = Target.configured(spark, f"{root}/graph")
    export_graph(stored, target)
    return exported_relationships(spark, target)


def station_hourly_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted exposure per country, pollutant and hour, from both topics read as streams."""
    averages = hourly_city_averages_stream_job(spark, tables_dir)
    store = fanout(spark, tables_dir)
    linked = stored_side(graph_plan.linked_cities(ingest.represents(store), ingest.city_nodes(store)))
    return hourly_exposure(averages, linked)


def graph_batch_rebuild(station_msgs: DataFrame, city_msgs: DataFrame, root: str) -> graph_plan.Graph:
    """Rebuild the whole graph in one batch run and return it as stored.

    Node tables are written first (each a new complete version); the two
    edge tables are then derived from the stored nodes, so the topics are
    not parsed again for the edges.  Station and city rejects are written
    beside them.
    """
    spark = station_msgs.sparkSession

    def store(name: str, df: DataFrame) -> DataFrame:
        write_version(df, f"{root}/{name}")
        return read_latest(spark, f"{root}/{name}")

    nodes = graph_plan.Graph(store("AQCityInfo", graph_plan.aq_city_nodes(station_msgs)),
                             store("Measurement", graph_plan.measurement_nodes(station_msgs)),
                             store("City", graph_plan.city_nodes(city_msgs)))
    stored = graph_plan.Graph(nodes.aq_nodes, nodes.measurement_nodes, nodes.city_nodes,
                              store("IS_MEASUREMENT_OF", nodes.is_measurement_of),
                              store("REPRESENTS", nodes.represents))
    write_version(stations.station_message_rejects(station_msgs), f"{root}/station_rejects")
    write_version(city_rejects(city_ops.parse_city_messages(city_msgs)), f"{root}/city_rejects")
    return stored


def graph_batch_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole graph rebuilt from both topics in one batch; flagship read back."""
    stored = graph_batch_rebuild(tables.station_messages(spark, tables_dir), tables.city_messages(spark, tables_dir),
                                 work_dir(spark, "graph-rebuild"))
    return graph_plan.city_measurements_from(stored)


def city_rejects(parsed_cities: DataFrame) -> DataFrame:
    """City messages that cannot become a node (no name after parsing)."""
    return parsed_cities.where(F.col("name").isNull()).select("seq", "arrival_ts", F.lit("no_city").alias("reason"))


def start_geocode_stream(stream: DataFrame, replies: DataFrame, store: GraphStore, checkpoint: str,
                         trigger: dict | None = None):
    """Geocode station messages as they stream in (stream rule).

    Each micro-batch looks up its distinct coordinate pairs once in the
    latest reply per pair and stores the geocoded messages under its batch id.
    The answers are worked out once, when the stream starts.
    """
    store = store.for_writer("geocode")
    answers = stored_side(latest_stream_answers(replies))

    def write(batch: DataFrame, batch_id: int) -> None:
        places = stations.station_places(batch)
        store.write_batch("geocoded", batch_id, geocode_messages(places, answers))

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def geocode_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station messages geocoded as they stream in, read back."""
    root = work_dir(spark, "geocode-stream")
    store = GraphStore(spark, f"{root}/store")
    ingest.await_all([start_geocode_stream(_stream(spark, tables_dir, tables.STATION_MESSAGES),
                                           tables.geocoder_replies(spark, tables_dir), store, f"{root}/checkpoint", DRAIN)])
    return store.read_batches("geocoded", "seq long, latitude double, longitude double, reported_city string, "
                                          "geocoded_city string")


def console_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-info rows printed to the console untruncated, also returned."""
    stream = stations.station_info(_stream(spark, tables_dir, tables.STATION_MESSAGES)).select("country", "location", "city")
    ingest.await_all([start_console(stream, f"{work_dir(spark, 'console')}/checkpoint", DRAIN)])
    return stations.station_info(tables.station_messages(spark, tables_dir)).select("country", "location", "city")


# ---------------------------------------------------------------- stateful views

def start_redelivery_dedup(stream: DataFrame, store: GraphStore, checkpoint: str,
                           trigger: dict | None = None):
    """Drop redeliveries as messages stream in.

    Each micro-batch reads the state of the batch before it (last arrivals by
    payload digest and hour, of the last hours only), flags its messages, and
    writes the kept messages and the new state under its batch id (a replayed
    batch is skipped).  Messages are expected in arrival order across
    micro-batches, as a topic delivers them.
    """
    store = store.for_writer("dedup")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = {b: folder for b, folder in store.committed_batches("dedup_state").items() if b < batch_id}
        earlier = store.spark.read.schema(stateful.DEDUP_STATE).parquet(before[max(before)]) if before else None
        store.write_batch("kept", batch_id, stateful.drop_redeliveries(batch, earlier))
        store.write_batch("dedup_state", batch_id, stateful.redelivery_state(batch, earlier))

    return (stream.writeStream.foreachBatch(kept_batches(write)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def redelivery_dedup_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station messages without byte-identical redeliveries within an hour."""
    root = work_dir(spark, "dedup")
    store = GraphStore(spark, f"{root}/store")
    q = start_redelivery_dedup(_stream(spark, tables_dir, tables.STATION_MESSAGES), store, f"{root}/checkpoint", DRAIN)
    ingest.await_all([q])
    return store.read_batches("kept", "seq long, arrival_ts timestamp, value binary")


def hourly_city_averages_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-city averages of the stations' latest values, late data cut off."""
    root = work_dir(spark, "hourly")
    store = GraphStore(spark, f"{root}/store")
    keys = ["city", "location", "parameter", "unit", "hour_start"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = latest_per_key(stateful.hourly_station_values(batch), keys, ["value", "arrival_ts", "seq", "pos"],
                              ["arrival_ts", "seq", "pos"])
        store.write_batch("station_hours", batch_id, rows)

    stream = _stream(spark, tables_dir, tables.STATION_MESSAGES)
    q = (stream.writeStream.foreachBatch(sized_batches(write)).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(**DRAIN).start())
    ingest.await_all([q])
    schema = ("city string, location string, parameter string, unit string, hour_start timestamp, "
              "value double, arrival_ts timestamp, seq long, pos int")
    stored = store.read_batches("station_hours", schema)
    latest = latest_per_key(dealt_by_key(stored, keys), keys, ["value"], ["arrival_ts", "seq", "pos"])
    return stateful.hourly_averages(latest)


def drain_keyed_aggregation(aggregated: DataFrame, keys: list[str], root: str,
                            trigger: dict | None = None) -> DataFrame:
    """Run a streaming aggregation in update mode and return its final rows.

    Each micro-batch's updated rows are stored under its batch id; the final
    table is the last update per key.  A batch replayed after a crash is not
    stored again but still runs, since Spark commits its state only then.
    """
    spark = aggregated.sparkSession
    store = GraphStore(spark, f"{root}/store", "aggregate")

    def write(batch: DataFrame, batch_id: int) -> None:
        if not store.write_batch("updates", batch_id, batch.withColumn("_batch", F.lit(batch_id).cast("long"))):
            batch.write.format("noop").mode("overwrite").save()

    q = (aggregated.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or DRAIN)).start())
    ingest.await_all([q])
    schema = aggregated.schema.add("_batch", "long")
    updates = store.read_batches("updates", schema)
    values = [c for c in aggregated.columns if c not in keys]
    return latest_per_key(dealt_by_key(updates, keys), keys, values, ["_batch"])


def station_registry_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station, kept by a streaming aggregation over the station topic."""
    places = stations.station_places(_stream(spark, tables_dir, tables.STATION_MESSAGES))
    return drain_keyed_aggregation(station_registry(places), ["location"], work_dir(spark, "registry")).select(
        "location", "city", "country", "latitude", "longitude", "first_seen", "last_seen", "n_messages")


def streamed_station_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid position (and reported city) per station, kept while streaming."""
    places = stations.station_places(_stream(spark, tables_dir, tables.STATION_MESSAGES))
    return drain_keyed_aggregation(latest_station_positions(places), ["location"], work_dir(spark, "positions"))


def station_nearest_city_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest city per station from streamed positions, with the reported city."""
    positions = streamed_station_positions(spark, tables_dir).withColumnRenamed("city", "city_reported")
    cities = gazetteer.typed_gazetteer(tables.gazetteer_lines(spark, tables_dir))
    return geocode.nearest_city(positions, "location", cities, DEFAULT_RADIUS_KM, carry=("city_reported",))


def station_nearest_city_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest gazetteer city to each station's latest valid position (streamed)."""
    return station_nearest_city_stream(spark, tables_dir).select(
        "location", "latitude", "longitude", "city", "city_id", "distance_km")


def station_city_mismatch_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose reported city disagrees with the nearest gazetteer city (streamed)."""
    return station_city_mismatch(station_nearest_city_stream(spark, tables_dir))


def station_latest_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and pollutant, the newest reading, kept by a streaming aggregation."""
    state = stateful.station_latest_state(_stream(spark, tables_dir, tables.STATION_MESSAGES))
    latest = drain_keyed_aggregation(state, ["location", "parameter"], work_dir(spark, "station-latest"))
    return latest.select("location", "parameter", "city", "reading_ts", "lastUpdated", "value", "unit")


# ---------------------------------------------------------------- publishing

def topic_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed gazetteer cities published as compact JSON messages; read back."""
    typed = gazetteer.typed_gazetteer(tables.gazetteer_lines(spark, tables_dir))
    topic = work_dir(spark, "city-topic")
    topics.publish_folder(topics.as_messages(typed, topics.row_json(typed)), topic)
    return topics.read_folder(spark, topic).select("value")


def gazetteer_publish(lines: DataFrame, topic: str, rejects_path: str) -> None:
    """Type every line, store rejects, publish every accepted city (repeats included)."""
    typed_all = gazetteer.typed_and_rejected(lines).persist()
    try:
        write_version(typed_all.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"), rejects_path)
        accepted = typed_all.where(F.col("reason").isNull())
        msgs = gazetteer.city_message_json(accepted)
        topics.publish_folder(topics.as_messages(msgs, F.col("value"), {"line_no": F.col("line_no")}), topic)
    finally:
        typed_all.unpersist()


def gazetteer_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole gazetteer job; the published messages read back with their line."""
    root = work_dir(spark, "gazetteer-publish")
    gazetteer_publish(tables.gazetteer_lines(spark, tables_dir), f"{root}/topic", f"{root}/rejects")
    back = topics.read_folder(spark, f"{root}/topic")
    return back.select(topics.header("line_no").cast("long").alias("line_no"), F.col("value").cast("string").alias("value"))


def publish_results(responses: DataFrame, topic: str) -> None:
    """Publish each result of successful responses, in one commit."""
    results = snapshots.snapshot_results(responses)
    topics.publish_folder(topics.as_messages(results, F.col("message"),
                                             {"fetch_id": F.col("fetch_id"), "pos": F.col("pos")}), topic)


def unpublished(responses: DataFrame, topic: str) -> DataFrame:
    """Responses without any result in the topic."""
    if not folder_exists(responses.sparkSession, topic):
        return responses
    known = topics.read_folder(responses.sparkSession, topic).select(topics.header("fetch_id").cast("long").alias("fetch_id"))
    return responses.join(known.distinct(), "fetch_id", "left_anti")


def snapshot_publish(responses: DataFrame, topic: str) -> DataFrame:
    """Publish each result of successful responses; return the failed fetches."""
    publish_results(responses, topic)
    return snapshots.poll_failures(responses)


def snapshot_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole poller job over landed responses, failed fetches stored; the station topic read back."""
    topic = work_dir(spark, "station-topic")
    failures = snapshot_publish(tables.api_responses(spark, tables_dir), topic)
    failures.write.parquet(work_dir(spark, "poll-failures"))
    back = topics.read_folder(spark, topic)
    return back.select(topics.header("fetch_id").cast("long").alias("fetch_id"),
                       topics.header("pos").cast("int").alias("pos"),
                       F.col("value").cast("string").alias("message"))


def snapshot_poller(spark: SparkSession, landing_folder: str, topic: str, store: GraphStore, checkpoint: str,
                    interval: str = "30 minutes", trigger: dict | None = None):
    """Live poller: landed responses are published on a processing-time trigger.

    The first micro-batch runs at start-up, later ones every ``interval``.
    Each batch publishes the results of its successful responses and stores
    its failed fetches (with reasons) under its batch id, so they can be
    counted and a replayed batch adds nothing twice.  A crash can fall between the
    two, so the first batch after a start leaves out fetches that the topic has.
    """
    schema = "fetch_id long, fetched_at timestamp, status int, content_type string, body string"
    stream = spark.readStream.schema(schema).parquet(landing_folder)
    store = store.for_writer("poller")
    begun = []  # batches of this run

    def write(batch: DataFrame, batch_id: int) -> None:
        if store.committed_batch("poll_failures", batch_id):
            return
        publish_results(batch if begun else unpublished(batch, topic), topic)
        begun.append(batch_id)
        store.write_batch("poll_failures", batch_id, snapshots.poll_failures(batch))

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": interval})).start())


# ---------------------------------------------------------------- reference SQL (DuckDB)


TOPIC_STREAM_SQL = "SELECT seq, topic_partition, topic_offset, arrival_ts, value FROM station_messages"

REDELIVERY_DEDUP_STREAM_SQL = """
SELECT seq, arrival_ts, value FROM (
  SELECT seq, arrival_ts, value,
         lag(arrival_ts) OVER (PARTITION BY value ORDER BY arrival_ts, seq) AS prev
  FROM station_messages WHERE value IS NOT NULL AND octet_length(value) > 0)
WHERE prev IS NULL OR arrival_ts - prev > INTERVAL 1 HOUR
UNION ALL
SELECT seq, arrival_ts, value FROM station_messages WHERE value IS NULL OR octet_length(value) = 0"""

_TIMED_READINGS = READING_ROWS + f""",
timed_readings AS (
  SELECT *, {READING_INSTANT.format(c='lastUpdated')} AS reading_ts FROM reading_rows
)"""

_STATION_HOURS = _TIMED_READINGS + """,
station_hours AS (
  SELECT city, location, parameter, unit, date_trunc('hour', reading_ts) AS hour_start, value
  FROM timed_readings
  WHERE city IS NOT NULL AND parameter IS NOT NULL AND unit IS NOT NULL AND location IS NOT NULL
    AND value IS NOT NULL AND value >= 0 AND reading_ts IS NOT NULL
    AND arrival_ts <= date_trunc('hour', reading_ts) + INTERVAL 4 HOUR
  QUALIFY row_number() OVER (PARTITION BY city, location, parameter, unit, date_trunc('hour', reading_ts)
                             ORDER BY arrival_ts DESC, seq DESC, pos DESC) = 1
)"""

HOURLY_CITY_AVERAGES_STREAM_SQL = with_ctes(_STATION_HOURS, """
SELECT city, parameter, unit, hour_start, count(*) AS n_stations, avg(value) AS mean_value
FROM station_hours GROUP BY city, parameter, unit, hour_start""")

STATION_HOURLY_EXPOSURE_SQL = with_ctes(GRAPH + _STATION_HOURS.removeprefix(READING_ROWS) + """,
city_hours AS (
  SELECT city, parameter, hour_start, avg(value) AS mean_value FROM station_hours WHERE unit = 'µg/m³' GROUP BY ALL
)""", """
SELECT c.country, parameter, hour_start, count(*) AS n_cities, sum(c.population) AS covered_population,
       sum(c.population * mean_value) / sum(c.population) AS exposure
FROM city_hours h JOIN represents r ON h.city = r.src_city JOIN city_nodes c ON c.city = r.dst_city
WHERE c.population > 0 GROUP BY c.country, parameter, hour_start""")

GRAPH_EXPORT_SQL = with_ctes(GRAPH, """
SELECT 'IS_MEASUREMENT_OF' AS rel_type, 'Measurement' AS src_label, m.city AS src_city, m.parameter, m.lastUpdated,
       'AQCityInfo' AS dst_label, a.city AS dst_city
FROM measurement_nodes m JOIN aq_nodes a ON m.city = a.city
UNION ALL
SELECT 'REPRESENTS', 'AQCityInfo', src_city, NULL, NULL, 'City', dst_city FROM represents""")

STATION_LATEST_STREAM_SQL = with_ctes(_TIMED_READINGS, """
SELECT location, parameter, city, reading_ts, lastUpdated, value, unit FROM timed_readings
WHERE location IS NOT NULL AND parameter IS NOT NULL AND reading_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location, parameter
                           ORDER BY reading_ts DESC, arrival_ts DESC, seq DESC, pos DESC) = 1""")
