"""Station and city ingest as Structured Streaming queries.

The per-batch logic is plain DataFrame code inside ``foreachBatch``:

* each micro-batch is persisted once and feeds every output;
* node rows are reduced to the latest per key inside the batch and written
  to the graph store under the batch id (a replayed batch is skipped);
* edges are derived from the stored nodes, by a query of its own for the station
  job, within the micro-batch for the others (see ``streaming.linking``).

Every query has its own checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerograph.functions.joins import stored_side
from aerograph.functions.partitions import even_parts, kept_batches, sized_batches
from aerograph.operators import cities, stations, vertices
from aerograph.sinks import files
from aerograph.sinks.graph import GraphStore, keyed_rows
from aerograph.streaming.linking import (IS_MEASUREMENT_OF, IS_MEASUREMENT_OF_ROW, LINK, REPRESENTS, REPRESENTS_ROW,
                                         link_measurements, link_nodes, relink_places, stored_keys)

AQ_ROW = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("seq", T.LongType())])
MEASUREMENT_ROW = T.StructType([
    T.StructField("parameter", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("lastUpdated", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType())])
CITY_ROW = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("population", T.DoubleType()), T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()), T.StructField("iso2", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()), T.StructField("seq", T.LongType())])
REJECT_ROW = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("value_text", T.StringType())])
ARCHIVE_ROW = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("city", T.StringType())])

AQ, MEASUREMENT, CITY = "AQCityInfo", "Measurement", "City"
STATION_REJECTS, ARCHIVE = "station_rejects", "archive"


# ---------------------------------------------------------------- reads of the store

def aq_nodes(store: GraphStore) -> DataFrame:
    """Current station-info nodes of the store."""
    return store.current_nodes(vertices.AQ_CITY, AQ_ROW)


def measurement_nodes(store: GraphStore) -> DataFrame:
    """Current measurement nodes of the store."""
    return store.current_nodes(vertices.MEASUREMENT, MEASUREMENT_ROW)


def city_nodes(store: GraphStore) -> DataFrame:
    """Current city nodes of the store."""
    return store.current_nodes(vertices.CITY, CITY_ROW)


def is_measurement_of(store: GraphStore) -> DataFrame:
    """Stored IS_MEASUREMENT_OF edges (created once, kept)."""
    return store.edge_rows(IS_MEASUREMENT_OF, IS_MEASUREMENT_OF_ROW.fieldNames(), IS_MEASUREMENT_OF_ROW)


def represents(store: GraphStore) -> DataFrame:
    """Current REPRESENTS edges."""
    return store.current_nodes(LINK, REPRESENTS_ROW).where(F.col("dst_city").isNotNull())


def retained_represents(store: GraphStore) -> DataFrame:
    """Every REPRESENTS edge ever created, even after its nodes changed."""
    return store.edge_rows(REPRESENTS, LINK.columns, REPRESENTS_ROW).where(F.col("dst_city").isNotNull())


def station_rejects(store: GraphStore) -> DataFrame:
    """Stored station message rejects."""
    return store.read_batches(STATION_REJECTS, REJECT_ROW)


def city_measurements(store: GraphStore) -> DataFrame:
    """Flagship path over the stored graph."""
    linked = stored_side(
        represents(store).select(F.col("src_city").alias("city"), "dst_city")
        .join(city_nodes(store).select(F.col("city").alias("dst_city"), "country", "population"), "dst_city"))
    return (measurement_nodes(store).join(linked, "city")
            .select("city", "country", "population", "parameter", "lastUpdated", "value", "unit"))


# ---------------------------------------------------------------- per-batch work

def write_station_nodes(store: GraphStore, batch: DataFrame, batch_id: int, archive: bool = False,
                        rejects: bool = True) -> None:
    """Nodes of one station micro-batch, and its archive records and rejects if wanted.

    The batch is parsed once and kept while its outputs are written.  Places are
    stored before their measurements.
    """
    parsed = stations.parse_for_graph(batch).persist()
    try:
        info = stations.info_of_parsed(parsed)
        if archive:
            store.write_batch(ARCHIVE, batch_id, files.archive_record(info), fmt="json")
        aq_rows = keyed_rows(vertices.with_keys(info, vertices.AQ_CITY.keys), vertices.AQ_CITY)
        m_rows = keyed_rows(vertices.with_keys(stations.readings_of_parsed(parsed), vertices.MEASUREMENT.keys),
                            vertices.MEASUREMENT)
        store.write_batch(AQ, batch_id, aq_rows.select(*AQ_ROW.fieldNames()))
        # Sorted by city inside each file, so row-group statistics let a lookup
        # of a few cities skip the rest of the stored measurements.
        store.write_batch(MEASUREMENT, batch_id,
                          m_rows.select(*MEASUREMENT_ROW.fieldNames()).sortWithinPartitions("city"))
        if rejects:
            store.write_batch(STATION_REJECTS, batch_id,
                              stations.rejects_of_parsed(parsed).select(*REJECT_ROW.fieldNames()))
    finally:
        parsed.unpersist()


def write_station_batch(store: GraphStore, batch: DataFrame, batch_id: int) -> None:
    """Nodes, rejects and measurement edges of one station micro-batch."""
    write_station_nodes(store, batch, batch_id)
    link_measurements(store, stored_keys(store, batch_id), batch_id)


def write_city_batch(store: GraphStore, batch: DataFrame, batch_id: int) -> None:
    """City nodes of one city micro-batch."""
    rows = keyed_rows(vertices.with_keys(cities.city_info(cities.parse_city_messages(batch)),
                                         vertices.CITY.keys), vertices.CITY)
    store.write_batch(CITY, batch_id, rows.select(*CITY_ROW.fieldNames()))


# Station-info and city labels are folded into a snapshot every this many
# micro-batches, so per-batch reads of them stay bounded.
COMPACT_EVERY = 50


def compact_places(store: GraphStore, batch_id: int, labels: list, every: int = COMPACT_EVERY) -> None:
    """Fold small per-place labels periodically.

    The measurement label is compacted by a separate scheduled job.
    """
    if every and batch_id > 0 and batch_id % every == 0:
        for spec, schema in labels:
            store.compact(spec, schema)


def station_node_writer(store: GraphStore):
    """``foreachBatch`` writer of the station job's nodes."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_station_nodes(store, even_parts(batch), batch_id, rejects=False)
        compact_places(store, batch_id, [(vertices.AQ_CITY, AQ_ROW)])
    return sized_batches(write)


def city_batch_writer(store: GraphStore):
    """``foreachBatch`` writer of the city job."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_city_batch(store, batch, batch_id)
        relink_places(store, stored_keys(store, batch_id), batch_id)
        compact_places(store, batch_id, [(vertices.CITY, CITY_ROW)])
    return sized_batches(write)


def fanout_batch_writer(store: GraphStore):
    """One writer for both topics: archive, three node tables, two edge tables."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_station_nodes(store, batch.where(F.col("topic") == "station").drop("topic"), batch_id, archive=True)
        write_city_batch(store, batch.where(F.col("topic") == "city").drop("topic"), batch_id)
        own = store.within(batch)
        link_nodes(own, stored_keys(own, batch_id), batch_id)
        compact_places(store, batch_id, [(vertices.AQ_CITY, AQ_ROW), (vertices.CITY, CITY_ROW), (LINK, REPRESENTS_ROW)])
    return kept_batches(write)


# ---------------------------------------------------------------- queries

def _start(writer, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).queryName(name).start()


def start_station_ingest(stream: DataFrame, store: GraphStore, archive_uri: str, checkpoints: str,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Station job: JSON archive (file sink), nodes and rejects, one checkpoint each.

    ``linking.start_linking`` adds the edges: beside these queries if they run
    on, after them if they only drain what is there.
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    archive = files.archive_stream(stations.station_info(stream), archive_uri, f"{checkpoints}/archive", trigger)
    store = store.for_writer("station")

    def write_rejects(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(STATION_REJECTS, batch_id, stations.station_message_rejects(batch).select(*REJECT_ROW.fieldNames()))

    rejects = _start(stream.writeStream.foreachBatch(write_rejects), f"{checkpoints}/rejects", trigger, f"station-rejects-{id(store)}")
    nodes = _start(stream.writeStream.foreachBatch(station_node_writer(store)), f"{checkpoints}/nodes", trigger,
                   f"station-nodes-{id(store)}")
    return [archive, rejects, nodes]


def start_city_ingest(stream: DataFrame, store: GraphStore, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """City job: city nodes and REPRESENTS edges, its own checkpoint."""
    trigger = trigger or {"processingTime": "10 seconds"}
    store = store.for_writer("city")
    return _start(stream.writeStream.foreachBatch(city_batch_writer(store)), checkpoint, trigger, f"city-graph-{id(store)}")


def start_fanout(station_stream: DataFrame, city_stream: DataFrame, store: GraphStore, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Both topics in one query: each topic is read once per micro-batch for
    all outputs, and a failure in any output stops the whole application."""
    both = (station_stream.withColumn("topic", F.lit("station"))
            .unionByName(city_stream.withColumn("topic", F.lit("city"))))
    trigger = trigger or {"processingTime": "10 seconds"}
    store = store.for_writer("fanout")
    return _start(both.writeStream.foreachBatch(fanout_batch_writer(store)), checkpoint, trigger, f"fanout-{id(store)}")


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; if one fails, stop the others and raise."""
    try:
        # A query that runs for ever must not hide the failure of another one.
        while any(q.isActive for q in queries) and all(q.exception() is None for q in queries):
            next(q for q in queries if q.isActive).awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
