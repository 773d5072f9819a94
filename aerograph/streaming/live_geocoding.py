"""Geocoding station messages with replies that keep arriving.

Messages and geocoder replies are two streams.  The store holds the newest reply to
each coordinate pair and, after every micro-batch, the messages that still wait for
one.  A pair without a reply is requested once; its messages go out as soon as a reply
arrives, or without a city when they have waited for too long.  Replies that a
job fetches itself land in a folder that its own reply stream reads, so they take
the same way as all others, and a restarted job doesn't lose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerograph.functions.partitions import sized_batches
from aerograph.operators import stations
from aerograph.operators.geocode import city_from_response
from aerograph.operators.vertices import NodeSpec
from aerograph.session import work_dir
from aerograph.sinks.graph import GraphStore, keyed_rows
from aerograph.sources import geocoder, tables
from aerograph.sources.topics import folder_stream, watched_folder
from aerograph.streaming.ingest import COMPACT_EVERY, await_all

REPLY = f"request_id long, {geocoder.REPLY_SCHEMA}"
GEOCODED = "seq long, latitude double, longitude double, reported_city string, geocoded_city string"
PAIR = "latitude double, longitude double"
WAITING = "seq long, latitude double, longitude double, reported_city string, since long"
ANSWER_ROW = T.StructType([
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()), T.StructField("city", T.StringType()),
    T.StructField("requested_at", T.LongType()), T.StructField("id", T.LongType())])
#: The newest reply to each coordinate pair, kept and compacted like a node table.
ANSWER = NodeSpec("answers", ("latitude", "longitude"), ("city",), ("requested_at", "id"), ("latitude", "longitude", "city"))


def geocode_events(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Messages with coordinates and replies in one layout, with the time of their micro-batch.

    A repeated micro-batch keeps its time, so the same messages have waited for too long.
    """
    zero = F.lit(0.0)  # makes -0.0 the same key as 0.0
    located = stations.station_places(messages).where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        (F.col("latitude") + zero).alias("latitude"), (F.col("longitude") + zero).alias("longitude"),
        F.lit(False).alias("is_reply"), F.col("seq").alias("id"), F.lit(0).cast("long").alias("requested_at"), "city")
    answers = city_from_response(replies).where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        (F.col("latitude") + zero).alias("latitude"), (F.col("longitude") + zero).alias("longitude"),
        F.lit(True).alias("is_reply"), F.coalesce("request_id", F.lit(-1)).alias("id"),
        F.coalesce(F.unix_micros("requested_at"), F.lit(-1)).alias("requested_at"), F.col("stream_city").alias("city"))
    return located.unionByName(answers).withColumn("at", F.unix_micros(F.current_timestamp()))


def clock(spark: SparkSession) -> DataFrame:
    """Events of neither kind, so that a running job looks at waiting times when nothing else arrives."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    none = lambda name, kind: F.lit(None).cast(kind).alias(name)
    return ticks.select(none("latitude", "double"), none("longitude", "double"), none("is_reply", "boolean"), none("id", "long"),
                        none("requested_at", "long"), none("city", "string"), F.unix_micros(F.current_timestamp()).alias("at"))


def with_answers(messages: DataFrame, answers: DataFrame, parts: int) -> DataFrame:
    """Messages with the newest reply to their coordinates, if there is one (``answered``).

    A pair's messages are spread over ``parts`` groups and its reply goes to each,
    so that one busy station doesn't end up in a single task.
    """
    spread = answers.select("latitude", "longitude", F.col("city").alias("geocoded_city"), F.lit(True).alias("answered"),
                            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return (messages.withColumn("part", F.pmod(F.hash("seq"), F.lit(parts))).join(spread, ["latitude", "longitude", "part"], "left")
            .drop("part").withColumn("answered", F.col("answered").isNotNull()))


def fetched_replies(store: GraphStore) -> DataFrame:
    """The stream of replies that a live geocoding job fetched into its store."""
    return store.spark.readStream.schema(REPLY).parquet(store.batch_pattern("fetched"))


def start_live_geocoding(messages: DataFrame, replies: DataFrame, store: GraphStore, checkpoint: str,
                         fetch: geocoder.Fetch | None = None, requests_per_second: float = 1.0, wait_s: float = 600.0,
                         parts: int = 8, trigger: dict | None = None) -> StreamingQuery:
    """Geocode streamed messages by the newest reply to their coordinates (stream rule).

    ``replies`` is a stream of the columns in ``REPLY``.  The store receives
    ``geocoded`` messages and the ``requests`` for pairs without a reply, each once.
    With ``fetch`` these are sent to the service, and the answers are used from the
    next micro-batch on.  Messages that waited ``wait_s`` go out with a NULL city; a
    job that only drains its input looks at waiting times when it finds new rows.
    """
    spark, store = store.spark, store.for_writer("live-geocode")
    if fetch is not None:
        replies = replies.unionByName(fetched_replies(store))
    trigger = trigger or {"processingTime": "10 seconds"}
    events = geocode_events(messages, replies)
    if "processingTime" in trigger:
        events = events.unionByName(clock(spark))

    def write(batch: DataFrame, batch_id: int) -> None:
        own = store.within(batch)
        batch = batch.persist()
        settled = None
        try:
            own.write_batch(ANSWER.label, batch_id, keyed_rows(batch.where("is_reply").select(*ANSWER_ROW.fieldNames()), ANSWER))
            waiting = batch.where("NOT is_reply").select(F.col("id").alias("seq"), "latitude", "longitude",
                                                         F.col("city").alias("reported_city"), F.col("at").alias("since"))
            if earlier := own.committed_batch("waiting", batch_id - 1):
                waiting = waiting.unionByName(own.spark.read.schema(WAITING).parquet(earlier))
            now = batch.agg(F.max("at")).first()[0]
            overdue = F.lit(False) if now is None else F.col("since") <= now - int(wait_s * 1_000_000)
            settled = (with_answers(waiting, own.current_nodes(ANSWER, ANSWER_ROW), parts)
                       .withColumn("done", F.col("answered") | overdue).persist())
            own.write_batch("geocoded", batch_id, settled.where("done").select(*[c.split()[0] for c in GEOCODED.split(", ")]))
            asked = own.read_batches("requests", PAIR)
            new = settled.where("NOT answered").select("latitude", "longitude").distinct()
            own.write_batch("requests", batch_id, new.join(asked, ["latitude", "longitude"], "left_anti"))
            own.write_batch("waiting", batch_id, settled.where("NOT done").select(*[c.split()[0] for c in WAITING.split(", ")]))
        finally:
            batch.unpersist()
            if settled is not None:
                settled.unpersist()
        if batch_id and batch_id % COMPACT_EVERY == 0:
            own.compact(ANSWER, ANSWER_ROW)
        if fetch is not None:
            pending = spark.read.schema(PAIR).parquet(store.committed_batch("requests", batch_id))
            answers = geocoder.request_rate_limited(pending, fetch, requests_per_second)
            store.write_batch("fetched", batch_id, geocoder.with_request_ids(answers, 0))

    return (events.writeStream.foreachBatch(sized_batches(write)).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def live_geocoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station messages whose coordinates have a reply, geocoded from two streams, read back."""
    root = work_dir(spark, "live-geocode")
    store = GraphStore(spark, f"{root}/store")
    folder, name = watched_folder(spark, tables.table_path(tables_dir, tables.GEOCODER_REPLIES))
    replies = spark.readStream.schema(REPLY).option("pathGlobFilter", name or "*.parquet").parquet(folder)
    messages = folder_stream(spark, tables.table_path(tables_dir, tables.STATION_MESSAGES))
    await_all([start_live_geocoding(messages, replies, store, f"{root}/checkpoint", trigger={"availableNow": True})])
    return store.read_batches("geocoded", GEOCODED)
