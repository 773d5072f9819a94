"""Messages that tell when pollution at a station becomes high and when that ends.

Between micro-batches only the last reading of each station and pollutant is
kept.  Whether an alert is open follows from it alone: it was above the limit, and
not too long ago.  So a batch is one ordered pass over its readings, which Spark
sorts and spills, and needs no state in Python.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerograph.functions.instants import reading_instant
from aerograph.functions.joins import stored_side
from aerograph.functions.plan import evaluate_once
from aerograph.operators import stations
from aerograph.plans.readings import MASS_UNIT
from aerograph.session import work_dir
from aerograph.sinks import topics
from aerograph.sinks.graph import GraphStore
from aerograph.sources import tables
from aerograph.sources.topics import folder_stream
from aerograph.streaming.ingest import await_all

ALERT_LIMITS = {"pm25": 50.0, "pm10": 120.0, "no2": 60.0, "o3": 120.0, "so2": 125.0}  # µg/m³
SILENCE_HOURS = 24  # after which an open alert expires
LAST = "location string, parameter string, reading_ts timestamp, value double, arrival_ts timestamp, expired boolean"
ALERT = "location string, parameter string, kind string, reading_ts timestamp, value double, sent_at timestamp"
MESSAGE = "key binary, value binary, headers array<struct<key:string,value:binary>>"
MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _limit(parameter: str) -> Column:
    """The pollutant's limit, or NULL if it has none."""
    return F.create_map(*[F.lit(x) for x in chain(*ALERT_LIMITS.items())])[F.col(parameter)]


def _silent_at(arrival: str) -> Column:
    """When a reading that arrived at ``arrival`` has been the last for too long."""
    return F.col(arrival) + F.make_dt_interval(hours=F.lit(SILENCE_HOURS))


def limited_readings(messages: DataFrame) -> DataFrame:
    """Readings that can raise or clear an alert: each instant once, as first delivered.

    Copies are dropped within each task, so a station that repeats itself very
    often leaves no more rows than it has reading times.
    """
    rows = stations.explode_readings(messages).where(
        F.col("location").isNotNull() & (F.col("unit") == MASS_UNIT) & (F.col("value") >= 0) & _limit("parameter").isNotNull())
    timed = evaluate_once(rows.select("location", "parameter", "value", "arrival_ts", "seq", "pos",
                                      reading_instant("lastUpdated").alias("reading_ts"))).where("reading_ts <= arrival_ts")
    first = F.struct("arrival_ts", "seq", "pos")
    return (timed.groupBy("location", "parameter", "reading_ts")
            .agg(F.min_by("value", first).alias("value"), F.min(first).alias("first"))
            .select("location", "parameter", "reading_ts", "value", "first.*"))


def judged_readings(readings: DataFrame, last: DataFrame, clock: str | None) -> DataFrame:
    """Each reading newer than all before it, with the alert ``kind`` it sends, if any.

    ``last`` holds each series' last reading of earlier batches and ``clock`` is the
    arrival time of the newest message.  ``expires`` tells that an alert ends
    because nothing followed the reading in time, and ``newest`` that it is the last.
    """
    series = Window.partitionBy("location", "parameter").orderBy("fresh", "arrival_ts", "seq", "pos")
    rows = readings.withColumns({"fresh": F.lit(True), "expired": F.lit(False)}).unionByName(
        last.withColumn("fresh", F.lit(False)), allowMissingColumns=True)
    newest_before = F.max("reading_ts").over(series.rowsBetween(Window.unboundedPreceding, -1))
    taken = rows.withColumn("_before", newest_before).where("_before IS NULL OR reading_ts > _before")
    taken = taken.withColumn("above", F.col("value") > _limit("parameter"))
    was = F.lag(F.struct("above", "expired", "arrival_ts")).over(series)
    following = F.lead("arrival_ts").over(series)
    taken = taken.select("*", was.alias("was"), following.alias("following"))
    was_open = F.coalesce(F.col("was.above") & ~F.col("was.expired") & (F.col("arrival_ts") <= _silent_at("was.arrival_ts")), F.lit(False))
    kind = F.when(F.col("fresh") & F.col("above") & ~was_open, "raised").when(F.col("fresh") & ~F.col("above") & was_open, "cleared")
    silent = F.coalesce(F.coalesce("following", F.lit(clock).cast("timestamp")) > _silent_at("arrival_ts"), F.lit(False))
    return taken.select("location", "parameter", "reading_ts", "value", "arrival_ts", "expired", kind.alias("kind"),
                        (F.col("above") & ~F.col("expired") & silent).alias("expires"), F.col("following").isNull().alias("newest"))


def alerts_of(judged: DataFrame) -> DataFrame:
    """The alert messages of judged readings: one for its value, one for the silence after it."""
    own = judged.where("kind IS NOT NULL").withColumn("sent_at", F.col("arrival_ts"))
    ended = judged.where("expires").withColumns({"kind": F.lit("expired"), "sent_at": _silent_at("arrival_ts")})
    columns = ["location", "parameter", "kind", "reading_ts", "value", "sent_at"]
    return own.select(columns).unionByName(ended.select(columns))


def start_pollution_alerts(messages: DataFrame, store: GraphStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish alerts of a station stream to the ``alerts`` topic folder of ``store``.

    A batch's alerts and last readings are stored under its id: when it runs again
    after a crash, it finds the same readings before it and sends no alert twice.
    Messages are expected in arrival order across micro-batches, as a topic delivers them.
    """
    store = store.for_writer("alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = store.committed_batch("last_readings", batch_id - 1)
        last = store.spark.read.schema(LAST).parquet(before) if before else store.spark.createDataFrame([], LAST)
        clock = batch.agg(F.max("arrival_ts").cast("string")).first()[0]
        judged = stored_side(judged_readings(limited_readings(batch), last, clock))
        body = topics.row_json(alerts_of(judged), MICROS)
        store.write_batch("alerts", batch_id, topics.as_messages(alerts_of(judged), body))
        kept = judged.where("newest").withColumn("expired", F.col("expired") | F.col("expires"))
        store.write_batch("last_readings", batch_id, kept.drop("kind", "expires", "newest"))

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def published_alerts(store: GraphStore) -> DataFrame:
    """All alerts published so far."""
    text = F.col("value").cast("string")
    return store.read_batches("alerts", MESSAGE).select(F.from_json(text, ALERT, MICROS).alias("alert")).select("alert.*")


def pollution_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the whole station topic, published while it streams and read back."""
    root = work_dir(spark, "alerts")
    store = GraphStore(spark, f"{root}/store")
    messages = folder_stream(spark, tables.table_path(tables_dir, tables.STATION_MESSAGES))
    await_all([start_pollution_alerts(messages, store, f"{root}/checkpoint", {"availableNow": True})])
    return published_alerts(store)
