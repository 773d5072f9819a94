"""Topic sources.

A topic is read either from Kafka or from its folder stand-in: Parquet files
with the same columns (seq, topic_partition, topic_offset, arrival_ts, value)
landed in a watched folder.  Both give a DataFrame with a binary ``value``
and an ordering value ``seq``, so every downstream step is source-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.schemas import TOPIC_RECORD


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest", fail_on_data_loss: bool = False,
                 min_partitions: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from the latest offset, tolerating lost offsets.

    Needs the Kafka connector on the classpath.  ``seq`` is derived from the
    delivery position so that "latest message wins" has a defined order.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.select(
        # Kafka offsets are per partition: combine (partition, offset) into a
        # sequence that orders deliveries inside a partition.
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value"))


def folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  latest_first: bool = False) -> DataFrame:
    """Read a topic's folder stand-in (or a landed table) as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch.  The schema is fixed, never inferred.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if latest_first:
        reader = reader.option("latestFirst", "true")
    folder, file_filter = watched_folder(spark, path)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(folder).select(*TOPIC_RECORD.fieldNames())


def watched_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single landed file is watched through
    its parent folder with a file-name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def folder_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic's folder stand-in whole, as a table."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def topic_stream(stream: DataFrame) -> DataFrame:
    """Raw delivered messages with their position and time, payload untouched."""
    return stream.select("seq", "topic_partition", "topic_offset", "arrival_ts", "value")
