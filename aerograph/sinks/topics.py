"""Publishing messages to a topic: Kafka, or a folder stand-in.

A message is an unkeyed UTF-8 JSON ``value``; optional headers carry where
it came from (for example a line number or a fetch id).  The folder stand-in
holds Parquet files with the topic columns, so a folder can be read back
with the topic sources, as a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.sinks.tables import folder_exists

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])


def as_messages(df: DataFrame, value: Column, headers: dict[str, Column] | None = None) -> DataFrame:
    """Rows as (key NULL, value bytes, headers)."""
    hdrs = F.array(*[F.struct(F.lit(k).alias("key"), F.encode(v.cast("string"), "UTF-8").alias("value"))
                     for k, v in (headers or {}).items()]).cast(T.ArrayType(HEADER))
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.encode(value, "UTF-8").alias("value"), hdrs.alias("headers"))


def row_json(df: DataFrame, options: dict[str, str] | None = None) -> Column:
    """Every column of the row as one compact JSON object, NULL as null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false", **(options or {})})


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Batch publish to Kafka (needs the Kafka connector on the classpath)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).option("includeHeaders", "true").save())


def publish_folder(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic's folder stand-in.

    Each task's messages form one partition of the stand-in; offsets rise
    inside it, also over later appends, and the arrival time is the publish
    time.  One job at a time publishes to a folder.
    """
    spark, last = messages.sparkSession, None
    if folder_exists(spark, folder):
        last = read_folder(spark, folder).agg(F.max("seq")).first()[0]
    number = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
    stamped = messages.select(
        number.alias("seq"),
        F.spark_partition_id().alias("topic_partition"),
        number.alias("topic_offset"),
        F.current_timestamp().alias("arrival_ts"),
        "key", "value", "headers")
    stamped.write.mode("append").parquet(folder)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A topic's folder stand-in read whole, as a table."""
    return spark.read.parquet(folder)


def header(name: str) -> Column:
    """Text of a message header by name."""
    return F.filter("headers", lambda h: h["key"] == F.lit(name))[0]["value"].cast("string")


def publish_folder_stream(stream: DataFrame, value: Column, folder: str, checkpoint: str,
                          trigger: dict | None = None):
    """Continuously publish a stream's rows to a topic folder stand-in."""
    msgs = stream.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"),
                         F.current_timestamp().alias("arrival_ts"))
    return (msgs.writeStream.format("parquet").option("path", folder)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())
