"""Shuffles that follow the size of their input."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from aerograph.functions import partitions
from aerograph.functions.partitions import PARTITIONS, PER_SCAN, dealt_by_key, kept_batches, sized_batches
from aerograph.sources.topics import folder_stream


def test_micro_batches_and_stored_rows_get_partitions_by_size(spark):
    before, seen = spark.conf.get(PARTITIONS), []
    session_parts = int(before)
    large, small = spark.range(100, numPartitions=session_parts * 3), spark.range(100, numPartitions=1)
    write = sized_batches(lambda batch, _: seen.append(int(spark.conf.get(PARTITIONS))))
    write(large, 0)
    write(small, 1)
    assert seen == [PER_SCAN * session_parts * 3, max(session_parts, PER_SCAN)]
    assert spark.conf.get(PARTITIONS) == before
    assert dealt_by_key(large, ["id"]).rdd.getNumPartitions() == PER_SCAN * session_parts * 3
    assert dealt_by_key(small, ["id"]).rdd.getNumPartitions() == 1


def test_a_large_row_group_is_kept_in_even_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "PART", "64k")
    rng, start = random.Random(1), dt.datetime(2026, 3, 1)
    rows = [(i, 0, i, start + dt.timedelta(hours=i) if i % 50 else None, bytearray(rng.randbytes(20_000))) for i in range(600)]
    schema = "seq long, topic_partition int, topic_offset long, arrival_ts timestamp, value binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/topic")
    parts, seen = [], []

    def write(batch, batch_id):
        parts.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())
        seen.extend((r.seq, r.arrival_ts, r.value) for r in batch.select("seq", "arrival_ts", "value").collect())

    (folder_stream(spark, f"{tmp_path}/topic").writeStream.foreachBatch(kept_batches(write))
     .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert sorted(seen, key=lambda r: r[0]) == [(r[0], r[3], r[4]) for r in rows]
    assert len(parts) > 2 and max(parts) < len(rows) / 2
