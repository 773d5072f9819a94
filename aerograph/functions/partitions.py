"""Shuffle partitions that follow the size of the input.

Spark joins small shuffle partitions at run time but never makes more than the
session names, so with a fixed number each task's share grows with the input.
Scans are cut by size; here shuffles follow them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITIONS, ADAPTIVE = "spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"
PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
RESIZE_KEPT = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
PER_SCAN = 4  # shuffle partitions for each partition of the scan
PART = "8m"  # compressed; messages take several times this once they are read


def sized_batches(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer whose shuffles follow the size of each micro-batch.

    The settings hold for the query's own session, while it writes the batch.
    """
    def sized(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = {name: conf.get(name) for name in (PARTITIONS, ADAPTIVE, PART_SIZE, RESIZE_KEPT)}
        conf.set(PARTITIONS, str(max(int(before[PARTITIONS]), PER_SCAN * batch.rdd.getNumPartitions())))
        conf.set(ADAPTIVE, "true")
        conf.set(PART_SIZE, PART)
        conf.set(RESIZE_KEPT, "true")  # or kept rows would not be cut to that size
        try:
            write(batch, batch_id)
        finally:
            for name, value in before.items():
                conf.set(name, value)

    return sized


def even_parts(messages: DataFrame) -> DataFrame:
    """A micro-batch's messages in parts of even size, for writers made by :func:`sized_batches`.

    A scan can't cut a Parquet row group, so what one task keeps of a large one
    would grow with it.  Messages of one hour stay together as far as their size
    allows, so that repeated readings still meet before the next shuffle.
    """
    return messages.withColumn("_hour", F.date_trunc("hour", "arrival_ts")).hint("rebalance", "_hour").drop("_hour")


def kept_batches(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Like :func:`sized_batches`, for a writer that reads its micro-batch of messages more than once.

    The messages are read from their source once and kept in even parts, which the
    writer's shuffles then follow.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        parts = even_parts(batch).persist()
        try:
            sized_batches(write)(parts, batch_id)
        finally:
            parts.unpersist()

    return sized_batches(keep)


def dealt_by_key(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows, a few per key at most, dealt out by ``keys`` if they are too many for the session's partitions."""
    parts = PER_SCAN * stored.rdd.getNumPartitions()
    return stored.repartition(parts, *keys) if parts > int(stored.sparkSession.conf.get(PARTITIONS)) else stored
