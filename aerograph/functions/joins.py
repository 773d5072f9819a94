"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerograph.session import work_dir


def stored_side(df: DataFrame) -> DataFrame:
    """Write one side of a join to the shared folder and read it back.

    Its lineage - usually a scan and aggregation of a topic - then runs once and
    survives a lost executor, and Spark knows the side's size in bytes when it
    plans the join: it broadcasts the side only below its own threshold.
    """
    path = work_dir(df.sparkSession, "join-side")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
