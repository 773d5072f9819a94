"""Versioned table folders.

A job never deletes what is already at its output path.  Each run writes a
new version folder under the path and marks it complete; readers take the
newest complete version.  Replacing a table is therefore atomic for readers
(they never see a partial table), and a retried run only adds a version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def new_version_path(path: str) -> str:
    """A fresh, time-ordered version folder under ``path``."""
    seconds, nanos = divmod(time.time_ns(), 1_000_000_000)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds))
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{stamp}-{nanos:09d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, on any file system that Spark reads."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def latest_version(spark: SparkSession, path: str) -> str:
    """Newest version folder under ``path`` that holds a ``_SUCCESS`` marker."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        raise FileNotFoundError(path)
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(root)
         if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)),
        reverse=True)
    for name in names:
        candidate = f"{path.rstrip('/')}/{name}"
        marker_fs, marker = _fs(spark, f"{candidate}/_SUCCESS")
        if marker_fs.exists(marker):
            return candidate
    raise FileNotFoundError(f"no complete version under {path}")


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  **options: str) -> str:
    """Write ``df`` as a new version of the table at ``path``; return its folder."""
    target = new_version_path(path)
    writer = df.write.format(fmt).mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options: str) -> DataFrame:
    """Read the newest complete version of the table at ``path``."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_version(spark, path))
