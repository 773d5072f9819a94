"""Session settings and the shared work folder.

Jobs that must write before they can read back (streams, sinks, lineage cuts)
put their files under the cluster's shared ``spark.checkpoint.dir``.  The
setting is read from the session; a folder is only created when it is unset
and Spark runs in local mode (tests, notebooks).
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs on a cluster: adaptive execution re-plans joins
# from runtime sizes (broadcast only when the materialised side is small) and
# splits skewed shuffle partitions; timestamps are UTC throughout.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Shuffle partitions are sized at run time towards this many bytes each.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Streaming state (de-duplication, latest readings) kept off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "aerograph", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a folder is made only in local mode; on a cluster a
    machine-local folder would be lost with its executor, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running jobs")
        root = tempfile.mkdtemp(prefix="aerograph-")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/aerograph/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
