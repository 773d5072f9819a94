"""Graph store: node and edge tables as Parquet folders, replay-safe.

Layout under the store root (a shared folder or object-store URI)::

    <element>/writer=<w>/batch=<id>/attempt=<uuid>/   rows of micro-batch <id> of query <w>
    <element>/snapshot/version=<...>/                 whole-table versions (compaction,
                                                      edges recomputed from nodes)

Micro-batch ids are per streaming query, so each query writes under its own
``writer`` name.  A query writes each element once per batch: if a committed
attempt (one holding ``_SUCCESS``) already exists for its id, the write is
skipped, so replaying a batch after a restart changes nothing and nothing is
ever deleted.  Readers take one committed attempt per batch, so a crashed
half-written attempt is never read.  Node rows keep their ordering columns
(arrival_ts, seq, pos), so the current node table is the latest row per key
over the newest snapshot plus the batch folders it has not folded in.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerograph.functions.latest import latest_per_key
from aerograph.functions.partitions import dealt_by_key
from aerograph.operators.vertices import NodeSpec
from aerograph.sinks.tables import VERSION_PREFIX, folder_exists, new_version_path

_BATCH = re.compile(r"/writer=([^/]+)/batch=(\d+)")
MANIFEST = "_folded"


class GraphStore:
    """Node and edge tables of one graph under a root folder (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str, writer: str = "main"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.writer = writer

    def for_writer(self, writer: str) -> "GraphStore":
        """The same store, written to by another query."""
        return GraphStore(self.spark, self.root, writer)

    def within(self, batch: DataFrame) -> "GraphStore":
        """The same store, read and written with the settings of a micro-batch's session."""
        return GraphStore(batch.sparkSession, self.root, self.writer)

    # -- file system helpers (driver-side metadata calls only)
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _glob(self, pattern: str) -> list[str]:
        fs, p = self._fs(pattern)
        found = fs.globStatus(p)
        return sorted(str(st.getPath().toString()) for st in (found or []))

    # -- per-batch writes
    def batch_pattern(self, element: str) -> str:
        """Glob of all batch folders of ``element``, those of later batches included."""
        return f"{self.root}/{element}/writer=*/batch=*/attempt=*"

    def committed(self, element: str, after: dict[str, int] | None = None) -> dict[tuple[str, int], str]:
        """(writer, batch id) -> folder of its first committed attempt, all writers.

        With ``after``, a writer's batches up to the one named there are not looked into.
        """
        patterns = [self.batch_pattern(element)]
        if after:
            batches = [(_BATCH.search(f), f) for f in self._glob(f"{self.root}/{element}/writer=*/batch=*")]
            patterns = [f"{f}/attempt=*" for m, f in batches if int(m.group(2)) > after.get(m.group(1), -1)]
        chosen: dict[tuple[str, int], str] = {}
        for pattern in patterns:
            for marker in self._glob(f"{pattern}/_SUCCESS"):
                m = _BATCH.search(marker)
                chosen.setdefault((m.group(1), int(m.group(2))), marker.rsplit("/", 1)[0])
        return chosen

    def committed_batch(self, element: str, batch_id: int) -> str | None:
        """Folder of one committed batch of this store's writer, if it is there."""
        found = self._glob(f"{self.root}/{element}/writer={self.writer}/batch={batch_id:012d}/attempt=*/_SUCCESS")
        return found[0].rsplit("/", 1)[0] if found else None

    def has_batches(self, element: str) -> bool:
        """Whether any writer has begun to write ``element``."""
        return bool(self._glob(f"{self.root}/{element}/writer=*"))

    def committed_batches(self, element: str) -> dict[int, str]:
        """batch id -> committed folder, for this store's writer."""
        return {b: f for (w, b), f in self.committed(element).items() if w == self.writer}

    def write_batch(self, element: str, batch_id: int, rows: DataFrame, fmt: str = "parquet") -> bool:
        """Write ``rows`` as batch ``batch_id`` of ``element`` unless already committed."""
        if self.committed_batch(element, batch_id):
            return False
        target = (f"{self.root}/{element}/writer={self.writer}/batch={batch_id:012d}/"
                  f"attempt={uuid.uuid4().hex}")
        rows.write.mode("errorifexists").format(fmt).save(target)
        return True

    def _read(self, paths: list[str], schema: StructType, fmt: str = "parquet") -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(fmt).load(paths)

    def read_batches(self, element: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
        """All committed batch rows of ``element`` (every writer)."""
        return self._read([f for _, f in sorted(self.committed(element).items())], schema, fmt)

    # -- whole-table versions
    def write_snapshot(self, element: str, rows: DataFrame, folded: dict[str, int] | None = None) -> str:
        """Write a new complete version of ``element``; ``folded`` names the last
        batch of each writer that it contains (recorded next to it)."""
        target = new_version_path(f"{self.root}/{element}/snapshot")
        if folded:
            self.spark.createDataFrame(list(folded.items()), "writer string, batch long") \
                .coalesce(1).write.mode("errorifexists").json(f"{target}.{MANIFEST}")
        rows.write.mode("errorifexists").parquet(target)
        return target

    def latest_snapshot(self, element: str) -> str | None:
        """Folder of the newest complete snapshot version, if any."""
        markers = [m for m in self._glob(f"{self.root}/{element}/snapshot/{VERSION_PREFIX}*/_SUCCESS")
                   if MANIFEST not in m]
        return markers[-1].rsplit("/", 1)[0] if markers else None

    def _folded(self, snapshot: str | None) -> dict[str, int]:
        """Last batch of each writer that a snapshot contains: one row per writer."""
        if snapshot is None or not folder_exists(self.spark, f"{snapshot}.{MANIFEST}"):
            return {}
        rows = self.spark.read.schema("writer string, batch long").json(f"{snapshot}.{MANIFEST}").collect()
        return {r.writer: r.batch for r in rows}

    def unfolded(self, element: str, snapshot: str | None) -> dict[tuple[str, int], str]:
        """Committed batches that came after ``snapshot``.  A writer commits its batches in order."""
        return self.committed(element, self._folded(snapshot))

    # -- node tables
    def node_rows(self, spec: NodeSpec, schema: StructType | str) -> DataFrame:
        """Stored rows of a label that can still win: snapshot + unfolded batches."""
        snap = self.latest_snapshot(spec.label)
        new = [f for _, f in sorted(self.unfolded(spec.label, snap).items())]
        return self._read(([snap] if snap else []) + new, schema)

    def current_nodes(self, spec: NodeSpec, schema: StructType, with_order: bool = False) -> DataFrame:
        """Current node table: the latest stored row per key."""
        cols = list(spec.columns) + (list(spec.order) if with_order else [])
        latest = latest_per_key(dealt_by_key(self.node_rows(spec, schema), spec.keys), spec.keys,
                                [c for c in schema.fieldNames() if c not in spec.keys], spec.order)
        return latest.select(*cols)

    def compact(self, spec: NodeSpec, schema: StructType) -> str:
        """Fold the batches committed since the last snapshot of a label into a new one.

        Readers switch to the new version only once it is complete; batches
        committed meanwhile are not in its manifest and are still read.
        """
        snap = self.latest_snapshot(spec.label)
        new = self.unfolded(spec.label, snap)
        folded = self._folded(snap)
        for writer, batch in new:
            folded[writer] = max(batch, folded.get(writer, -1))
        rows = self._read(([snap] if snap else []) + sorted(new.values()), schema)
        current = latest_per_key(dealt_by_key(rows, spec.keys), spec.keys, [c for c in schema.fieldNames() if c not in spec.keys],
                                 spec.order)
        return self.write_snapshot(spec.label, current.select(*schema.fieldNames()), folded)

    def edge_rows(self, element: str, endpoints: Sequence[str], schema: StructType) -> DataFrame:
        """Appended edges (each created once, kept forever), distinct."""
        rows = self.read_batches(element, schema)
        snap = self.latest_snapshot(element)
        if snap is not None:
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(snap))
        return dealt_by_key(rows.select(*endpoints), endpoints).distinct()

    def counts(self, elements: dict[str, DataFrame]) -> DataFrame:
        """(element_name, n_rows) for each given element table."""
        rows = [(name, df.count()) for name, df in elements.items()]
        return self.spark.createDataFrame(rows, "element_name string, n_rows bigint")


def keyed_rows(rows: DataFrame, spec: NodeSpec) -> DataFrame:
    """Rows of one batch reduced to the latest per key, ordering kept."""
    values = list(spec.values) + list(spec.order)
    return latest_per_key(rows, spec.keys, values, spec.order)
