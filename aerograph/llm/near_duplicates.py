"""Near-duplicate documents by MinHash sketches, banding and exact verification.

1. Every document becomes the set of its word shingles and a *fast similarity
   sketch*: in each round every shingle falls into a hashed bin, and a bin keeps
   the smallest value of the first round that reaches it.  The last rounds aim at
   one bin each, so every coordinate is filled, however short the text.
2. Documents with equal sets are folded into one.  Bands of coordinates bring
   the others together; their sketches link likely pairs into families.
3. Each family's full sets are compared exactly.  A family too large for one
   task is cut into blocks, and every pair of blocks is compared.

Nothing is capped: a shared band of any size is read as a stream, and a family
of any size is compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerograph.llm.arrays import chunks, mix, shingle_sets, text_of
from aerograph.llm.components import connected_components, search
from aerograph.llm.store import written

COORDINATES = 128
ROWS_PER_BAND = 4  # 32 bands: a pair at similarity 0.8 shares none with a chance of 5e-8
LIKELY = 72  # equal coordinates of 128; a pair at 0.8 has fewer with a chance of 1e-8
GROUP_ROWS = 4096  # sketches of one band held at a time
BLOCK_SHINGLES = 1_000_000  # shingles of a family compared in one task

SKETCH = ("id long, n_shingles long, digest binary, sketch binary, bands array<long>")


def similarity_sketch(shingles: np.ndarray, bounds: np.ndarray, t: int = COORDINATES) -> np.ndarray:
    """One row of ``t`` coordinates per non-empty set; equal coordinates estimate the Jaccard similarity."""
    sizes = np.diff(bounds)
    rows = int((sizes > 0).sum())
    row = np.repeat(np.arange(rows), sizes[sizes > 0])
    sketch = np.zeros(rows * t, np.uint64)
    empty = np.ones(rows * t, bool)
    for turn in range(2 * t):
        if not row.size:
            break
        value = mix(shingles + np.uint64((turn + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        cell = row * t + ((value % np.uint64(t)).astype(np.int64) if turn < t else turn - t)
        lowest = np.full(rows * t, np.iinfo(np.uint64).max)
        np.minimum.at(lowest, cell, value)
        new = empty & (lowest < np.iinfo(np.uint64).max)
        sketch[new] = lowest[new]
        empty &= ~new
        todo = empty.reshape(rows, t).any(axis=1)[row]
        row, shingles = row[todo], shingles[todo]
    return sketch.reshape(rows, t)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Set size, set digest, sketch (low bytes) and band keys of every document."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in chunks(batches):
            shingles, bounds = shingle_sets(*text_of(batch["text"]), width)
            sketch = similarity_sketch(shingles, bounds)
            band = sketch.reshape(len(sketch), -1, ROWS_PER_BAND)
            keys = np.zeros(band.shape[:2], np.uint64) + np.arange(band.shape[1], dtype=np.uint64)
            for j in range(ROWS_PER_BAND):
                keys = mix(keys + band[:, :, j])
            full = np.flatnonzero(np.diff(bounds) > 0)
            low, digests, marks, bands = sketch.astype(np.uint8), [None] * len(batch), [None] * len(batch), [None] * len(batch)
            for k, i in enumerate(full.tolist()):
                digests[i] = hashlib.blake2b(shingles[bounds[i]:bounds[i + 1]].tobytes(), digest_size=16).digest()
                marks[i], bands[i] = low[k].tobytes(), keys[k].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(bounds)), pa.array(digests, pa.binary()), pa.array(marks, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "sketch", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(sketches, SKETCH)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, bool]]:
    """Runs of equal ``keys`` of sorted batches, several whole ones at a time, and whether more of the last follows.

    A run longer than ``GROUP_ROWS`` comes in pieces, the first of that size at least.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        table = pa.Table.from_batches(held).combine_chunks()
        change = np.zeros(len(table), bool)
        for key in keys:
            value = table[key].to_numpy()
            change[1:] |= value[1:] != value[:-1]
        last = int(np.flatnonzero(change)[-1]) if change.any() else 0
        if last:
            yield table.slice(0, last), False
            table = table.slice(last)
        if len(table) >= GROUP_ROWS:
            yield table, True
            table = table.slice(0, 0)
        held = table.to_batches()
    if held:
        yield pa.Table.from_batches(held), False


def likely_links(members: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join the documents of each band with similar sketches.

    ``members(band, id, sketch)`` is dealt out and sorted by band.  What exceeds
    ``GROUP_ROWS`` rows of one band links to the band's first document unseen:
    that can only make a family larger, never lose a link.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_band, open_id = None, None
        for table, more in groups(batches, ["band"]):
            band, ids = table["band"].to_numpy(), table["id"].to_numpy()
            marks = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
            starts = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
            sizes = np.diff(np.append(starts, len(ids)))
            pair = starts[sizes == 2]
            pair = pair[(marks[pair] == marks[pair + 1]).sum(axis=1) >= LIKELY]
            a, b = [ids[pair]], [ids[pair + 1]]
            for start, size in zip(starts.tolist(), sizes.tolist()):
                own, mine = ids[start:start + size], marks[start:start + size]
                if band[start] == open_band:
                    a.append(own), b.append(np.full(size, open_id))
                elif size > 2:
                    label = search(size, lambda i, rest: (mine[rest] == mine[i]).sum(axis=1) >= LIKELY)
                    if more and start == starts[-1]:
                        label[:] = 0
                    a.append(own), b.append(own[label])
            if more and band[-1] != open_band:
                open_band, open_id = band[-1], ids[starts[-1]]
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return members.repartition("band").sortWithinPartitions("band").mapInArrow(links, "a long, b long").distinct()


def same_set_links(families: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links of documents whose full shingle sets are similar, from ``families(family, block, id, text)``."""
    percent = round(similarity * 100)

    def compared(ids: np.ndarray, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        codes = np.unique(shingles, return_inverse=True)[1]
        size, marked = np.diff(bounds), np.zeros(codes.max() + 1, bool)

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            marked[codes[bounds[i]:bounds[i + 1]]] = True
            if len(rest) < 8:
                common = np.array([marked[codes[bounds[j]:bounds[j + 1]]].sum() for j in rest])
            else:
                common = np.add.reduceat(marked[codes], bounds[:-1], dtype=np.int64)[rest]
            marked[codes[bounds[i]:bounds[i + 1]]] = False
            return 100 * common >= percent * (size[i] + size[rest] - common)

        return ids[search(len(ids), linked)]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, kept = None, []

        def found() -> pa.RecordBatch:
            ids, sets = np.concatenate([k[0] for k in kept]), [s for k in kept for s in k[1]]
            root = compared(ids, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
            return pa.RecordBatch.from_arrays([pa.array(ids[ids != root]), pa.array(root[ids != root])], ["a", "b"])

        for batch in chunks(batches):
            shingles, bounds = shingle_sets(*text_of(batch["text"]), width)
            sets = np.split(shingles, bounds[1:-1])
            ids, family, block = (batch[c].to_numpy() for c in ("id", "family", "block"))
            cuts = np.flatnonzero((family[1:] != family[:-1]) | (block[1:] != block[:-1])) + 1
            for part in np.split(np.arange(len(ids)), cuts):
                now = (family[part[0]], block[part[0]])
                if now != key and kept:
                    yield found()
                    kept = []
                key = now
                kept.append((ids[part], [sets[i] for i in part]))
        if kept:
            yield found()

    return (families.repartition("family", "block").sortWithinPartitions("family", "block")
            .mapInArrow(links, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns one row per input row: ``id_col`` (long), ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether the row's id names its component).

    Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer
    than ``shingle_words`` words has its whole sequence as one shingle.  A NULL
    text, or one without words, has no shingle and links with nothing.  Rows that
    share an id count as one document and all get its component; rows with a NULL
    id keep a NULL component and are kept.  Other columns are not read.
    """
    rows = written(sketch_documents(docs, id_col, text_col, shingle_words), "sketches")
    folded = rows.filter("id is not null and digest is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.min_by("sketch", "id").alias("sketch"), F.min_by("bands", "id").alias("bands"))
    nodes = written(folded, "nodes")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = bands.join(shared, "band").join(nodes.select("node", "sketch"), "node")
    families = connected_components(likely_links(members.withColumnRenamed("node", "id")))

    families = families.union(families.select("component", "component").distinct())
    sized = (families.join(rows.filter("digest is not null").groupBy("id").agg(F.max("n_shingles").alias("size")),
                           F.col("node") == F.col("id")).select("component", "node", "size"))
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 2, F.lit(0).cast("long"))))
    # Block i meets every other block j once, in the group (i, j); a family of one block meets itself.
    placed = (families.join(blocks, "component").withColumn("own", own).withColumn("step", other)
              .withColumn("other", F.when(F.col("blocks") == 1, F.lit(0)).otherwise(
                  F.col("step") + (F.col("step") >= F.col("own")).cast("long")))
              .select(F.col("component").alias("family"), "node",
                      (F.greatest("own", "other") * F.col("blocks") + F.least("own", "other")).alias("block")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    compared = same_set_links(placed.join(texts, F.col("node") == F.col("id")).select("family", "block", "id", "text")
                              .filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")), shingle_words, similarity)

    copies = rows.join(nodes.select("digest", "node"), "digest").select(F.col("id").alias("a"), F.col("node").alias("b"))
    repeated = copies.filter("a is not null").groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    # An id whose rows hold different texts ties their groups together.
    ties = repeated.filter("low <> high").select("high", "low")
    component = connected_components(compared.union(ties))
    home = repeated.select(F.col("a").alias("id"), F.col("low").alias("node"))
    named = home.join(component, "node", "left").select("id", F.coalesce("component", "node").alias("component_id"))
    result = rows.select("id", "n_shingles").join(named, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                         F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
