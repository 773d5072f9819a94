"""Approximate nearest neighbours in learned partitions.

On a sample, each vector is linked to its nearest neighbours; that graph is cut
into partitions of like size with few links between them, and a small classifier
learns the partitions of a vector's neighbours.  Every vector of the table is
then filed under its likeliest partition.  A query goes to its several likeliest
partitions - as many as the sample needs for the wanted recall - and their
vectors are ranked by exact distance.  A query that finds too few there goes to
twice as many, until all are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerograph.llm.labelled import bounded_sample
from aerograph.llm.store import written
from aerograph.llm.vectors import BLOCK_ROWS, QUERY_ROWS, best, compared, packed, ranked, usable_vectors

SAMPLE_ROWS = 8192  # most vectors that the partitions are learnt from
PARTS = 16
LINKS = 10
SLACK = 1.1  # largest partition of the graph, in mean sizes
WANTED_RECALL = 0.95


@dataclass(frozen=True)
class Router:
    dim: int
    weights: np.ndarray  # (dim + 1, parts)
    probes: int

    def likeliest(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, likeliest first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def balanced_partition(links: np.ndarray, parts: int, start: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Move vertices to where most of their neighbours are, while no part outgrows ``SLACK`` mean sizes."""
    n, part = len(links), start.copy()
    room = int(np.ceil(SLACK * n / parts))
    size = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        moved = 0
        for v in range(n):
            pull = np.bincount(part[links[v]], minlength=parts).astype(float)
            pull[size >= room] = -1
            if size[part[v]] <= room:
                pull[part[v]] = (part[links[v]] == part[v]).sum() + 0.5
            to = int(pull.argmax())
            if to != part[v]:
                size[part[v]] -= 1
                size[to] += 1
                part[v], moved = to, moved + 1
        if moved < n // 100:
            break
    return part


def fit_router(sample: np.ndarray, parts: int = PARTS, seed: int = 5) -> Router:
    """Learn partitions and their classifier from sample vectors of one dimension."""
    n, dim = sample.shape
    links, size = min(LINKS, n - 1), (sample ** 2).sum(axis=1)
    if n <= 4 * parts:
        return Router(dim, np.zeros((dim + 1, 1)), 1)
    near = np.empty((n, links), np.int64)
    for a in range(0, n, 1024):
        distance = size[None, :] - 2 * sample[a:a + 1024] @ sample.T
        distance[np.arange(len(distance)), np.arange(a, a + len(distance))] = np.inf
        near[a:a + 1024] = np.argpartition(distance, links - 1, axis=1)[:, :links]

    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(n, parts, replace=False)]
    for _ in range(10):
        start = np.argmin((centres ** 2).sum(axis=1) - 2 * sample @ centres.T, axis=1)
        centres = np.stack([sample[start == p].mean(axis=0) if (start == p).any() else sample[rng.integers(n)] for p in range(parts)])
    part = balanced_partition(near, parts, start)

    wanted = np.zeros((n, parts))
    np.add.at(wanted, (np.arange(n)[:, None], part[near]), 1 / links)
    wanted = (wanted + np.eye(parts)[part]) / 2
    spread = max(float(sample.std()), 1e-12)
    inputs, weights, speed = np.hstack([sample / spread, np.ones((n, 1))]), np.zeros((dim + 1, parts)), 0
    for _ in range(300):
        raw = inputs @ weights
        p = np.exp(raw - raw.max(axis=1, keepdims=True))
        speed = 0.9 * speed + inputs.T @ (wanted - p / p.sum(axis=1, keepdims=True)) / n
        weights = weights + 0.2 * speed
    weights[:-1] /= spread
    order = Router(dim, weights, 1).likeliest(sample)
    place = np.argsort(order, axis=1)  # how soon each query reaches each partition
    reached = np.take_along_axis(place, order[near, 0], axis=1)
    recall = np.array([(reached < m).mean() for m in range(1, parts + 1)])
    return Router(dim, weights, int(np.argmax(recall >= WANTED_RECALL)) + 1)


def filed(vectors: DataFrame, router: Router, probes: int) -> DataFrame:
    """``vectors`` once for each of their ``probes`` likeliest partitions; other dimensions have partition -1 to themselves."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.flatnonzero(batch["dim"].to_numpy() == router.dim)
            rest = np.flatnonzero(batch["dim"].to_numpy() != router.dim)
            matrix = batch["vector"].take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, router.dim)
            parts = router.likeliest(matrix)[:, :probes]
            rows = np.concatenate([np.repeat(fits, parts.shape[1]), rest])
            part = pa.array(np.concatenate([parts.ravel(), np.full(len(rest), -1)]).astype(np.int64))
            own = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([part, own["dim"], own["id"], pa.array(np.zeros(len(rows))), own["vector"]],
                                             ["part", "dim", "id", "bound", "vector"])

    return vectors.select("id", "dim", "vector").mapInArrow(
        placed, "part long, dim int, id long, bound double, vector array<double>")


def nearest_in(k: int):
    """Exact ranking of one block by Euclidean distance."""
    def search(asked, questions, bounds, ids, vectors):
        rough = 2 * questions @ vectors.T - (vectors ** 2).sum(axis=1)[None, :] - (questions ** 2).sum(axis=1)[:, None]
        rough[asked[:, None] == ids[None, :]] = -np.inf
        # The rough form cancels digits: what lies within its error of the k-th is measured again.
        error = 1e-13 * ((vectors ** 2).sum(axis=1).max() + (questions ** 2).sum(axis=1))
        last = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), -np.inf)
        q, v = np.nonzero((rough >= (last - error)[:, None]) & (rough > -np.inf))
        exact = np.full(rough.shape, -np.inf)
        for a in range(0, len(q), 1 << 16):
            some = slice(a, a + (1 << 16))
            exact[q[some], v[some]] = -np.sqrt(((questions[q[some]] - vectors[v[some]]) ** 2).sum(axis=1))
        q, v = best(exact, ids, k)
        return q, v, -exact[q, v]

    return search


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each query's ``k`` nearest rows found: ``(query_id, rank, vec_id, score)``, score being the Euclidean distance.

    ``is_query`` marks the rows to search for.  Ties go to the smaller id; rows
    with the query's own id are no candidates.  Only with fewer than ``k``
    candidates of its dimension has a query fewer results.  Vectors that are NULL,
    empty, zero or hold NULL or non-finite components take no part, and of rows
    that share an id only one does.  The partitions are learnt from ``sample_rows``
    vectors at most; every vector is filed.
    """
    usable = lambda rows: usable_vectors(rows, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    vectors = usable(table)
    sample = bounded_sample(vectors, "id", sample_rows).select("dim", "vector").toPandas()
    if sample.empty:
        router = Router(1, np.zeros((2, 1)), 1)
    else:
        dim = int(sample["dim"].mode()[0])
        router = fit_router(np.stack(sample.loc[sample["dim"] == dim, "vector"].to_list()))
    place = F.pmod(F.xxhash64("id"), F.lit(16))  # a partition with very many vectors is packed by several tasks
    index = filed(vectors, router, 1).repartition("part", place).sortWithinPartitions("part", "dim")
    blocks = written(packed(index, BLOCK_ROWS), "partitions")
    queries, probes, results = written(usable(table.filter(is_query)), "queries"), router.probes, []
    while True:
        asked = filed(queries, router, probes).repartition("part").sortWithinPartitions("part", "dim")
        found = written(ranked(compared(packed(asked, QUERY_ROWS), blocks, nearest_in(k), "double"), k, F.col("score")), "nearest")
        if probes >= router.weights.shape[1]:
            results.append(found)
            break
        full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
        results.append(found.join(full, F.col("query_id") == F.col("id"), "left_semi"))
        queries = written(queries.join(full, "id", "left_anti"), "queries")
        if queries.isEmpty():
            break
        probes *= 2
    return reduce(DataFrame.union, results)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one among all others."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
