"""Exact search for the highest inner products, pruned by vector length.

Vectors are grouped into buckets of like length.  The bucket of the longest
vectors gives each query a first k-th score.  In every other bucket that score
becomes a local cosine threshold: above 1 the bucket is skipped; if it is high,
only vectors whose value at the query's strongest coordinate can still reach it
are multiplied; else those long enough.  What remains is verified by its product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerograph.llm.store import written
from aerograph.llm.vectors import BLOCK_ROWS, QUERY_ROWS, best, compared, packed, ranked, usable_vectors

HIGH_COSINE = 0.9  # from here on one coordinate rules out most vectors of a bucket
EXACT = float(1 << 53)  # whole numbers below this are exact in double precision


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits take the nearest 64-bit value."""
    if (np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]) < EXACT:
        return queries @ vectors.T
    exact = np.array([[int(x) for x in row] for row in queries], object) @ np.array([[int(x) for x in row] for row in vectors], object).T
    return np.clip(exact, -(1 << 63) + 1, (1 << 63) - 1)


def top_products(k: int):
    """Search of one bucket; its vectors come longest first."""
    def search(asked, questions, bounds, ids, vectors):
        lengths, sizes = np.linalg.norm(vectors, axis=1), np.linalg.norm(questions, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(bounds > -np.inf, bounds / (sizes * lengths.max()), -np.inf)
        cosine[np.isnan(cosine)] = -np.inf  # zero vectors: every product is 0
        narrow = (cosine > HIGH_COSINE) & (cosine <= 1 + 1e-9)
        rows, columns, scores = [], [], []

        def verify(some: np.ndarray, among: np.ndarray) -> None:
            if not some.size or not among.size:
                return
            own = products(questions[some], vectors[among])
            value = own.astype(float)
            value[(asked[some][:, None] == ids[among][None, :]) | (value < bounds[some][:, None] * (1 - 1e-12 * np.sign(bounds[some][:, None])))] = -np.inf
            q, v = best(value, ids[among], k)
            rows.append(some[q]), columns.append(among[v]), scores.append(own[q, v].astype(np.int64))

        for q in np.flatnonzero(narrow):
            axis = int(np.argmax(np.abs(questions[q])))
            share, least = questions[q, axis] / sizes[q], min(cosine[q], 1.0)
            reach = np.sqrt((1 - least ** 2) * (1 - share ** 2)) + 1e-9
            at = vectors[:, axis] / np.maximum(lengths, 1e-300)
            # The local threshold is that of the bucket's longest vector; a shorter one needs a higher cosine still.
            near = np.abs(at) >= abs(share) * least - reach if abs(share) > 0 else np.ones(len(at), bool)
            verify(np.array([q]), np.flatnonzero(near & (lengths >= bounds[q] / sizes[q] * (1 - 1e-9))))
        wide = np.flatnonzero(cosine <= HIGH_COSINE)
        if wide.size:
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.nanmin(np.where(sizes[wide] > 0, bounds[wide] / sizes[wide], -np.inf))
            verify(wide, np.flatnonzero(lengths >= shortest * (1 - 1e-9)))
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return join(rows, np.int64), join(columns, np.int64), join(scores, np.int64)

    return search


def highest_products(table: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products with other rows: ``(query_id, rank, vec_id, score)``.

    Components count as ``floor(scale * x)``.  ``is_query`` marks the rows to
    search for.  Ties go to the smaller id; rows with the query's own id are no
    candidates; vectors are compared with those of the same dimension.  Vectors
    that are NULL, empty or hold NULL or non-finite components take no part.
    """
    rows = usable_vectors(table, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    asked = usable_vectors(table.filter(is_query), id_col, vector_col).select("id").distinct()
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = written(rows.withColumn("length", length), "lengths").withColumn("part", F.lit(0).cast("long"))
    longest_first = (rows.withColumn("bound", F.lit(0.0)).repartitionByRange("dim", F.desc("length"), "id")
                     .sortWithinPartitions("dim", F.desc("length"), "id"))
    buckets = written(packed(longest_first, BLOCK_ROWS).withColumn("first", F.col("ids")[0]), "buckets")
    questions = rows.join(asked, "id").withColumn("bound", F.lit(float("-inf")))

    heads = rows.groupBy("dim").agg(F.max_by("id", F.struct("length", -F.col("id"))).alias("first"))
    seeds = buckets.join(heads, ["dim", "first"], "left_semi").drop("first")
    search = top_products(k)
    start = compared(packed(questions, QUERY_ROWS), seeds, search, "long")
    kth = ranked(start, k, F.desc("score")).filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").cast("double").alias("kth"))
    bounded = questions.join(kth, "id", "left").withColumn("bound", F.coalesce("kth", "bound"))
    found = compared(packed(bounded, QUERY_ROWS), buckets.drop("first"), search, "long")
    return ranked(found, k, F.desc("score"))


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest integer products of every hundredth embedding with all others."""
    return highest_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
