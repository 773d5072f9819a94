"""Vectors packed into blocks, so that searches multiply whole matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 512
SPREAD = 64  # tasks that share the vectors which one block of queries meets

BLOCK = "part long, dim int, ids array<long>, bounds array<double>, data binary"


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, dim, vector)`` in double precision, without vectors that are NULL, empty or hold NULL or non-finite values.

    Of rows that share an id one counts: the shortest vector, then the smallest by its components in order.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (table.filter(finite & (F.size(vector) > 0) & F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(F.struct(F.size(vector).alias("dim"), vector.alias("vector"))).alias("v"))
            .select("id", "v.dim", "v.vector"))


def packed(rows: DataFrame, most: int) -> DataFrame:
    """Runs of rows ``(part, dim, id, bound, vector)`` of equal part and dimension as blocks of ``most`` rows at most."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, dim = batch["part"].to_numpy(), batch["dim"].to_numpy()
            cuts = [0, *(np.flatnonzero((part[1:] != part[:-1]) | (dim[1:] != dim[:-1])) + 1).tolist(), len(part)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                for start in range(a, b, most):
                    own = batch.slice(start, min(most, b - start))
                    data = own["vector"].flatten().to_numpy(zero_copy_only=False).tobytes()
                    yield pa.RecordBatch.from_pylist(
                        [{"part": int(part[start]), "dim": int(dim[start]), "ids": own["id"].to_pylist(),
                          "bounds": own["bound"].to_pylist(), "data": data}], schema=schema)

    schema = pa.schema([("part", pa.int64()), ("dim", pa.int32()), ("ids", pa.list_(pa.int64())),
                        ("bounds", pa.list_(pa.float64())), ("data", pa.binary())])
    return rows.select("part", "dim", "id", "bound", "vector").mapInArrow(blocks, BLOCK)


Compare = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def compared(queries: DataFrame, blocks: DataFrame, compare: Compare, score: str) -> DataFrame:
    """``(query_id, vec_id, score)`` that ``compare`` finds for each block of queries and each block of its part.

    ``compare(query_ids, queries, bounds, ids, vectors)`` returns query rows, vector rows and scores.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                dim = row["dim"].as_py()
                ids, asked = (row[c].values.to_numpy() for c in ("ids", "q_ids"))
                matrix, questions = (np.frombuffer(row[c].as_buffer(), float).reshape(-1, dim) for c in ("data", "q_data"))
                q, v, scores = compare(asked, questions, row["q_bounds"].values.to_numpy(), ids, matrix)
                yield pa.RecordBatch.from_arrays([pa.array(asked[q]), pa.array(ids[v]), pa.array(scores)],
                                                 ["query_id", "vec_id", "score"])

    salted = blocks.withColumn("salt", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(SPREAD)).cast("int"))
    asked = queries.select("part", "dim", F.col("ids").alias("q_ids"), F.col("bounds").alias("q_bounds"),
                           F.col("data").alias("q_data"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt"))
    # Blocks hold whole matrices, so neither side is ever sent to all executors.
    return asked.hint("merge").join(salted, ["part", "dim", "salt"]).drop("part", "salt", "bounds").mapInArrow(
        found, f"query_id long, vec_id long, score {score}")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest finite scores and whatever ties with the last of them."""
    if scores.shape[1] > k:
        last = np.partition(scores, -k, axis=1)[:, -k]
    else:
        last = np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def ranked(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The first ``k`` of each query by ``order``, ties to the smaller id."""
    window = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return (found.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
