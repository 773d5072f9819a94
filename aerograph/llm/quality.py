"""Graded text quality by ordinal regression on hashed features.

All grades share one weight for each feature; ordered thresholds cut the
weighted sum into grades.  A feature is a hashed word, the punctuation and
capitals of a word, or that a word repeats the one before.  The result is the
expected grade and the probability of each text to reach a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerograph.llm.arrays import NO_LETTER, chunks, mix, text_of, word_hashes
from aerograph.llm.labelled import bounded_sample

BUCKETS = 1 << 14
STEPS = 200
RATE = 0.5
RIDGE = 1e-4

_mark = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(257)) * NO_LETTER
_mark[65:91] = 1  # a capital counts as one, whichever it is


@dataclass(frozen=True)
class QualityModel:
    grades: list[int]
    weights: np.ndarray  # one for each bucket
    thresholds: np.ndarray  # ascending, one fewer than grades


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of each feature, three for each word."""
    words, row = word_hashes(data, offsets)
    if not len(words):
        return np.zeros(0, np.int64), row
    marks = np.concatenate([[0], np.cumsum(_mark[data], dtype=np.uint64)]).astype(np.uint64)
    blank = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    starts = np.zeros(len(data), bool)
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(~blank & (starts | np.append(True, blank[:-1])))
    shape = marks[np.append(starts[1:], len(data))] - marks[starts]
    again = np.append(False, (words[1:] == words[:-1]) & (row[1:] == row[:-1])).astype(np.uint64)
    all_of = np.stack([words, mix(shape + np.uint64(77)), mix(again + np.uint64(5))], 1)
    return (all_of % np.uint64(BUCKETS)).astype(np.int64).ravel(), np.repeat(row, 3)


def _sums(bucket: np.ndarray, row: np.ndarray, rows: int, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each row's features; 0 for a row without any."""
    return np.bincount(row, weights[bucket], rows) / np.maximum(np.bincount(row, minlength=rows), 1)


def above(thresholds: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Probability to lie above each threshold: rows by thresholds."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - value[:, None], -30, 30)))


def fit_quality(labelled: DataFrame, text_col: str = "text", grade_col: str = "grade", key: str = "doc_id",
                sample_rows: int = 8_000) -> QualityModel:
    """Fit on about ``sample_rows`` rows at most; rows without text or grade are left out.  Grades are integers in order.

    With fewer than two grades every text is given the one there is, or grade 0.
    """
    rows = bounded_sample(labelled.filter(F.col(text_col).isNotNull() & F.col(grade_col).isNotNull()), key, sample_rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            bucket, row = features(*text_of(batch["text"]))
            bucket, n = np.unique(row * BUCKETS + bucket, return_counts=True)
            cuts = np.searchsorted(bucket, np.arange(len(batch) + 1) * BUCKETS)
            split = lambda x, kind: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, kind))
            yield pa.RecordBatch.from_arrays([batch["grade"], split(bucket % BUCKETS, pa.int32()), split(n, pa.float32())],
                                             ["grade", "bucket", "n"])

    sample = (rows.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade"))
              .mapInArrow(hashed, "grade int, bucket array<int>, n array<float>").toPandas())
    grades = sorted(int(g) for g in sample["grade"].unique())
    if len(grades) < 2:
        return QualityModel(grades or [0], np.zeros(BUCKETS), np.zeros(0))
    row = np.repeat(np.arange(len(sample)), sample["bucket"].str.len())
    bucket, n = np.concatenate(sample["bucket"].to_list()), np.concatenate(sample["n"].to_list())
    share = n / np.maximum(np.bincount(row, n, len(sample)), 1)[row]
    reached = sample["grade"].to_numpy()[:, None] >= np.array(grades[1:])[None, :]

    weights, first, gaps = np.zeros(BUCKETS), 0.0, np.zeros(len(grades) - 2)
    params = np.concatenate([weights, [first], gaps])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        weights, first, gaps = params[:BUCKETS], params[BUCKETS], np.exp(params[BUCKETS + 1:])
        value = np.bincount(row, weights[bucket] * share, len(sample))
        p = np.concatenate([np.ones((len(sample), 1)), above(first + np.append(0, np.cumsum(gaps)), value),
                            np.zeros((len(sample), 1))], 1)
        k, at = reached.sum(axis=1), np.arange(len(sample))
        chance = np.maximum(p[at, k] - p[at, k + 1], 1e-9)
        slope = p * (1 - p)
        pull = np.zeros_like(p)  # of the log-likelihood on (value - threshold)
        pull[at, k] += slope[at, k] / chance
        pull[at, k + 1] -= slope[at, k + 1] / chance
        on_value, on_threshold = pull.sum(axis=1) / len(sample), -pull[:, 1:-1].sum(axis=0) / len(sample)
        grad = np.concatenate([np.bincount(bucket, on_value[row] * share, BUCKETS) - RIDGE * weights / len(sample),
                               [on_threshold.sum()], np.cumsum(on_threshold[::-1])[::-1][1:] * gaps])
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad ** 2
        params = params + RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(grades, params[:BUCKETS], params[BUCKETS] + np.append(0, np.cumsum(np.exp(params[BUCKETS + 1:]))))


def grade_quality(docs: DataFrame, model: QualityModel, wanted: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id_col, expected_grade, reaches)`` of every row; ``reaches`` is the probability of grade ``wanted`` or better.

    NULL and empty texts have no features: they count as the lowest grade.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades, weights, thresholds = shared.value.grades, shared.value.weights, shared.value.thresholds
        for batch in chunks(batches):
            bucket, row = features(*text_of(batch["text"]))
            some = np.bincount(row, minlength=len(batch)) > 0
            p = above(thresholds, _sums(bucket, row, len(batch), weights)) * some[:, None]
            expected = grades[0] + p @ np.diff(grades)
            better = [j for j, grade in enumerate(grades) if grade >= wanted]
            reaches = np.zeros(len(batch)) if not better else p[:, better[0] - 1] if better[0] else np.ones(len(batch))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(expected.astype(float)), pa.array(reaches)],
                                             ["id", "expected_grade", "reaches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(graded, f"id {kind}, expected_grade double, reaches double").withColumnRenamed("id", id_col))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is kept.

    Grades: 0 for poor text, 1 for good but toxic text, 2 for good and clean
    text.  A document is kept if it is likelier than not to be good text.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic")).alias("grade"))
    graded = grade_quality(docs, fit_quality(docs.join(labels, "doc_id")), wanted=1)
    return graded.withColumn("kept", F.col("reaches") >= 0.5)
