"""Toxic passages and a calibrated toxicity score of whole texts.

Words get log-odds of standing in toxic rather than clean texts, shrunk towards
zero by a Dirichlet prior.  Along a text, words of toxic weight score their
log-odds and all others a small penalty; every maximal-scoring run of words is a
passage.  How high passages of clean texts score by chance follows an
extreme-value law, which turns a passage's score into evidence that does not
depend on the length of the text.  A logistic curve maps a text's evidence to a
probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerograph.llm.arrays import NO_LETTER, chunks, mix, text_of, word_hashes
from aerograph.llm.labelled import bounded_sample, fold

PRIOR = 500.0  # pseudo-counts of the prior, spread over words as in the whole sample, besides one for each word
SURE = 4.0  # standard errors that a word's log-odds must lie above zero
GAP = 0.05  # penalty of each other word: a passage bridges about a hundred of them


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray  # sorted hashes of words with toxic weight
    scores: np.ndarray
    decay: float  # lambda and K of the extreme-value law
    scale: float
    slope: float = 1.0
    offset: float = 0.0


def passages(scores: list[tuple[int, float]], n_words: int, gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs ``(first word, end, score)`` of a text, in one pass.

    ``scores`` has the position and positive score of each weighted word; every
    other word counts ``-gap``.  No run of words that extends or joins those
    returned scores higher.
    """
    runs: list[tuple[int, int, float, float]] = []  # first, end, sum before it, sum up to its end
    total, at = 0.0, 0
    for place, score in scores:
        total -= gap * (place - at)
        first, end, before, upto = place, place + 1, total, total + score
        total, at = upto, place + 1
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= before:
                j -= 1
            if j < 0 or runs[j][3] >= upto:
                runs.append((first, end, before, upto))
                break
            first, before = runs[j][0], runs[j][2]
            del runs[j:]
    return [(first, end, upto - before) for first, end, before, upto in runs]


def _text_passages(batch: pa.RecordBatch, words: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, list]]:
    """Word count and passages of each text of a batch."""
    hashes, row = word_hashes(*text_of(batch["text"]), NO_LETTER)
    starts = np.searchsorted(row, np.arange(len(batch) + 1))
    spot = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    hits = np.flatnonzero(words[spot] == hashes) if len(words) else np.zeros(0, np.int64)
    per_text = np.searchsorted(hits, starts)
    for i in range(len(batch)):
        own = hits[per_text[i]:per_text[i + 1]]
        n = int(starts[i + 1] - starts[i])
        yield n, passages(list(zip((own - starts[i]).tolist(), scores[spot[own]].tolist())), n) if len(own) else []


def evidence(model: ToxicityModel, n_words: int, runs: list[tuple[int, int, float]]) -> float:
    """Sum over passages of how far each score lies above what chance gives a clean text of this length."""
    by_chance = math.log(max(model.scale * n_words, 1.0))
    return sum(max(0.0, model.decay * score - by_chance) for _, _, score in runs)


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", key: str = "doc_id",
                 sample_rows: int = 12_000, model_words: int = 50_000) -> ToxicityModel:
    """Fit on about ``sample_rows`` rows at most of ``labelled`` (text, 0/1 label); rows without either are left out.

    The model holds the ``model_words`` words whose toxic weight is surest, or all if there are fewer.

    A word is counted once for each different pair of neighbours, so that many
    copies of one text weigh no more than the text itself.
    """
    rows = bounded_sample(labelled.filter(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)), key, sample_rows)
    rows = rows.select(F.col(text_col).alias("text"), F.col(label_col).cast("long").alias("label"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, row = word_hashes(*text_of(batch["text"]), NO_LETTER)
            near = np.concatenate([hashes[:1] * 0, hashes, hashes[:1] * 0])
            near = mix(near[:-2] * np.uint64(3) + near[2:])[:len(hashes)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(near.astype(np.int32)),
                                              pa.array(batch["label"].to_numpy()[row])], ["word", "near", "label"])

    counts = (rows.mapInArrow(contexts, "word long, near int, label long").distinct()
              .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).persist())
    toxic, total = counts.agg(F.sum("toxic"), F.sum("n")).first()
    toxic, clean = toxic or 0, (total or 0) - (toxic or 0)
    prior = 1 + PRIOR * F.col("n") / max(total or 0, 1)
    odds = lambda seen, of: F.log((seen + prior) / (of + PRIOR - seen - prior))
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("n") - F.col("toxic") + prior))
    scored = counts.withColumn("score", odds(F.col("toxic"), toxic) - odds(F.col("n") - F.col("toxic"), clean))
    best = (scored.withColumn("sure", F.col("score") / spread).filter(F.col("sure") > SURE)
            .orderBy(F.desc("sure"), "word").limit(model_words).select("word", "score", "toxic", "n").toPandas())
    counts.unpersist()

    words = best["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, scores = words[order], best["score"].to_numpy(float)[order]
    by_chance = ((best["n"] - best["toxic"]).to_numpy(float)[order] + 0.5) / (clean + 1)
    low, high = 1e-6, 50.0  # the decay at which scores of random clean words average one when exponentiated
    for _ in range(60):
        decay = (low + high) / 2
        mean = (by_chance * np.exp(np.minimum(decay * scores, 500))).sum() + (1 - by_chance.sum()) * math.exp(-decay * GAP)
        low, high = (low, decay) if mean > 1 else (decay, high)

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = [(n, [x[2] for x in runs]) for n, runs in _text_passages(batch, words, scores)]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([x for _, x in found], pa.list_(pa.float64()))], ["label", "n", "runs"])

    seen = rows.mapInArrow(tops, "label long, n long, runs array<double>").toPandas()
    chance = [n * math.exp(-decay * max(runs, default=0.0)) for y, n, runs in seen.itertuples(index=False) if not y and n]
    scale = len(chance) / sum(chance) if chance else 1.0
    model = ToxicityModel(words, scores, decay, scale)
    x = np.array([evidence(model, n, [(0, 0, s) for s in runs]) for _, n, runs in seen.itertuples(index=False)])
    slope, offset = _logistic(np.minimum(x, 30.0), seen["label"].to_numpy(float))
    return ToxicityModel(words, scores, decay, scale, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a slight ridge."""
    design, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        pull = np.array([0.01, 0.01])
        w = w + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(pull), design.T @ (y - p) - pull * w)
    return max(float(w[0]), 0.0), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, toxicity, toxic_passages)`` of every row: a probability, and each passage's word range and evidence.

    Positions count words (runs of letters), the end exclusive.  NULL and empty
    texts have no passages and the lowest score.  Only the two named columns are read.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores, spans = [], []
            for n, runs in _text_passages(batch, model.words, model.scores):
                x = min(evidence(model, n, runs), 30.0)
                scores.append(1 / (1 + math.exp(-model.slope * x - model.offset)))
                spans.append([{"start": a, "end": b, "evidence": evidence(model, n, [(a, b, s)])}
                              for a, b, s in runs if evidence(model, n, [(a, b, s)]) > 0])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(scores, pa.float64()), pa.array(spans, pa.list_(pa.struct(
                    [("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())])))], ["id", "toxicity", "toxic_passages"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scored, f"id {kind}, toxicity double, toxic_passages array<struct<start:long,end:long,evidence:double>>")
            .withColumnRenamed("id", id_col))


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts with their labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return docs.join(spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out."""
    model = fit_toxicity(labelled_documents(spark, tables_dir).filter(fold("doc_id", 5) != 0))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")
