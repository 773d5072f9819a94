"""Languages of a text as a mixture, by expectation-maximisation over n-grams.

Each language is a distribution over hashed byte n-grams of letters.  A text's
n-grams are taken as drawn from a mixture of languages whose shares are found by
expectation-maximisation.  The set of languages is the one with the highest
likelihood after a penalty for each language, so a stray foreign name adds none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerograph.llm.arrays import NO_LETTER, chunks, text_of
from aerograph.llm.labelled import bounded_sample, fold

BUCKETS = 1 << 16
GRAM = 4
SMOOTHING = 0.5  # pseudo-count of each n-gram bucket
PENALTY = 10.0  # log-likelihood, in units of log(n) / 2, that each further language must add
ROUNDS = 12
SETTLED = 1e-4  # no share moves by more

_plain = np.where(NO_LETTER, 32, np.arange(256)).astype(np.uint32)
_plain[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    names: list[str]
    log_share: np.ndarray  # (languages, BUCKETS): log-probability of each n-gram


def grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the ``GRAM`` bytes from each byte on; ASCII non-letters count as spaces."""
    low, code = _plain[data], np.zeros(max(len(data) - GRAM + 1, 0), np.uint32)
    for j in range(GRAM):
        code = code * np.uint32(0x9E3779B1) + low[j:j + len(code)] + np.uint32(1)
    return ((code * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(np.int64)


def has_letter(data: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter of any script."""
    return bool((~NO_LETTER[data] & (data < 128)).any()) or any(c.isalpha() for c in data.tobytes().decode())


def counted_grams(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text's n-grams and how often each occurs."""
    if len(code) < BUCKETS // 8:
        return np.unique(code, return_counts=True)
    n = np.bincount(code, minlength=BUCKETS)
    seen = np.flatnonzero(n)
    return seen, n[seen]


def shares(likelihood: np.ndarray, n: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the rows of ``likelihood(language, n-gram)`` in a mixture of ``n`` of each n-gram, and its log-likelihood."""
    share, total = start / start.sum(), n.sum()
    for _ in range(ROUNDS):
        last, share = share, share * (likelihood @ (n / (share @ likelihood))) / total
        if np.abs(share - last).max() < SETTLED:
            break
    return share, float(n @ np.log(share @ likelihood))


def mixture(log_share: np.ndarray, n: np.ndarray) -> list[tuple[int, float]]:
    """The languages of a text and their shares, largest first.

    ``log_share(language, n-gram)`` holds the log-probabilities of the text's
    distinct n-grams and ``n`` how often each occurs.
    """
    n = n.astype(float)
    log_share = log_share - log_share.max(axis=0)
    single, likelihood = log_share @ n, np.exp(log_share)
    rough, _ = shares(likelihood, n, np.ones(len(likelihood)))
    order = np.argsort(-rough, kind="stable")
    chosen, best = [(int(np.argmax(single)), 1.0)], float(single.max())
    for k in range(2, len(order) + 1):
        share, fit = shares(likelihood[order[:k]], n, np.maximum(rough[order[:k]], SETTLED))
        fit -= PENALTY * (k - 1) * np.log(n.sum()) / 2
        if fit <= best:
            break
        chosen, best = [(int(order[j]), float(share[j])) for j in np.argsort(-share, kind="stable")], fit
    return chosen


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key: str = "doc_id",
                  sample_rows: int = 12_000) -> LanguageModel:
    """Count n-grams by language on about ``sample_rows`` rows at most; rows without text or language are left out."""
    rows = bounded_sample(labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()), key, sample_rows)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in chunks(batches):
            data, offsets = text_of(batch["text"])
            code = grams(data)
            for i, lang in enumerate(batch["lang"].to_pylist()):
                own = code[offsets[i]:max(offsets[i + 1] - GRAM + 1, offsets[i])]
                np.add.at(totals.setdefault(lang, np.zeros(BUCKETS, np.int64)), own, 1)
        for lang, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])],
                                             ["lang", "bucket", "n"])

    counts = (rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .mapInArrow(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .toPandas())
    names = sorted(counts["lang"].unique())
    n = np.full((max(len(names), 1), BUCKETS), SMOOTHING)
    for j, (_, own) in enumerate(counts.groupby("lang")):
        n[j, own["bucket"].to_numpy()] += own["n"].to_numpy()
    return LanguageModel(names, np.log(n / n.sum(axis=1, keepdims=True)))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, share, languages)`` of every row: the main language, its share, and all with their shares.

    A text that is NULL or has no letter is ``und`` with share 0 and no
    languages; so is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, log_share = shared.value.names, shared.value.log_share
        for batch in chunks(batches):
            data, offsets = text_of(batch["text"])
            padded = np.concatenate([data, np.full(GRAM, 32, np.uint8)])
            code, found = grams(padded), []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                if not names or not has_letter(data[a:b]):
                    found.append([])
                    continue
                own = code[a:b - GRAM + 1] if b - a >= GRAM else grams(np.append(data[a:b], [32] * GRAM).astype(np.uint8))
                seen, n = counted_grams(own)
                found.append([{"lang": names[j], "share": share} for j, share in mixture(log_share.take(seen, axis=1), n)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([x[0]["lang"] if x else "und" for x in found], pa.string()),
                 pa.array([min(x[0]["share"], 1.0) if x else 0.0 for x in found], pa.float64()),
                 pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                ["id", "lang_pred", "share", "languages"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(identified, f"id {kind}, lang_pred string, share double, languages array<struct<lang:string,share:double>>")
            .withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learnt from two thirds of them; the rest is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(fold("doc_id", 3) != 1))
    return identify_languages(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("share").alias("score"), "languages")
