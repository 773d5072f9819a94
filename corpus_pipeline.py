"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes what the one before it kept and returns a DataFrame; all but
the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerograph.llm.byte_bpe import RANKS, encode
from aerograph.llm.mixing import CORPUS_TARGETS, mix_sources
from aerograph.llm.near_duplicates import near_duplicates
from aerograph.llm.secrets import redact_secrets
from aerograph.llm.store import written
from aerograph.llm.toxicity import fit_toxicity, labelled_documents, score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not; those without an id go by their own score."""
    model = fit_toxicity(labelled_documents(spark, tables_dir))
    toxic = score_toxicity(docs, model).filter("toxicity >= 0.5").select("doc_id").distinct()
    named = docs.filter("doc_id IS NOT NULL").join(toxic, "doc_id", "left_anti")
    unnamed = docs.filter("doc_id IS NULL").select(F.struct(*COLUMNS).alias("doc"), "text")
    return named.select(COLUMNS).union(score_toxicity(unnamed, model, "doc").filter("toxicity < 0.5").select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, and all without an id."""
    others = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    named = docs.filter("doc_id IS NOT NULL").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(COLUMNS).union(docs.filter("doc_id IS NULL").select(COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take four fifths of all words so that domains and languages meet their target weights, no document twice."""
    return mix_sources(docs, CORPUS_TARGETS, budget_share=0.8, epochs=1).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    ids = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return ids.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
