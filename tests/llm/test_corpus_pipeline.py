"""Stages of the corpus pipeline on documents without an id."""

from __future__ import annotations

from corpus_pipeline import drop_near_duplicates, drop_toxic


def test_documents_without_an_id_are_judged_one_by_one(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    docs = spark.read.parquet(f"{tables}/documents.parquet").join(labels, "doc_id").filter("n_chars > 500")
    rows = [r for toxic in (0, 1) for r in docs.filter(f"toxic = {toxic}").orderBy("doc_id").limit(20).collect()]
    unnamed = spark.createDataFrame([(None, r.text, r.lang, r.source, r.n_chars) for r in rows],
                                    "doc_id long, text string, lang string, source string, n_chars long")
    assert drop_near_duplicates(spark, unnamed, tables).count() == len(rows)
    kept = {r.text for r in drop_toxic(spark, unnamed, tables).collect()}
    right = sum((r.text in kept) == (r.toxic == 0) for r in rows)
    assert right >= 0.9 * len(rows)
