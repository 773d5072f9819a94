"""Fill-in-the-middle samples compared with plain slicing, and their round trip."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerograph.llm.fill_in_middle import Bitmap, BoundarySet, Runs, SortedArray, fill_in_middle, rearranged_digests, restored


def sliced(doc_id, text):
    """The expected sample, cut by Python's own string slices."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_slices(spark):
    rng = random.Random(2)
    letters = ["a", " ", "\n", "é", "中", "😀", "<", "P", ">", "S", "\0"]
    texts = ["".join(rng.choices(letters, k=rng.choice([1, 2, 9, 70]))) for _ in range(300)]
    texts += ["", None, "x" * 200_000, "é" * 100_000, "a中" * 60_000, "has a <M> already"]
    rows = [(i, t, "kept", "replaced") for i, t in enumerate(texts)] + [(None, "no id", "kept", ""), (5, texts[5], "kept", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string, form string")
    samples = fill_in_middle(docs)
    assert samples.columns == ["doc_id", "text", "cut", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    got = samples.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == sliced(r.doc_id, r.text)
        assert r.back == (r.text or "") and r.cut == "kept"
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_words_stay_whole(spark):
    text = " ".join(f"word{i}é" for i in range(50)) + " "
    got = fill_in_middle(spark.range(200).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")), unit="word").collect()
    for r in got:
        assert r.n_units == 50 and (r.form == "plain" or re.fullmatch("(?s)(.*é)?", text[:r.prefix_chars]))


@pytest.mark.parametrize("kind, flags", [
    (Runs, np.arange(65536) % 9000 > 5), (SortedArray, np.arange(65536) % 97 == 3), (Bitmap, np.arange(65536) % 3 == 1)])
def test_every_container_selects_its_offsets(kind, flags):
    ends = np.concatenate([flags, flags[:1000], [True]])
    units = BoundarySet(ends)
    assert type(units.containers[0]) is kind and len(units) == ends.sum()
    want = np.flatnonzero(ends) + 1
    assert [units.end_of(k) for k in range(1, len(want) + 1, 13)] == want[::13].tolist() and units.end_of(len(want)) == want[-1]


def test_digests_of_the_documents_table(spark, tables):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    got = rearranged_digests(spark, tables).collect()
    assert len(got) == len(docs)
    for r in got:
        *facts, output = sliced(r.doc_id, docs[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == facts
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest()
