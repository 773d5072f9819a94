"""Filter interactions compared with filters applied one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from aerograph.llm.filter_audit import audit_filters, document_filter_audit, filter_failures, packed_outcomes, unpacked


def failures(doc_id, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
              100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), doc_id > first[text])
    return {name for name, fails in zip("ABCDE", checks) if fails}


def one_by_one(docs, labels):
    """Every order's steps, applied to the documents in turn."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts = {}
    for doc_id, text, lang in docs:
        parts.setdefault(lang or "", []).append((failures(doc_id, text or "", first), *labels.get(doc_id, (None, None))))
    rows = {}
    for part, members in parts.items():
        removals = Counter()
        kinds = Counter((frozenset(fails), quality == 1, toxic == 1) for fails, quality, toxic in members)
        for order in map("".join, permutations("ABCDE")):
            left = dict(kinds)
            for step, name in enumerate(order, 1):
                gone = {kind: n for kind, n in left.items() if name in kind[0]}
                left = {kind: n for kind, n in left.items() if name not in kind[0]}
                removed = sum(gone.values())
                removals[name] += removed
                rows[part, order, step] = [
                    sum(left.values()), removed, sum(n for kind, n in kinds.items() if name in kind[0]) - removed,
                    sum(n for kind, n in kinds.items() if kind[0] == {name}), sum(n for k, n in gone.items() if k[1]),
                    sum(n for k, n in gone.items() if k[2])]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                rows[part, order, step].append(removals[name])
    return rows


def as_rows(audit):
    return {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit.collect()}


def test_made_up_documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["LOUD"] * 60 + ["50%"]
    texts = [" ".join(rng.choices(words[:rng.choice([40, 300, 361])], k=rng.choice([5, 110, 200]))) for _ in range(150)]
    texts += ["", None, " \n", "Long " * 20_000, "É É"] + rng.choices(texts, k=60)
    docs = [(i, text, rng.choice(["en", "fr", None])) for i, text in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)}
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, part string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = as_rows(audit_filters(filter_failures(frame, marks), "ABCDE"))
    assert got == one_by_one(docs, labels) and len(got) == 3 * 600
    assert audit_filters(filter_failures(frame.limit(0), marks), "ABCDE").count() == 0


def test_repeated_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "fr"), (None, "b", "fr")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    got = as_rows(audit_filters(filter_failures(docs, labels), "ABCDE"))
    assert got["en", "EABCD", 1][:2] == [1, 1] and got["fr", "EABCD", 1][:2] == [1, 1]


def test_wide_fields_do_not_run_over():
    outcome = packed_outcomes(5)
    removed, documents = unpacked(sum((1 << 40) * outcome[mask] for mask in range(32)), 5)
    assert documents == 32 << 40 and (removed.sum(axis=1) == 31 << 40).all()


def test_audit_of_the_documents_table(spark, tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    assert as_rows(document_filter_audit(spark, tables)) == one_by_one(docs, labels)
