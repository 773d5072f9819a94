"""Near-duplicate groups compared with all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from aerograph.llm import near_duplicates as nd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sets_of(text, width):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_all_pairs(rows, width):
    sets = {i: sets_of(text, width) for i, text in rows}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common, union = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if i < j and union and 100 * common >= 80 * union and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, width):
    rng = random.Random(width)
    base = [f"w{rng.random()}" for _ in range(150)]
    texts = [edited(rng, base, rng.randrange(12)) for _ in range(60)] + [" ".join(base)] * 5
    texts += ["Short one", "short ONE\n", "short", "É a", "é a", "", None, " \n ", " ".join(base * 60)]
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    want = groups_by_all_pairs(rows, width)
    for block in (nd.BLOCK_SHINGLES, 3000):  # the second cuts the family into several blocks
        monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
        got = nd.near_duplicates(docs, shingle_words=width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len(got) == len(rows)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "something else here"), (3, "Something else here"), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in nd.near_duplicates(docs).collect())
    assert got == [("1", "1", True)] * 3 + [("3", "1", False), ("None", "None", True)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0
