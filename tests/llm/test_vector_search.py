"""Vector searches compared with brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerograph.llm.neighbours import nearest_neighbours
from aerograph.llm.product_search import highest_products


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    table = rng.normal(size=(1500, 12)) * rng.lognormal(sigma=1.5, size=(1500, 1))
    table[200:260] = table[100]  # ties
    return table


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5100, [], 0), (5200, [None] + [1.0] * 11, 0), (5300, [float("nan")] * 12, 0),
           (5400, [float("inf")] * 12, 0), (5500, [1.0, 2.0], 0), (5501, [1.0, 3.0], 0)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score long")


def test_highest_products_are_exact(table, vectors):
    whole = np.floor(vectors * 1024)
    got = {}
    for r in highest_products(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 1500, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        assert got[q] == [(i, int(scores[i])) for i in order]
    assert got[5500] == [(5501, 1024 * 1024 * 7)] and set(got) == {*range(0, 1500, 100), 5500}


def test_nearest_neighbours_reach_the_wanted_recall(table, vectors):
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 10):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        hits += len({i for i, _ in got[q]} & set(order))
        assert got[q] == sorted(got[q], key=lambda x: (x[1], x[0]))
        assert all(score == pytest.approx(distance[i], rel=1e-12, abs=1e-12) for i, score in got[q])
    assert hits >= 0.9 * 1500 and [i for i, _ in got[5500]] == [5501]


def test_empty_table(table):
    assert highest_products(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_every_query_has_its_full_number_of_neighbours(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(300, 8)) * 100
    rows = np.concatenate([centres[rng.zipf(1.3, 2500) % 300] + rng.normal(size=(2500, 8)), rng.normal(size=(5, 8)) * 5000])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 7 == 0, k=200).groupBy("query_id").count().collect()
    assert len(got) == 358 and {r["count"] for r in got} == {200}


def test_repeated_rows_count_once(table):
    is_query = F.col("vec_id") % 100 == 0
    for search in (highest_products, nearest_neighbours):
        assert sorted(search(table.union(table), is_query).collect()) == sorted(search(table, is_query).collect())
