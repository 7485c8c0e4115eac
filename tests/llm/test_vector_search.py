"""Vector searches against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.llm import lsh_search, pivot_search, vector_cells
from tradewind.llm.common import read_table


def brute(rows, step, k, scale=None, nonzero=False):
    good = {i: [math.floor(scale * x) if scale else x for x in v] for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v) and (any(v) or not nonzero)}
    out = {}
    for q in (i for i in good if i % step == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def made(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cell", F.lit(1)).withColumn("vec", F.lit("x"))


#: Nulls, non-finite numbers, a zero, ties, copies and very unequal lengths.
def odd_rows():
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8) * rng.choice([0.01, 1, 50])]) for i in range(150)]
    return rows + [(200, None), (201, [1.0] * 7 + [None]), (202, [math.nan] + [1.0] * 7), (203, [math.inf] + [0.0] * 7), (204, [0.0] * 8),
                   *((300 + i, [1.0] * 8) for i in range(40)), (400, [3e7] * 8)]


def test_products_of_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "VECTORS", 16)
    monkeypatch.setattr(vector_cells, "QUERIES", 5)
    got = pivot_search.largest_products(made(spark, odd_rows()), F.col("vec_id") % 5 == 0, k=10)
    assert by_query(got.collect()) == brute(odd_rows(), 5, 10, scale=1024)


def test_products_of_embeddings(spark, medium):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, medium, "embeddings").collect()]
    assert by_query(pivot_search.embedding_products(spark, medium).collect()) == brute(rows, 100, 10, scale=1024)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_recall(spark, scale, medium):
    folder = medium.replace("sf0.01", scale)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
    expected, got = brute(rows, 20, 20), by_query(lsh_search.embedding_neighbours(spark, folder).collect())
    assert got.keys() == expected.keys() and all(len(v) == 20 for v in got.values())
    vectors = dict(rows)
    assert all(s == pytest.approx(float(np.dot(vectors[q], vectors[i]))) for q, v in got.items() for i, s in v)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 20 for q in got]
    assert np.mean(hits) >= 0.9


def test_neighbours_of_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "VECTORS", 16)
    got = by_query(lsh_search.nearest_by_hashing(made(spark, odd_rows()), F.col("vec_id") % 5 == 0, k=20).collect())
    expected = brute(odd_rows(), 5, 20, nonzero=True)
    assert got.keys() == expected.keys()
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 20 for q in got]) >= 0.9


def test_few_and_no_vectors(spark):
    few = made(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])])
    for find in (lsh_search.nearest_by_hashing, pivot_search.largest_products):
        assert find(few, F.col("vec_id") == 0, k=20).count() == 2
        assert find(few.limit(0), F.col("vec_id") == 0, k=20).count() == 0


def test_neighbours_of_few_or_crowded_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(15)]
    got = by_query(lsh_search.nearest_by_hashing(made(spark, rows), F.lit(True), k=20).collect())
    assert len(got) == 15 and all(len(v) == 14 for v in got.values())
    rows = [(i, (rng.normal(size=64) * (100 if i == 0 else 1)).tolist()) for i in range(2000)]
    got = by_query(lsh_search.nearest_by_hashing(made(spark, rows), F.lit(True), k=20).collect())
    assert len(got) == 2000 and all(len(v) == 20 for v in got.values())


def test_copies_are_ordered_by_id(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "VECTORS", 37)
    rng = np.random.default_rng(9)
    different = rng.normal(size=(12, 64)).tolist()
    rows = [(i, different[i % 12]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = by_query(lsh_search.nearest_by_hashing(table, F.lit(True), k=20).collect())
    for query, found in got.items():
        assert len(found) == 20 and found == sorted(found, key=lambda f: (-f[1], f[0]))
        by_vector = {}
        for i, score in found:
            by_vector.setdefault(i % 12, set()).add(score)
        assert all(len(scores) == 1 for scores in by_vector.values())
