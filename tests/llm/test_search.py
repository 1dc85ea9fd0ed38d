"""Ranked search, whitening and neighbour search against plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import nearest_neighbours, ranked_search, whitening
from clickflow.sources.tables import read_table
from tests.llm.brute import frame, odd_documents


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _ranked(documents, items, k):
    counts = [(i, Counter(_terms(text))) for i, text in documents]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // length
            score = 0
            for t in set(_terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def _items(spark, rows):
    return spark.createDataFrame(rows, "item_id string, text string, other int")


def _found(result):
    return sorted(tuple(r) for r in result.collect())


def test_ranking_of_every_document(spark, data_root):
    tables = [read_table(spark, f"{data_root}/sf0.001", name) for name in ("documents", "benchmark")]
    rows = [[tuple(r) for r in t.select(t.columns[0], "text").collect()] for t in tables]
    assert _found(ranked_search.benchmark_sources(spark, f"{data_root}/sf0.001")) == sorted(_ranked(*rows, 50))


def test_ranking_of_odd_rows(spark, docs, none):
    documents = [(i, text) for i, text, _ in odd_documents()]
    words = " ".join(text or "" for _, text in documents[:12])
    items = [("a", words, 1), ("a", words, 2), ("b", "", 1), (None, "THE quick fox; the", 1), ("c", None, 1), ("d", "nowhere0", 1)]
    expected = _ranked(documents, [("a", words), (None, "the quick fox")], 5)
    got = ranked_search.rank_documents(docs, _items(spark, items), k=5, at_once=20_000).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert ranked_search.rank_documents(none, _items(spark, items)).count() == 0
    assert ranked_search.rank_documents(docs, _items(spark, [])).count() == 0


def test_equal_scores_go_by_id_and_late_blocks_still_count(spark):
    # Copies tie; the best document comes last, when the limit has long been reached.
    rows = [(i, "red green blue" if i % 2 else f"red w{i}", None) for i in range(300)] + [(999, "blue blue green red", None), (None, "blue green", None)]
    docs = frame(spark, rows).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        got = _found(ranked_search.rank_documents(docs, _items(spark, [("x", "blue green red", 0)]), k=7))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == _ranked([r[:2] for r in rows if r[0] is not None], [("x", "blue green red")], 7)
    assert [r[2] for r in got] == [999, 1, 3, 5, 7, 9, 11]


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")


def test_whitening_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(400, 6)) @ np.diag([9, 5, 3, 1, 0.5, 0.2])
    points[:, 5] = 0.25
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(1000 + i, points[0].tolist(), 0) for i in range(200)]
    odd = [(None, points[1].tolist(), 0), (5000, None, 0), (5001, [1.0, None, 2.0, 0.0, 0.0, 0.0], 0), (5002, [float("nan")] * 6, 0)]
    odd += [(5003, [float("inf")] * 6, 0), (5004, [], 0), (5005, [1.0, 2.0], 0)]
    got = whitening.whiten(whitening.on_grid(_vectors(spark, rows + odd)), components=8).toPandas()
    x = np.floor(64 * points.astype(np.float32).astype(float)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, mean = len(fitted), fitted.mean(0)
    values, vectors = np.linalg.eigh(np.cov((fitted - mean).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    # The constant entry has no variance, so five components are left.
    assert len(got) == 601 * 5 and got["id"].isna().sum() == 5 and set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-9
    by_id = got[got["id"] < 400].sort_values(["id", "component"])
    white = by_id["whitened"].to_numpy().reshape(400, 5)
    expected = ((x - mean) @ vectors / np.sqrt(np.abs(values)))[:, :5]
    assert np.allclose(white * np.sign(white[0]), expected * np.sign(expected[0]), rtol=1e-7, atol=1e-9)
    assert np.allclose(by_id["explained"][:5], values[:5] / values.sum(), rtol=1e-9)
    assert by_id["deviation"].to_numpy().reshape(400, 5)[:, 0].tolist() == ((n * x - fitted.sum(0)) ** 2).sum(1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], [(1, None, 0)]])
def test_whitening_needs_variance(spark, rows):
    assert whitening.whiten(whitening.on_grid(_vectors(spark, rows))).count() == 0


def test_whitening_keeps_small_components(spark):
    # Entries that nearly repeat each other: their difference has a variance 10^10 times smaller.
    rng = np.random.default_rng(4)
    a = rng.integers(-400_000, 400_000, 500)
    rows = [(i, [int(v), int(v) + int(e)]) for i, (v, e) in enumerate(zip(a, rng.integers(-2, 3, 500)))]
    got = whitening.whiten(spark.createDataFrame(rows, "id long, x array<int>"))
    assert got.count() == 1000 and got.agg(F.max("identity_error")).first()[0] < 1e-4


def _exact(rows, queries, k):
    out = {}
    for q, vector in rows:
        if queries(q):
            near = sorted((-sum(float(a) * float(b) for a, b in zip(vector, other)), i) for i, other in rows if i != q)
            out[q] = [(i, -s) for s, i in near[:k]]
    return out


def test_neighbours_found(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.01", "embeddings").select("vec_id", "embedding")
    rows = [tuple(r) for r in rows.union(rows.select(F.col("vec_id") + 1000, F.reverse("embedding"))).collect()]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    got = nearest_neighbours.nearest_neighbours(table, F.col("id") % 20 == 0, shard_rows=250, queries_at_once=20).collect()
    exact = _exact(rows, lambda i: i % 20 == 0, 20)
    assert len(got) == 20 * len(exact) == len({(r["query_id"], r["rank"]) for r in got})
    right = sum(r["vec_id"] in {i for i, _ in exact[r["query_id"]]} for r in got)
    assert right / len(got) >= 0.97
    scores = {(q, i): s for q, near in exact.items() for i, s in near}
    assert all(r["score"] == pytest.approx(scores.get((r["query_id"], r["vec_id"]), r["score"]), rel=1e-12) for r in got)


def test_neighbours_of_odd_rows(spark):
    # One vector with many copies, vectors of very unequal length, repeated and useless rows.
    rows = [(i, [1.0, 0.0]) for i in range(100)] + [(200, [0.5, 3.0]), (201, [9.0, 1.0]), (202, [-1.0, -1.0])]
    odd = [(200, [0.5, 3.0]), (300, None), (301, []), (302, [0.0, 0.0]), (303, [None, 1.0]), (304, [float("nan"), 1.0]), (None, [1.0, 1.0]), (400, [1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "id long, vector array<float>, rank int")
    got = nearest_neighbours.nearest_neighbours(table, F.col("id") % 20 == 0, k=4)
    found = {}
    for r in sorted(got.collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == _exact(rows, lambda i: i % 20 == 0, 4)
    few = table.where("id in (201, 202, 0)")
    assert got.sparkSession is spark and nearest_neighbours.nearest_neighbours(few, F.col("id") == 0).count() == 2
    assert nearest_neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
