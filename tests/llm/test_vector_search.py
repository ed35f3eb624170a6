"""Vector searches on small tables, against brute force."""

import math

import numpy as np
import pytest

from painel.llm import ann, topk

SCHEMA = "vec_id long, embedding array<float>, rank string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA)


def random_rows(n, size=8, seed=0):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, size)).astype(np.float32)
    rows[n // 2 : n // 2 + n // 4] = rows[0]
    return [(int(i), r.tolist()) for i, r in zip(rng.permutation(3 * n)[:n], rows)]


ODD = [(9001, None), (9002, []), (9003, [None] * 8), (9004, [math.nan] * 8), (9005, [math.inf] * 8), (9010, [1.0, 2.0])]


def brute_force(rows, asked, k, score):
    out = []
    for q, vector in asked:
        best = sorted((-score(vector, v), i) for i, v in rows if i != q and len(v) == len(vector))[:k]
        out += [(q, place + 1, i, -s) for place, (s, i) in enumerate(best)]
    return sorted(out)


def whole_product(a, b):
    return sum(math.floor(64 * x) * math.floor(64 * y) for x, y in zip(a, b))


@pytest.mark.parametrize("block", [4096, 50])
def test_exact_top_k(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block)
    monkeypatch.setattr(topk, "QUERY_ROWS", max(10, block // 10))
    rows = random_rows(300)
    table = vectors(spark, rows + ODD + rows[:3])
    found = topk.top_k(table, table.where("vec_id % 5 = 0"), k=7)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    expected = brute_force(rows, [r for r in rows if r[0] % 5 == 0], 7, whole_product)
    assert sorted(map(tuple, found.collect())) == expected
    assert topk.top_k(table.limit(0), table).count() == 0


def test_search_stops_before_the_lists_end():
    rows = np.zeros((4000, 3), np.int64)
    rows[:, 0] = np.arange(4000)
    q, r, score = topk.threshold_search(np.array([[2, 0, 0]]), np.array([-1]), rows, np.arange(4000), 3)
    assert r.tolist() == [3999, 3998, 3997] and score.tolist() == [7998, 7996, 7994]


def test_large_numbers_stay_exact():
    rows = np.array([[2**30, 1], [2**30, 2]])
    _, r, score = topk.threshold_search(np.array([[2**31, 1]]), np.array([-1]), rows, np.arange(2), 2)
    assert r.tolist() == [1, 0] and score.tolist() == [2**61 + 2, 2**61 + 1]


def test_nearest_finds_nine_of_ten(spark, monkeypatch):
    monkeypatch.setattr(ann, "PER_CENTROID", 40)
    monkeypatch.setattr(ann, "SHARD", 4)
    monkeypatch.setattr(ann, "SHARD_ROWS", 100)
    rows = random_rows(1200, seed=2)
    zero = (9020, [0.0] * 8)
    table = vectors(spark, rows + ODD + [zero] + rows[:3])
    found = sorted(map(tuple, ann.nearest(table, table.where("vec_id % 10 = 0"), k=10).collect()))
    asked = [r for r in rows if r[0] % 10 == 0]
    expected = brute_force(rows, asked, 10, lambda a, b: float(np.dot(np.float64(a), np.float64(b))))
    assert [x[:2] for x in found] == [x[:2] for x in expected]
    plain = {(q, i): s for q, _, i, s in expected}
    assert sum((q, i) in plain for q, _, i, _ in found) >= 0.9 * len(expected)
    assert all(math.isclose(s, plain[q, i], rel_tol=1e-12) for q, _, i, s in found if (q, i) in plain)
    best = {}
    for q, place, i, s in found:
        assert place == 1 or best[q] <= (-s, i)
        best[q] = -s, i


def test_nearest_of_few_and_no_vectors(spark):
    table = vectors(spark, [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.5, 0.5])])
    found = sorted(map(tuple, ann.nearest(table, table.where("vec_id = 1")).collect()))
    assert found == [(1, 1, 2, 0.5), (1, 2, 3, 0.5)]
    assert ann.nearest(table.limit(0), table).count() == 0
    assert ann.nearest(vectors(spark, ODD[:5]), table).count() == 0


def test_reading_all_lists_gives_the_exact_neighbours(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(3_000, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    found = ann.nearest(table, table.where("vec_id % 100 = 0"), k=5, read_ratio=float("inf")).collect()
    scores = rows.astype(float) @ rows.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    expected = {(q, rank + 1, int(v)) for q in range(0, 3_000, 100) for rank, v in enumerate(np.argsort(-scores[q], kind="stable")[:5])}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == expected
