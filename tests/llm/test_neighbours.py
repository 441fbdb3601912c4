import numpy as np
import pytest

from sensorflow.llm.neighbours import nearest_neighbours

KIND = "vec_id long, embedding array<double>, size string"


def _exact(vectors, queries, k):
    out = set()
    for q in queries:
        near = sorted((float(np.sqrt(((vectors[v] - vectors[q]) ** 2).sum())), v) for v in vectors if v != q)[:k]
        out |= {(q, rank, v) for rank, (_, v) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("per_pass", [4096, 7])
def test_finds_what_comparing_all_finds(spark, per_pass):
    rng = np.random.default_rng(3)
    middles = rng.standard_normal((12, 48))
    vectors = {n: middles[n % 12] + 0.4 * rng.standard_normal(48) for n in range(1500)}
    for n in range(1400, 1500):  # copies, so distances tie
        vectors[n] = vectors[n - 1400]
    table = spark.createDataFrame([(n, v.tolist(), "x") for n, v in vectors.items()], KIND).repartition(5)
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), per_pass=per_pass).collect()
    want = _exact(vectors, range(0, 1500, 50), 10)
    assert len(found) == len(want)
    assert len({(r.query_id, r["rank"], r.vec_id) for r in found} & want) >= 0.99 * len(want)
    for r in found:
        assert r.score == pytest.approx(np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id]), abs=1e-12)


def test_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], KIND)
    found = nearest_neighbours(table, table.where("vec_id in (0, 4, 9)")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_neighbours(table.limit(0), table).collect() == []
    assert nearest_neighbours(table, table.limit(0)).collect() == []


def test_copies_of_a_row_take_one_place(spark):
    rows = [(0, [0.0, 1.0])] + [(1, [0.0, 2.0])] * 15 + [(n, [0.0, 1.0 + n]) for n in range(2, 14)]
    table = spark.createDataFrame([(*r, "x") for r in rows], KIND).coalesce(1)
    found = nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(n, n) for n in range(1, 11)]
