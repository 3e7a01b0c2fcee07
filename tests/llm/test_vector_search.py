import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import vector_search


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<float>, score int")


def brute_force(rows, query):
    vectors = np.array([r[1] for r in rows], np.float32).astype(float)
    distance = np.sqrt(((vectors - np.array(query[1], np.float32).astype(float)) ** 2).sum(1))
    order = sorted((d, r[0]) for d, r in zip(distance, rows) if r[0] != query[0])
    return order[:vector_search.NEIGHBOURS]


@pytest.mark.parametrize("block_rows", [10_000, 60])
def test_recall_and_exact_distances(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)  # small blocks: parts are dealt out
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 8)) * 3
    rows = [(i, (centres[i % 20] + rng.standard_normal(8)).tolist() if i % 3 else [1.0] * 8, 0) for i in range(2000)]
    queries = [r for r in rows if r[0] % 40 == 0]
    found = vector_search.nearest_vectors(frame(spark, rows), frame(spark, queries)).collect()
    assert len(found) == 10 * len(queries)
    hits = 0
    for query in queries:
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query[0])
        assert [g[0] for g in got] == list(range(1, 11)) and got == sorted(got, key=lambda g: (g[2], g[1]))
        want = dict((i, d) for d, i in brute_force(rows, query))
        hits += sum(i in want for _, i, _ in got)
        assert all(abs(want[i] - d) < 1e-9 for _, i, d in got if i in want)
    assert hits >= 0.9 * len(found)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.0, 2.0], None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [], 1),
            (7, [1.0, None], 1), (8, [float("nan"), 1.0], 1), (9, [1.0, float("inf")], 1), (10, [1.0, 2.0, 3.0], 1),
            (3, [0.0, 2.0], None)]
    found = vector_search.nearest_vectors(frame(spark, rows), frame(spark, rows)).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert got[1, 1] == (2, 0.0) and got[2, 1] == (1, 0.0) and got[3, 1] == (1, 5 ** 0.5) and got[3, 2] == (2, 5 ** 0.5)
    assert {r.query_id for r in found} == {1, 2, 3}
    empty = frame(spark, rows).where(F.lit(False))
    assert vector_search.nearest_vectors(empty, frame(spark, rows)).count() == 0
    assert vector_search.nearest_vectors(frame(spark, rows), empty).count() == 0


def test_parts_are_balanced():
    vectors = np.random.default_rng(2).standard_normal((1000, 4))
    part = vector_search.balanced_parts(vector_search.nearest(vectors, vectors, 6), vectors, 8)
    assert np.bincount(part, minlength=8).max() <= 132 and np.bincount(part, minlength=8).min() > 60
