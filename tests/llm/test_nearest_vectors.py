import math

import numpy as np
import pytest

from starsieve.llm.nearest_vectors import CentreTree, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, leaf string, id int"


def by_brute_force(rows, k):
    """Per query id (multiples of 7) all others by falling cosine, ties by id."""
    fit = [(i, np.array(v)) for i, v in rows if i is not None and v and len(v) == 8 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    want = {}
    for q, a in fit:
        if q % 7 == 0:
            best = {}
            for i, b in fit:
                if i != q:
                    best[i] = max(best.get(i, -2), float(a @ b) / math.sqrt((a @ a) * (b @ b)))
            ranked = sorted(best.items(), key=lambda item: (-round(item[1], 12), item[0]))
            want[q] = ranked[:k]
    return want


@pytest.mark.parametrize("clusters", [1, 30])
def test_nearest_vectors_against_brute_force(spark, clusters):
    random = np.random.default_rng(1)
    centres = random.normal(size=(clusters, 8)) * (clusters > 1) * 5
    rows = [(i, (centres[i % clusters] + random.normal(size=8)).tolist()) for i in range(1500)]
    rows += [(2000 + i, [float(x) for x in range(1, 9)]) for i in range(300)]  # a crowd of equal vectors
    rows += [(3000 + i, [2.0 ** 400] * 8) for i in range(3)] + [rows[7], rows[3]]
    rows += [(None, [1.0] * 8), (4200, None), (4207, [0.0] * 8), (4214, [1.0, None] * 4), (4221, [math.nan] * 8),
             (4228, [math.inf] * 8), (4235, [1.0] * 7), (4242, [])]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 7 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    want = by_brute_force(rows, 5)
    assert got.keys() == want.keys()
    found = 0
    for query, near in got.items():
        near.sort()
        assert [rank for rank, _, _ in near] == [1, 2, 3, 4, 5]
        assert near == sorted(near, key=lambda n: (-round(n[2], 12), n[1]))
        scores = dict(want[query])
        for _, vec_id, score in near:
            if vec_id in scores:
                assert abs(score - scores[vec_id]) < 1e-12
                found += 1
    assert found >= 0.9 * 5 * len(want)


def test_few_candidates_and_none(spark):
    df = spark.createDataFrame([(7, [1.0, 0.0], "x", 1), (1, [1.0, 1.0], "x", 1), (2, [0.0, 2.0], "x", 1)], SCHEMA)
    got = sorted(tuple(r) for r in nearest_vectors(df, df.where("vec_id = 7")).collect())
    assert [r[:3] for r in got] == [(7, 1, 1), (7, 2, 2)] and abs(got[0][3] - math.sqrt(0.5)) < 1e-12
    assert nearest_vectors(df.where("false"), df).count() == 0
    assert nearest_vectors(df, df.where("false")).count() == 0


def test_visits_reach_every_leaf_nearest_first():
    random = np.random.default_rng(3)
    sample = random.normal(size=(3000, 6))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tree = CentreTree(sample, 60)
    leaves = tree.place(sample)
    order = tree.visits(sample[0])
    assert sorted(order) == sorted(set(leaves.tolist())) and order[0] == leaves[0]
    assert tree.visits(sample[0], 4) == order[:4]
