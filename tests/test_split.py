import hashlib
import math

import pytest
from pyspark.sql import functions as F

from starsieve.operators import split


def _brute_force(keys, fraction, seed):
    distinct = sorted(set(k for k in keys if k is not None),
                      key=lambda k: (hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k.encode()))
    k = math.ceil(round(fraction * len(distinct), 9))
    return set(distinct[:k])


def _test_keys(df):
    return {r[0] for r in df.where("is_test").collect()}


def test_eleven_keys_give_three_test_keys(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(11)], "name string")
    out = split.holdout_split(df, "name", 0.2, 42)
    assert out.where("is_test").count() == 3
    assert out.count() == 11


def test_matches_brute_force_and_ignores_partitioning(spark):
    keys = [f"planet {i % 400}" for i in range(1000)] + ["Ünïcode b", "ascii b", None]
    df = spark.createDataFrame([(k,) for k in keys], "name string")
    expected = _brute_force(keys, 0.2, 42)
    for parts in (1, 7):
        assert _test_keys(split.holdout_split(df.repartition(parts), "name", 0.2, 42)) == expected


def test_refinement_levels_give_the_same_cutoff(spark, monkeypatch):
    keys = [f"n{i}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "name string")
    expected = _brute_force(keys, 0.3, 7)
    monkeypatch.setattr(split, "MAX_RANKED_BUCKET", 1)
    assert _test_keys(split.holdout_split(df, "name", 0.3, 7)) == expected


@pytest.mark.parametrize("fraction", [0.0, 1.0])
def test_edge_fractions(spark, fraction):
    df = spark.createDataFrame([(f"k{i}",) for i in range(5)], "name string")
    assert split.holdout_split(df, "name", fraction, 1).where("is_test").count() == int(5 * fraction)


def test_cutoff_tags_rows_by_projection(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "name string, v int")
    cut = split.holdout_cutoff(df, "name", 0.5, 42)
    tagged = df.select("name", cut.is_test(F.col("name")).alias("t")).collect()
    by_name = {}
    for r in tagged:
        by_name.setdefault(r["name"], set()).add(r["t"])
    assert all(len(v) == 1 for v in by_name.values())
    assert sum(1 for v in by_name.values() if True in v) == 1
