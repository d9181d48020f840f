"""Completed measurements and distances between distributions against plain Python versions."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsieve.operators import distance
from starsieve.operators.completion import RELATED_MEASUREMENTS, complete_measurements
from starsieve.operators.distance import share_distances

SCHEMA = "id int, " + ", ".join(f"{c} double" for c in RELATED_MEASUREMENTS)


def _completed(spark, rows):
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)
    return complete_measurements(df, keep=("id",)).orderBy("id")


def test_each_missing_measurement_follows_from_the_others(spark):
    whole = (8.0, 2.0, 2.0, 1.0, 4.0, 5.4)
    cases = [{0}, {1}, {2}, {3}, {4}, {5}, {0, 1}, {0, 2}, {1, 2}, {0, 3}, {1, 3}, {2, 3, 5}]
    rows = _completed(spark, [tuple(None if i in gone else v for i, v in enumerate(whole)) for gone in cases]).collect()
    for row, gone in zip(rows, cases):
        assert tuple(row)[1:7] == pytest.approx(whole)
        assert row["completed"] == [c for i, c in enumerate(RELATED_MEASUREMENTS) if i in gone]


def test_values_that_cannot_be_computed_stay_null(spark):
    rows = [
        (None, None, 2.0, None, None, None),         # neither mass nor radius follows from gravity alone
        (None, 2.0, 0.0, 1.0, -1.0, None),           # gravity 0 counts as missing: the mass comes from density
        (8.0, -2.0, None, 1.0, None, 0.0),           # the radius is worked out for the gravity, but keeps its value
        (1e300, 1e-300, None, None, None, 1e200),    # too large to hold
        (None,) * 6,
    ]
    got = _completed(spark, rows)
    values = [tuple(r)[1:] for r in got.collect()]
    assert values[0] == (None, None, 2.0, None, None, None, [])
    assert values[1] == (8.0, 2.0, 0.0, 1.0, -1.0, None, ["Planet_Mass"])
    assert values[2][:2] == (8.0, -2.0) and values[2][2] == pytest.approx(2.0) and values[2][6] == ["Planet_Gravity"]
    assert values[3] == (1e300, 1e-300, None, None, None, 1e200, [])
    assert values[4] == (None,) * 6 + ([],)
    again = complete_measurements(got.drop("completed"), keep=("id",)).orderBy("id").collect()
    assert [tuple(r)[1:7] for r in again] == [v[:6] for v in values] and not any(r["completed"] for r in again)


def test_distances_match_a_plain_comparison(spark):
    rng = random.Random(5)
    pool = [-math.inf, -1.5, -0.0, 0.0, 0.25, 3.0, math.inf, None]
    value = lambda: rng.choice(pool) if rng.random() < 0.4 else round(rng.gauss(0, 2), 1)
    groups = [(f, g, value()) for f in "abc" for g in (1, 2, 3) for _ in range(rng.randint(1, 150))] + [("d", 1, None), ("e", 1, 1.0)]
    base = [(f, value()) for f in "abcd" for _ in range(200)]
    got = {(r["feature"], r["group"]): r["distance"] for r in share_distances(
        spark.createDataFrame(groups, "feature string, group int, value double"),
        spark.createDataFrame(base, "feature string, value double")).collect()}

    by_group, by_feature = defaultdict(list), defaultdict(list)
    for f, g, v in groups:
        if v is not None:
            by_group[f, g].append(v)
    for f, v in base:
        if v is not None:
            by_feature[f].append(v)
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    assert got.keys() == by_group.keys() and got.pop(("e", 1)) is None  # nothing to compare with
    for (f, g), distance in got.items():
        a, b = by_group[f, g], by_feature[f]
        assert distance == pytest.approx(max(abs(share(a, x) - share(b, x)) for x in a + b))


def test_only_values_near_the_largest_gap_are_sorted(spark):
    rng = random.Random(8)
    values = [("a", g, 7.0 if rng.random() < 0.2 else rng.gauss(g or 0, 1)) for g in (None, 1, 2) for _ in range(20_000)]
    values += [("a", 3, x) for x in (math.nan, math.inf)] + [(None, 1, 0.5), ("b", None, 1.0)]
    rows = spark.createDataFrame(values, "feature string, group int, value double")
    groups, base = rows.where("group is not null"), rows.where("group is null").drop("group")
    n, cuts = distance._cuts(distance._counted(rows, F.col("group")))
    ranges = distance.range_gaps(distance._with_ranges(distance._counted(rows, F.col("group")), cuts))
    assert n == len(values) - 1 and 0 < ranges.where("open").agg(F.sum("n")).first()[0] < len(values) / 10

    got = {(r["feature"], r["group"]): r["distance"] for r in share_distances(groups, base).collect()}
    assert got.keys() == {("a", 1), ("a", 2), ("a", 3)} and got["a", 3] == 1.0
    of = lambda group: np.sort([v for f, g, v in values if f == "a" and g == group])
    for g in (1, 2):
        points = np.concatenate([of(g), of(None)])
        shares = [np.searchsorted(of(x), points, side="right") / 20_000 for x in (g, None)]
        assert got["a", g] == np.abs(shares[0] - shares[1]).max()


def test_more_values_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(distance, "TASK_VALUES", 50)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    rows = spark.range(2000).selectExpr("'a' feature", "cast(id % 2 as int) `group`", "cast(id as double) value")
    got = share_distances(rows, rows.drop("group").where("value < 1000"))
    assert "hashpartitioning(feature" in (plan := got._jdf.queryExecution().toString()) and ", 60)" in plan
    assert {r["group"]: r["distance"] for r in got.collect()} == pytest.approx({0: 0.501, 1: 0.5}, abs=2e-3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
