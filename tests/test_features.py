import math
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from starsieve.operators import quantiles
from starsieve.operators.features import (
    MeanImputer,
    ModeImputer,
    OneHotVocabulary,
    QuantileBinnerModel,
    approximate_thresholds,
    category_slots,
)
from starsieve.operators.stump import best_stump
from starsieve.plans import catalog


def test_mean_of_integers_is_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x bigint")
    model = MeanImputer(inputCols=["x"]).fit(df)
    assert model.fill_values == {"x": 1.5}
    assert [r[0] for r in model.transform(df).collect()] == [1.0, 2.0, 1.5]


def test_nan_is_missing_and_empty_column_is_dropped(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (3.0, None)], "x double, y double")
    model = MeanImputer(inputCols=["x", "y"]).fit(df)
    assert model.fill_values["x"] == 2.0 and model.kept == ["x"] and model.dropped == ["y"]
    out = model.transform(df)
    assert out.columns == ["x"]
    assert [r[0] for r in out.collect()] == [1.0, 2.0, 3.0]


def test_mode_ties_go_to_smallest_and_nulls_do_not_vote(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "c string")
    model = ModeImputer(inputCols=["c"]).fit(df)
    assert model.modes_map == {"c": "a"}
    assert model.mode_rows == {"c": 2}


def test_mode_compares_text_exactly(spark):
    df = spark.createDataFrame([(v,) for v in ["Warm", "warm", " Warm", "warm"]], "c string")
    assert ModeImputer(inputCols=["c"]).fit(df).modes_map == {"c": "warm"}


def test_one_hot_after_mode_fill(spark):
    train = spark.createDataFrame([("a",), ("b",), ("b",)], "c string")
    score = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "i int, c string")
    model = Pipeline(stages=[ModeImputer(inputCols=["c"]), OneHotVocabulary(inputCols=["c"])]).fit(train)
    rows = model.transform(score).orderBy("i").collect()
    assert [r["c_onehot"] for r in rows] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_vocabulary_of_any_length(spark):
    df = spark.range(10_001).select(F.concat(F.lit('"\u00e9'), F.col("id").cast("string")).alias("c"), F.lit("x").alias("d"))
    expected = sorted((f'"\u00e9{i}' for i in range(10_001)), key=lambda s: s.encode())
    slots = {(r["column_name"], r["category"]): r["slot"] for r in category_slots(df, ["c", "d"]).collect()}
    assert slots == {("c", v): i for i, v in enumerate(expected)} | {("d", "x"): 0}
    model = OneHotVocabulary(inputCols=["c"]).fit(df)
    assert model.vocab == {"c": expected}
    score = spark.createDataFrame([(0, expected[7_000]), (1, "unseen"), (2, None)], "i int, c string")
    encoded = [r["c_onehot"] for r in model.transform(score).orderBy("i").collect()]
    assert [len(e) for e in encoded] == [10_001] * 3
    assert [sum(e) for e in encoded] == [1.0, 0.0, 0.0] and encoded[0][7_000] == 1.0


def test_value_on_threshold_goes_to_lower_bin(spark):
    df = spark.createDataFrame([(1.0,), (1.5,), (2.0,), (3.0,)], "x double")
    model = QuantileBinnerModel(inputCols=["x"], thresholds='{"x": [1.0, 2.0]}')
    assert [r[0] for r in model.transform(df).select("x_bin").collect()] == [0.0, 1.0, 1.0, 2.0]


def _numpy_thresholds(values, bins):
    v = np.sort(np.asarray(values, dtype=float))
    distinct = np.unique(v)
    if len(distinct) <= bins:
        return list((distinct[:-1] + distinct[1:]) / 2)
    return sorted(set(float(x) for x in np.quantile(v, [k / bins for k in range(1, bins)], method="linear")))


@pytest.mark.parametrize("max_ranked", [1_000_000, 50])
def test_exact_thresholds_match_brute_force(spark, monkeypatch, max_ranked):
    rng = random.Random(3)
    hot = [7.25] * 400  # one value on a third of the rows
    wide = [rng.lognormvariate(0, 2) for _ in range(800)]
    few = [float(rng.randint(0, 5)) for _ in range(1200)]
    rows = list(zip(hot + wide, few))
    df = spark.createDataFrame(rows, "a double, b double")
    monkeypatch.setattr(quantiles, "MAX_RANKED", max_ranked)
    got = quantiles.exact_thresholds(df, ["a", "b"], 16)
    for col, values in (("a", hot + wide), ("b", few)):
        assert np.allclose(got[col], _numpy_thresholds(values, 16), rtol=1e-12, atol=0), col


def _with_reads(spark, df):
    """``df`` and a counter of how many of its rows are computed."""
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return df.mapInArrow(counted, df.schema), reads


def test_exact_thresholds_read_the_rows_three_times(spark):
    df, reads = _with_reads(spark, spark.range(5000).selectExpr("cast(id as double) x", "cast(id % 900 as double) y"))
    got = quantiles.exact_thresholds(df, ["x", "y"], 4)
    assert got["x"] == [4999 / 4, 4999 / 2, 4999 * 3 / 4] and reads.value == 3 * 5000


def test_infinite_values_keep_their_ranks(spark):
    values = [-math.inf] * 3 + [float(i) for i in range(90)] + [math.inf] * 8
    random.Random(2).shuffle(values)
    got = quantiles.exact_thresholds(spark.createDataFrame([(v,) for v in values], "x double"), ["x"], 16)["x"]
    # 101 values: threshold k lies at position k * 6.25, and the number at position p is p - 3.
    assert got == [k * 6.25 - 3 for k in range(1, 15)] + [math.inf]


def test_order_statistics_refine_through_levels(spark):
    rng = random.Random(5)
    values = [rng.random() for _ in range(3000)] + [0.5] * 1000
    df = spark.createDataFrame([("x", v) for v in values], "column_name string, value double")
    ranks = [0, 10, 1499, 2000, 2500, 3999]
    got = quantiles.order_statistics(df, {"x": ranks}, {"x": len(values)}, grid=8, max_ranked=100)
    ordered = sorted(values)
    assert {r: got[("x", r)] for r in ranks} == {r: ordered[r] for r in ranks}


@pytest.mark.parametrize("max_ranked", [1_000_000, 20])
def test_values_at_ranks_of_several_columns_at_once(spark, monkeypatch, max_ranked):
    monkeypatch.setattr(quantiles, "RANGES", 32)
    rng = random.Random(7)
    rows = [(rng.gauss(0, 1), rng.choice([2.0, 3.0, rng.random()]), None if i % 5 else float(i)) for i in range(4000)]
    rows += [(math.nan, math.inf, -math.inf)] * 3
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    ranks = [0, 1, 399, 790, 799]
    got = quantiles.values_at_ranks(df, {c: ranks for c in "abc"}, max_ranked)
    for i, c in enumerate("abc"):
        ordered = sorted(r[i] for r in rows if r[i] is not None and math.isfinite(r[i]))
        assert {r: got[(c, r)] for r in ranks} == {r: ordered[r] for r in ranks}


def test_stump_counts_rows_where_they_are(spark):
    rows = [(float(i), None if i % 2 else 1.0, int(i >= 30)) for i in range(100)]
    best = best_stump(spark.createDataFrame(rows, "a double, b double, label bigint"), ["b", "a"], {"a": [10.0, 29.0, 50.0], "b": [0.5]})
    assert [tuple(r) for r in best.collect()] == [("a", 1, 29.0, -1.0, 1.0, 30, 70)]
    # Rows are binned a batch at a time, not copied once per feature.
    assert "Generate" not in best._jdf.queryExecution().executedPlan().toString()


def test_first_split_reads_the_training_rows_once(spark, monkeypatch):
    spec = catalog.DEFAULT_SPEC
    numbers = [f"cast(id as double) {c}" for c in spec.numeric_features]
    rows = spark.range(600).selectExpr(f"'p' {spec.name_col}", "false is_test", *numbers, *[f"'x' {c}" for c in spec.categorical], "cast(id >= 300 as bigint) label")
    df, reads = _with_reads(spark, rows)
    monkeypatch.setattr(catalog, "holdout_data", lambda *_: catalog.HoldoutData(df, None))
    best = catalog.first_split_stump(spark, "").collect()
    assert [(r["feature"], r["left_rows"], r["right_rows"]) for r in best] == [(spec.numeric_features[0], 300, 300)] and reads.value == 600


def test_approximate_thresholds_meet_rank_error(spark):
    rng = random.Random(11)
    values = [rng.gauss(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    th = approximate_thresholds(df, ["x"], 255)["x"]
    v = np.sort(values)
    n = len(v)
    assert th == sorted(set(th)) and len(th) <= 254
    for t in th:
        below = np.searchsorted(v, t, side="left") / n
        at_or_below = np.searchsorted(v, t, side="right") / n
        assert any(below <= k / 255 + 0.005 and at_or_below >= k / 255 - 0.005 for k in range(1, 255))


def test_few_distinct_values_give_midpoints(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 2, 4, 4, 4]], "x double")
    assert approximate_thresholds(df, ["x"], 255) == {"x": [1.5, 3.0]}
    assert quantiles.exact_thresholds(df, ["x"], 16) == {"x": [1.5, 3.0]}


def test_passthrough_columns_must_be_numeric_and_present(spark):
    from starsieve.operators.features import FeatureAssembler

    ok = spark.createDataFrame([(1.0, True), (2.0, False)], "x double, flag boolean")
    out = FeatureAssembler(inputCols=["x"], passthroughCols=["flag"]).transform(ok).collect()
    assert [r["features"] for r in out] == [[1.0, 1.0], [2.0, 0.0]]
    with pytest.raises(Exception, match="null in passthrough column flag"):
        FeatureAssembler(inputCols=["x"], passthroughCols=["flag"]).transform(
            spark.createDataFrame([(1.0, None)], "x double, flag boolean")).collect()
    with pytest.raises(TypeError, match="name"):
        FeatureAssembler(inputCols=["x"], passthroughCols=["name"]).transform(
            spark.createDataFrame([(1.0, "a")], "x double, name string"))


def test_long_vocabulary_encodes_like_a_short_one(spark):
    cats = [f"c{i:03d}" for i in range(100)]
    train = spark.createDataFrame([(c,) for c in cats], "c string")
    score = spark.createDataFrame([(1, "c007"), (2, "zzz"), (3, "c099")], "i int, c string")
    rows = OneHotVocabulary(inputCols=["c"]).fit(train).transform(score).orderBy("i").collect()
    vectors = [r["c_onehot"] for r in rows]
    assert all(len(v) == 100 for v in vectors)
    assert [v.index(1.0) if 1.0 in v else None for v in vectors] == [7, None, 99]
    assert sum(vectors[1]) == 0.0


def test_feature_vectors_hold_the_arrays_values_sparsely(spark):
    from pyspark.ml.functions import vector_to_array

    from starsieve.operators.features import FeatureAssembler, OneHotVocabulary, QuantileBinner

    rows = [(float(i % 7), f"kind {i % 90}" if i % 11 else None, i % 2 == 0) for i in range(400)]
    df = spark.createDataFrame(rows, "x double, kind string, flag boolean")
    prepared = QuantileBinner(inputCols=["x"], maxBins=4).fit(df).transform(OneHotVocabulary(inputCols=["kind"]).fit(df).transform(df))
    out = FeatureAssembler(inputCols=["x"], categoricalCols=["kind"], passthroughCols=["flag"], binned=True).transform(prepared)
    got = out.select("features", "features_vec", vector_to_array("features_vec").alias("same")).collect()
    assert all(r["features"] == r["same"] and len(r["same"]) == 92 for r in got)
    assert all(type(r["features_vec"]).__name__ == "SparseVector" and len(r["features_vec"].indices) <= 3 for r in got)
    assert out.schema["features_vec"].metadata == {}
