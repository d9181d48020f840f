import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsieve.operators import model as M
from starsieve.operators.boosting import FLAG_BITS, Node, _places
from starsieve.spec import CatalogSpec

SPEC = CatalogSpec()
FAST = M.BoostingParams(rounds=5, max_depth=3)


def training_rows(spark, n=400, seed=1):
    """A synthetic catalogue: class 1 when flux is moderate and the planet warm; made up for the test."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        warm = rng.random() < 0.3
        flux = rng.uniform(0, 3)
        label = 1 if warm and 0.3 <= flux <= 1.5 else 0
        values = {c: rng.gauss(0, 1) for c in SPEC.numeric_features}
        values["Planet_Flux"] = flux if rng.random() > 0.05 else None
        values["Star_Magnitude"] = float("nan") if i % 50 == 0 else values["Star_Magnitude"]
        cats = {"Planet_Type": rng.choice(["Terran", "Jovian", None]),
                "Planet_Temperature_Type": "Warm" if warm else rng.choice(["Hot", "Cold"]),
                "Star_Temperature_Type": rng.choice(["M", "K", "G"])}
        rows.append((f"p{i}", *[values[c] for c in SPEC.numeric_features], *[cats[c] for c in SPEC.categorical], label))
    schema = ("Planet_Name string, " + ", ".join(f"{c} double" for c in SPEC.numeric_features) + ", "
              + ", ".join(f"{c} string" for c in SPEC.categorical) + ", label bigint")
    return spark.createDataFrame(rows, schema)


def test_fit_predict_save_load_round_trip(spark, scratch):
    train = training_rows(spark)
    model = M.fit_classifier(train, SPEC, FAST)
    scored = M.predict(model, train, keep=("Planet_Name", "label"))
    rows = scored.collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1 if r["probability"] > 0.5 else 0) for r in rows)
    accuracy = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    assert accuracy > 0.9
    path = f"{scratch}/model"
    M.save_model(model, path)
    loaded = M.load_model(path)
    again = {r["Planet_Name"]: (r["prediction"], r["probability"])
             for r in M.predict(loaded, train, keep=("Planet_Name",)).collect()}
    assert again == {r["Planet_Name"]: (r["prediction"], r["probability"]) for r in rows}
    assert M.mean_model(loaded).fill_values == M.mean_model(model).fill_values
    assert M.vocabulary_model(loaded).vocab == M.vocabulary_model(model).vocab


def test_held_out_accuracy(spark):
    model = M.fit_classifier(training_rows(spark, 600, seed=2), SPEC, FAST)
    held_out = M.predict(model, training_rows(spark, 400, seed=9), keep=("label",)).collect()
    accuracy = sum(r["prediction"] == r["label"] for r in held_out) / len(held_out)
    positives = [r for r in held_out if r["label"] == 1]
    recall = sum(r["prediction"] == 1 for r in positives) / len(positives)
    assert accuracy > 0.9 and recall > 0.7


def test_empty_numeric_feature_is_dropped_not_fatal(spark):
    train = training_rows(spark).withColumn("Planet_Mass", F.lit(None).cast("double"))
    model = M.fit_classifier(train, SPEC, FAST)
    assert "Planet_Mass" in M.mean_model(model).dropped
    assert M.predict(model, train).count() == 400


@pytest.mark.parametrize("labels", [[0], [0, 3]])
def test_fit_refuses_bad_labels(spark, labels):
    train = training_rows(spark, 50).withColumn("label", F.element_at(F.array(*[F.lit(v) for v in labels]),
                                                                      (F.monotonically_increasing_id() % len(labels) + 1).cast("int")))
    with pytest.raises(ValueError):
        M.fit_classifier(train, SPEC, FAST)


def test_loss_by_round_and_stopping_rule(spark):
    train = training_rows(spark)
    model = M.fit_classifier(train, SPEC, FAST)
    losses = M.log_loss_by_round(model, train)
    assert len(losses) == 5 and losses[-1] < losses[0]
    assert M.stopping_round([0.5, 0.4, 0.4, 0.4, 0.4], 0.6, patience=2, tolerance=1e-7) == 4
    assert M.stopping_round([0.5, 0.4, 0.3], 0.6, patience=2, tolerance=1e-7) == 3


def test_early_stopping_holds_back_an_exact_share(spark, monkeypatch):
    monkeypatch.setattr(M, "EARLY_STOPPING_MIN_ROWS", 100)
    fitted = M.fit_with_early_stopping(training_rows(spark, 300), SPEC, FAST)
    assert (fitted.training_rows, fitted.validation_rows) == (300, 30)
    assert 1 <= fitted.rounds_fitted <= 5


def test_held_back_rows_do_not_depend_on_partitioning(spark):
    df = spark.range(95).select((F.col("id") % 40).cast("double").alias("x"), F.when(F.col("id") % 3 > 0, "a").alias("y"))
    df = df.union(df.where("x = 7").limit(1).join(spark.range(25)).drop("id"))
    parts = []
    for n in (1, 7):
        rest, held, size = M.hold_back(df.repartition(n), 0.1, 42)
        parts.append((sorted(map(str, rest.collect())), sorted(map(str, held.collect()))))
        assert (rest.count(), held.count(), size) == (108, 12, 12)
    assert parts[0] == parts[1]
    assert sorted(parts[0][0] + parts[0][1]) == sorted(map(str, df.collect()))


def test_clipped_loss_matches_the_trees_own_evaluation(spark):
    train = training_rows(spark)
    model = M.fit_classifier(train, SPEC, FAST)
    held_out = training_rows(spark, 200, seed=4)
    ours = M.log_loss_by_round(model, held_out)
    theirs = M.mllib_loss_by_round(model, held_out)
    assert len(ours) == len(theirs) == 5
    assert all(abs(a - b) < 1e-9 for a, b in zip(ours, theirs))


def test_first_rounds_equal_a_shorter_fit(spark, scratch):
    train = training_rows(spark)
    cut = M.first_rounds(M.fit_classifier(train, SPEC, FAST), 3)
    short = M.fit_classifier(train, SPEC, FAST, rounds=3)
    M.save_model(cut, f"{scratch}/cut")
    results = [sorted(map(tuple, M.predict(m, train, keep=("Planet_Name",)).collect())) for m in (short, cut, M.load_model(f"{scratch}/cut"))]
    assert results[0] == results[1] == results[2]
    assert len(M.trees(cut).trees) == 3


def test_an_interrupted_save_leaves_no_model(spark, scratch):
    class Stopped(M.PipelineModel):
        def write(self):
            M.PipelineModel(self.stages[:-1]).write().save(f"{scratch}/half")
            raise InterruptedError

    model, path = M.fit_classifier(training_rows(spark), SPEC, FAST), f"{scratch}/model"
    with pytest.raises(InterruptedError):
        M.save_model(Stopped(model.stages), path)
    M.save_model(model, path)
    assert len(M.load_model(path).stages) == len(model.stages)
    with pytest.raises(FileExistsError):
        M.save_model(model, path)


def test_a_fit_is_the_same_however_rows_are_partitioned(spark, monkeypatch):
    monkeypatch.setattr("starsieve.operators.boosting.TASK_ROWS", 100)
    monkeypatch.setattr("starsieve.operators.boosting.RENEW_ROUNDS", 2)
    train = training_rows(spark, 900).persist()
    fits = [M.trees(M.fit_classifier(train.repartition(n, "Planet_Name"), SPEC, FAST)) for n in (1, 7)]
    assert fits[0].toDebugString.split("\n")[1:] == fits[1].toDebugString.split("\n")[1:]


def test_rows_are_not_stored_anew_for_every_tree(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("starsieve.operators.boosting._with_trees", lambda *given: stored.append(given))
    assert len(M.trees(M.fit_classifier(training_rows(spark), SPEC, FAST)).trees) == 5
    assert not stored


def test_trees_predict_as_sparks_own(spark):
    spec = CatalogSpec(passthrough=("extra",))
    train = training_rows(spark, 900).withColumn("extra", F.length("Planet_Name") * 1.5)
    model, other = M.fit_classifiers([train, train.where("Planet_Flux > 0.5")], spec, FAST)
    ready = M._prepared_for_trees(model, train).withColumn("label", F.col("label").cast("double"))
    spark_trees = M.tree_settings(FAST).fit(ready)
    ours, theirs = ([r[0][1] for r in m.transform(ready).select("probability").collect()] for m in (M.trees(model), spark_trees))
    assert max(abs(a - b) for a, b in zip(ours, theirs)) < 1e-6
    assert M.trees(other).numFeatures == M.trees(model).numFeatures


def test_rows_are_placed_by_comparing_whole_columns():
    codes = np.random.default_rng(3).integers(0, 256, (3, 500)).astype(np.uint8)
    tree = {1: Node(500, 0.0, column=0, cut=90, right=np.arange(256) > 90), 2: Node(1, 0.0),
            3: Node(1, 0.0, column=2, flag=32, right=FLAG_BITS[:, 2]), 6: Node(1, 0.0), 7: Node(1, 0.0)}

    def leaf(row, k=1):
        return leaf(row, 2 * k + int(tree[k].right[row[tree[k].column]])) if tree[k].right is not None else k

    expected = [leaf(row) for row in codes.T]
    assert [[0, 2, 6, 7][p] for p in _places(codes, tree, [2, 6, 7])] == expected
    assert [[0, 7][p] for p in _places(codes, tree, [7])] == [k if k == 7 else 0 for k in expected]
