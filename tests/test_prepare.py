import pytest

from starsieve.operators import prepare
from starsieve.spec import CatalogSpec


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "p")], "x bigint, y string")
    b = spark.createDataFrame([("p", 1), ("p", 1)], "y string, x bigint")
    c = spark.createDataFrame([("q",)], "y string")
    out = prepare.union_sources({"a": a, "b": b, "c": c}, "source").collect()
    assert sorted((r["source"], r["x"], r["y"]) for r in out) == [("a", 1, "p"), ("b", 1, "p"), ("b", 1, "p"), ("c", None, "q")]


def test_union_type_clash_fails(spark):
    a = spark.createDataFrame([(1,)], "x bigint")
    b = spark.createDataFrame([("1",)], "x string")
    with pytest.raises(TypeError, match="x"):
        prepare.union_sources({"a": a, "b": b})


def test_collapse_label_and_idempotence(spark):
    spec = CatalogSpec()
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (None,)], f"{spec.label_col} bigint")
    once = prepare.collapse_label(df, spec)
    twice = prepare.collapse_label(once, spec)
    assert [r[0] for r in once.collect()] == [0, 1, 1, 3, None]
    assert [r[0] for r in twice.collect()] == [0, 1, 1, 3, None]


def test_projection_names_missing_column(spark):
    spec = CatalogSpec()
    df = spark.createDataFrame([("a", 1)], f"{spec.name_col} string, {spec.label_col} bigint")
    with pytest.raises(ValueError, match="Planet_Detection_Method"):
        prepare.training_projection(df, spec)


@pytest.mark.parametrize("labels", [[0, 0, 0], [0, 1, None], [0, 1, 3]])
def test_label_check_refuses(spark, labels):
    df = spark.createDataFrame([(v,) for v in labels], "label bigint")
    with pytest.raises(ValueError):
        prepare.assert_trainable_labels(df)


def test_label_check_accepts_two_classes(spark):
    df = spark.createDataFrame([(0,), (1,), (1,)], "label bigint")
    assert prepare.assert_trainable_labels(df) == {0: 1, 1: 2}
