"""Tables kept as folders, saved models, strict number ends and empty sources."""

import os

from starsieve.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from starsieve.operators.prepare import missing_value_profile
from starsieve.plans import classifier, streams
from starsieve.plans.candidates import accept_valid_candidates
from pyspark.sql import functions as F


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("1.5",), ("1.5\n",), ("2\r\n",), ("2",)], "v string")
    got = rows.select(F.col("v").rlike(DECIMAL_PATTERN), F.col("v").rlike(INTEGER_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, False), (False, False), (True, True)]


def test_stream_reads_a_table_of_part_files(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(f"{data_dir}/candidate_forms.parquet")
    table.repartition(3).write.parquet(f"{scratch}/candidate_forms.parquet")
    want = sorted(r.submission_id for r in accept_valid_candidates(spark, data_dir).collect())
    for folder in (data_dir, scratch):
        assert sorted(r.submission_id for r in streams.stream_validate_candidates(spark, folder).collect()) == want


def test_a_saved_model_is_not_fitted_again(spark, data_root, scratch, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    params = classifier.BoostingParams(rounds=2)
    first = classifier.score_with_saved_model(spark, data_dir, params, model_path=f"{scratch}/model").collect()
    monkeypatch.setattr(classifier, "fit_on_catalogue", None)
    assert sorted(classifier.score_with_saved_model(spark, data_dir, params, model_path=f"{scratch}/model").collect()) == sorted(first)


def test_an_empty_source_has_a_profile(spark):
    full = spark.createDataFrame([("a", None), ("b", float("nan"))], "Planet_Name string, Planet_Mass double")
    got = {tuple(r)[:5] for r in missing_value_profile({"full": full, "none": full.where("false")}).where("column_name = 'Planet_Mass'").collect()}
    assert got == {("full", "Planet_Mass", 2, 1, 1), ("none", "Planet_Mass", 0, 0, 0)}
